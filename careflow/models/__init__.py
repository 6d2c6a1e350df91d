"""Feature preparation, MLlib training and evaluation metrics."""
