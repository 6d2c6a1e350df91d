"""Exploratory analysis and models built on the silver and gold layers."""
