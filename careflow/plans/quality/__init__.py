"""Data quality audits that measure missing and malformed data in the three sources."""
