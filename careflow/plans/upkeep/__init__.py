"""Incremental table maintenance for corrections, new releases and late-arriving files."""
