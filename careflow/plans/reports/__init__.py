"""Nationwide reports on demand, capacity and billing."""
