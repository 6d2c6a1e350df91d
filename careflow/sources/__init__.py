"""Readers for landing data, and storage for the tables that the jobs write."""
