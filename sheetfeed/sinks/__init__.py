"""Sinks: published tables, CSV files and requests to the hosted service."""
