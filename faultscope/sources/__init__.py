"""Bringing raw tables and uploaded CSV files into the readings layout."""
