"""Whole jobs: read named tables from a folder and return a result DataFrame."""
