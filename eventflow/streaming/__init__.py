"""Structured Streaming jobs: word counts, online time, news ingest, click windows."""
