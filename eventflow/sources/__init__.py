"""Readers and writers: tables, files, message streams and result sinks."""
