"""Incremental versions of the order reports over a stream of order files."""
