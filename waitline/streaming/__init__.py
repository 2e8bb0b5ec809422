"""Incremental loads over responses read as a stream of appended rows."""
