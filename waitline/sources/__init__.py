"""Readers and writers of the stored and landed tables."""
