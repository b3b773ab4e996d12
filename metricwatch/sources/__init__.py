"""Readers and writers: archive files, feed folders, training tables, models and named tables."""
