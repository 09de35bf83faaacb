"""Streaming jobs that incrementally update tables from the files that arrive in a data folder."""
