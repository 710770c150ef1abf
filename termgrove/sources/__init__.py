"""Readers and writers: table folders, corpus listings, files, index text, run records."""
