"""Readers and writers for tables, text files, job output directories and shared scratch space."""
