"""Readers and writers for input datasets, tables, feed responses, road files and weather files."""
