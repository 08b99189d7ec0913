"""Readers and writers: table scans, weight sets, single vectors, dimension
files and committed output folders."""
