"""Readers and writers for input tables, supplier files and job output tables."""
