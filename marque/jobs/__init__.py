"""Batch jobs. Each runs one pipeline step and writes its output tables to the given workspace."""
