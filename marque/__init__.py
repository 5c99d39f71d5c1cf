"""Marque: clean vehicle records, then train and serve a label classifier on Spark."""

__version__ = "0.2.0"
