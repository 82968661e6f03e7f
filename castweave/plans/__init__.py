"""Spark query plan utilities for efficient iteration and skew handling."""
