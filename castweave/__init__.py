"""Degrees of separation and related analytics on a graph of people and titles."""
