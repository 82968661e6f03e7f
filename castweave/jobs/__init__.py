"""Batch jobs: entry points that read from and write to caller-supplied folders."""
