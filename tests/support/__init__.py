"""Synthetic datasets, naive reference implementations of the jobs, and comparison helpers."""
