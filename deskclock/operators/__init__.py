"""Exact relational operators that tolerate heavily skewed keys."""
