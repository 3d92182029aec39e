"""Structured Streaming jobs that incrementally update tables from incoming event files.

Events can arrive weeks late, and a conversation can reopen at any time. A watermark would drop
those rows, and without one the operator state would grow unbounded. The jobs therefore persist
their state in tables, and each micro-batch reads and writes only the affected subset.
"""
