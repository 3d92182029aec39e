"""Readers for help desk exports and writers for files consumed by external tools."""
