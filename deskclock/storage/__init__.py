"""Job storage: scratch space, full-refresh layers and incrementally maintained tables."""
