"""Tables maintained incrementally by merging daily batches, without a full rebuild."""
