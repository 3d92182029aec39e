"""Text preprocessing for LLM training: extract, scan, filter, deduplicate, mix and pack.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- Operators read only the columns they name, so extra columns never collide with internal ones.
- ``doc_id`` may be null or duplicated, so documents are identified by both ID and text.
"""
