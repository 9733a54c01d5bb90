"""Text chunking and vector indexing of the marts, and retrieval for descriptive questions."""
