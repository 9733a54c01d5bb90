"""Batch question answering over the marts for a log of user questions."""
