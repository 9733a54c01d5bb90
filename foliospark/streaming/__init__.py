"""Structured Streaming jobs that read files from an inbox directory.

The jobs do not use watermarks because corrections can arrive months late and must not be dropped.
"""
