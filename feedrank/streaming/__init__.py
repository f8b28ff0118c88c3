"""Incremental processing of landing folders with Structured Streaming.

Files are taken from a landing folder as a file stream (``availableNow``: take
everything that has landed, then stop), with progress in a checkpoint folder
so a restarted run resumes after the last committed batch and never rereads
a file. Each micro-batch holds whole files, so a file's attributes and rows
are processed together. Writes are idempotent per batch id: a batch replayed
after a failure rewrites the same output instead of adding to it.
"""
