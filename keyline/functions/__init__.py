"""Column expressions: text, hashing, binary decoding, JSON fields and time.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation and need no Python worker.
"""
