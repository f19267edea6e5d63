"""Structured Streaming forms of the jobs: incremental, checkpointed, restartable."""
