"""Readers for partitioned logs and their tables, batch or streaming."""

from keyline.sources.logs import (
    LOG_POSITION,
    SCHEMAS,
    once_per_position,
    read_stream,
    read_table,
)
