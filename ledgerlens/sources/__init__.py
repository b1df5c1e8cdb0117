"""Declared schemas, table readers and ingest jobs."""

from ledgerlens.sources.schemas import (
    MANAGERS_SCHEMA,
    ORDER_LINES_SCHEMA,
    ORDER_RETURNS_SCHEMA,
)
from ledgerlens.sources.tables import (
    read_events,
    read_managers,
    read_order_lines,
    read_order_returns,
    read_tables,
    table_path,
)

__all__ = [
    "MANAGERS_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "ORDER_RETURNS_SCHEMA",
    "read_events",
    "read_managers",
    "read_order_lines",
    "read_order_returns",
    "read_tables",
    "table_path",
]
