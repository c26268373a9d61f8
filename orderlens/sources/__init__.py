"""Readers for the raw tables."""

from orderlens.sources.order_lines import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    TYPED_LINES_SQL,
    check_schema,
    load_order_lines,
    read_lines,
    read_raw_lines,
    table_path,
    type_lines,
)

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "TYPED_LINES_SQL",
    "check_schema",
    "load_order_lines",
    "read_lines",
    "read_raw_lines",
    "table_path",
    "type_lines",
]
