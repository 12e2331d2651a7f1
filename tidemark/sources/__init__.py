"""Readers: the message log, allow-lists, job specs and JDBC tables."""

from tidemark.sources.tables import (
    read_allowlist,
    read_allowlist_csv,
    read_message_log,
    read_report_specs,
    table_path,
)

__all__ = [
    "read_allowlist",
    "read_allowlist_csv",
    "read_message_log",
    "read_report_specs",
    "table_path",
]
