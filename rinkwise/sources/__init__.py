"""Typed sources and sinks: declared schemas, table scans, CSV export, load checks."""

from rinkwise.sources.schemas import EVENT_KEY, KEYS, SCHEMAS, VERSION_KEYS
from rinkwise.sources.tables import Tables, shared_dir, table_path, typed_scan

__all__ = [
    "EVENT_KEY",
    "KEYS",
    "SCHEMAS",
    "VERSION_KEYS",
    "Tables",
    "shared_dir",
    "table_path",
    "typed_scan",
]
