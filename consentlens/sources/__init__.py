"""Readers: Parquet tables, hour-partitioned JSON event folders and the raw partner feed."""

from consentlens.sources.json_events import EVENT_SCHEMA, read_event_folders
from consentlens.sources.tables import read_table, table_path

__all__ = ["EVENT_SCHEMA", "read_event_folders", "read_table", "table_path"]
