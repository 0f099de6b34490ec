"""Declared schemas, table readers and writers."""

from meterworks.sources.tables import read_table, table_path, stream_table
