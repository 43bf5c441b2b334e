"""Declared schemas, table readers and result writers."""

from widgetlens.sources.tables import SCHEMAS, read_table
