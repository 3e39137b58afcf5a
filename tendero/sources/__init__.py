"""Typed table reads and ingest."""

from tendero.sources.tables import load_tables, read_table, typed

__all__ = ["load_tables", "read_table", "typed"]
