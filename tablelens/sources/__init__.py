"""Readers and writers for the tables the jobs consume and produce."""

from tablelens.sources.tables import load_table, read_declared, write_table

__all__ = ["load_table", "read_declared", "write_table"]
