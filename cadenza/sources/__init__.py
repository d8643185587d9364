"""Readers for the staged academy tables and external databases."""

from cadenza.sources.tables import AcademyTables, read_table

__all__ = ["AcademyTables", "read_table"]
