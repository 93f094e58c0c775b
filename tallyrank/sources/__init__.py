"""Readers and writers: tables, headerless text folders, document collections."""

from tallyrank.sources.tables import read_table

__all__ = ["read_table"]
