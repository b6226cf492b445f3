"""Declared table schemas and readers for the bank, staffing and access tables."""

from relata.sources.schemas import SCHEMAS, schema_of
from relata.sources.tables import Tables, read_table, reads

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_table", "reads"]
