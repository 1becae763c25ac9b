"""Object-name helpers.

Access records name objects as ``DATABASE.SCHEMA.OBJECT``. Names are split at
every dot, quoted or not, and a missing part is the empty string, which is
how rows with short names are recognised and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTITY = ("database_name", "schema_name", "model_name", "object_type")
NAME_PARTS = ("database_name", "schema_name", "model_name")


def name_part(name: Column, n: int) -> Column:
    """Part ``n`` (1-based) of a dotted name; empty when missing, null for a null name."""
    return F.split_part(name, F.lit("."), F.lit(n))


def split_object_name(name: Column) -> list[Column]:
    """The database, schema and object parts of a dotted name."""
    return [name_part(name, i + 1).alias(alias) for i, alias in enumerate(NAME_PARTS)]


def upper_key(*cols: str) -> list[Column]:
    """Upper-cased copies of name columns, for case-insensitive matching."""
    return [F.upper(F.col(c)) for c in cols]


def qualified(db: Column, schema: Column, name: Column) -> Column:
    """``db.schema.name``; null when any part is null."""
    return F.concat(db, F.lit("."), schema, F.lit("."), name)
