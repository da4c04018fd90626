"""Helpers for building structs and exploding them into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with its fields as columns."""
    return inline(array(*structs))
