"""Helpers for building structs, generator expressions and literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, inline, lit, struct


def make_struct(**fields) -> Column:
    """Build a struct from columns and literal values."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with the struct's fields as columns."""
    return inline(array(*structs))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown, which would duplicate it for every reference."""
    return explode(array(value))


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal with one JVM call rather than one per element."""
    return from_json(lit(json.dumps(value)), schema, {"mode": "FAILFAST"})
