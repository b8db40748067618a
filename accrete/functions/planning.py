"""Expression helpers for controlling the query plan."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, get, lit, transform


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal from a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expr: Column) -> Column:
    """Keep filters from re-evaluating an expensive expression. Select it as a separate column.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once however often ``body`` or its lambdas use it."""
    return get(transform(array(value), lambda x: body(x)), 0)
