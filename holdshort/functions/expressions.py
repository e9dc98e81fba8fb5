"""Helpers for building Spark SQL expressions from Python."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword name."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sql_string_literal(text: str) -> str:
    """Escape and quote a Python string as a Spark SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a large array from one JSON literal; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
