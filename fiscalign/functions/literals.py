"""Literal columns for nested types."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a literal of type ``schema`` from a list or dict. ``F.lit`` would make one Spark call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)
