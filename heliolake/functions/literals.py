"""Literal columns for small nested values."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a literal of a SQL type from nested lists and dicts, without a call per element."""
    return from_json(lit(json.dumps(value)), data_type)
