"""Validation checks that fail a job on invalid input."""

from pyspark.sql import Column, DataFrame

from heliolake.schemas import Schema


class RejectedInput(ValueError):
    """Raised when a spec, reply or table violates a rule that the caller asked to enforce."""


def fail_on_any(df: DataFrame, is_invalid: Column, message: Column) -> None:
    """Raise ``RejectedInput`` if any row matches ``is_invalid``, using that row's ``message``."""
    violation = df.filter(is_invalid).select(message).first()
    if violation is not None:
        raise RejectedInput(violation[0])


def require_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the ``schema`` columns from ``df``; raise if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise RejectedInput("; ".join(mismatches))
    return df.select(*schema)
