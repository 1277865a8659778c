"""Aggregate metrics for scoring forecasts. All of them ignore nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(error * error))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy a condition."""
    return avg(condition.cast("double"))
