"""Tracking of held-out evaluation metrics for each training run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from heliolake.sources.files import new_run_id
from heliolake.sources.lake import Lake, WriteLayout, Table

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "gold",
    "model_scores",
    {"model": "string", "run": "string", "metric": "string", "value": "double"},
    partition_by=["model"],
    layout=WriteLayout.UNSHUFFLED,
)


def record_scores(scores: DataFrame, model_name: str, lake: Lake) -> None:
    """Unpivot a row of aggregates into one row per metric and append them to the scores table."""
    metrics = scores.unpivot([], scores.columns, "metric", "value")
    run_metadata = {"model": lit(model_name), "run": lit(new_run_id())}
    lake.append(MODEL_SCORES, metrics.withColumns(run_metadata))
    log.info("the scores of %s are in %s", model_name, lake.path(MODEL_SCORES))
