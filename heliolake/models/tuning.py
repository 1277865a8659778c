"""Hyperparameter tuning for the output model with expanding-window cross-validation.

The history is split into consecutive spans of about equal size, and every span but the first is
validated against a model trained on all earlier spans. All candidates and folds share the same
three passes over the samples, instead of training one model after another.
"""

from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    percentile,
    posexplode,
    sort_array,
    struct,
)

from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.functions import utc
from heliolake.functions.errors import mae
from heliolake.functions.literals import typed_literal
from heliolake.models import output_model
from heliolake.models.day_ahead import read_samples, split_by_time
from heliolake.models.output_model import Settings
from heliolake.models.terms import TERM_SETS, TERMS
from heliolake.operators.joins import lookup_join
from heliolake.sources.scratch import materialize

PARAM_GRID = tuple(
    Settings(*combination)
    for combination in product(TERM_SETS, (1.0, 30.0), (5.0, 100.0))
)
_PARAM_NAMES = [field.name for field in fields(Settings)]
_TRIALS_SCHEMA = (
    "array<struct<terms string, penalty double, region_penalty double,"
    " fold int, weights array<double>>>"
)


def assign_time_spans(samples: DataFrame, folds: int) -> DataFrame:
    """Assign whole days to a ``span`` from 0 to ``folds``, with about equal row counts per span."""
    day = utc.interval_index("time", utc.DAY)
    quantiles = [span / (folds + 1) for span in range(1, folds + 1)]
    cutoff_days = samples.agg(percentile(day, quantiles)).first()[0] or []
    after_cutoff_flags = [(day > cutoff).cast("int") for cutoff in cutoff_days]
    return samples.withColumn("span", sum(after_cutoff_flags, lit(0)))


def score_folds(
    samples: DataFrame, candidates: Sequence[Settings], folds: int
) -> DataFrame:
    """Compute the daylight MAE per candidate and ``fold``. Samples must have a ``span`` column."""
    gram_matrices = output_model.compute_term_gram_matrices(samples, col("span"))
    trials = []
    for params, fold in product(candidates, range(1, folds + 1)):
        train_matrices = [
            matrix for span, matrix in gram_matrices.items() if span < fold
        ]
        weights = output_model.solve_weights(
            sum(train_matrices, output_model.zero_gram_matrix()), params
        )
        weight_vector = [weights.get(term, 0.0) for term in TERMS]
        trials.append({**asdict(params), "fold": fold, "weights": weight_vector})

    pooled_prediction = expr(
        " + ".join(f"weights[{index}] * {term}" for index, term in enumerate(TERMS))
    )
    trials_df = samples.select(
        "*", inline(typed_literal(trials, _TRIALS_SCHEMA))
    ).withColumn("pooled", output_model.clip_to_unit_interval(pooled_prediction))
    key = ["region_id", "fold", *_PARAM_NAMES]
    train_df = trials_df.filter(col("span") < col("fold"))
    region_effects = output_model.fit_region_effects(
        train_df, key, col("region_penalty")
    )
    error = output_model.predict_regional_output() - col("generation_mw")
    return (
        lookup_join(
            trials_df.filter(col("span") == col("fold")),
            materialize(region_effects),
            key,
            "left",
        )
        .groupBy(*_PARAM_NAMES, "fold")
        .agg(count("*").alias("samples"), mae(error).alias("mae_mw"))
    )


def rank_hyperparameters(
    samples: DataFrame, candidates: Sequence[Settings] = PARAM_GRID, folds: int = 3
) -> DataFrame:
    """Return each candidate's mean and worst MAE across folds; ``rank`` 1 has the lowest mean."""
    training_samples = assign_time_spans(
        output_model.prepare_training_samples(samples), folds
    )
    scores = score_folds(training_samples, candidates, folds).groupBy(*_PARAM_NAMES)
    summary = scores.agg(
        avg("mae_mw").alias("mae_mw"),
        F.max("mae_mw").alias("worst_mae_mw"),
        count("*").alias("folds"),
        F.sum("samples").alias("samples"),
    )
    entry = struct("mae_mw", *_PARAM_NAMES, "worst_mae_mw", "folds", "samples")
    return (
        summary.agg(sort_array(collect_list(entry)).alias("table"))
        .select(posexplode("table").alias("index", "entry"))
        .selectExpr("index + 1 AS rank", *[f"entry.{name}" for name in summary.columns])
    )


def model_tuning(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: datetime = HOLD_OUT_FROM,
    folds: int = 3,
) -> DataFrame:
    """Rank day-ahead model hyperparameters by cross-validation on data before the holdout period."""
    train_df, _ = split_by_time(read_samples(spark, data_dir), hold_out_from)
    return rank_hyperparameters(train_df, folds=folds)
