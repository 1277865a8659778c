"""Regression model that predicts a supply point's output from weather, calendar and capacity.

A ridge regression pooled over all regions predicts yield from the terms. Per-region effects then
adjust its scale and its morning/afternoon asymmetry. Both stages are regularised towards a prior,
so the model stays stable with little or no data.
Training is closed-form and takes two passes over the samples.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from heliolake import settled
from heliolake.models.terms import (
    CALENDAR_FEATURES,
    TERM_SETS,
    TERMS,
    WEATHER_FEATURES,
    with_terms,
)
from heliolake.operators.guards import RejectedInput
from heliolake.operators.joins import lookup_join
from heliolake.operators.products import compute_gram_matrices
from heliolake.sources.files import Location, RunFolder
from heliolake.sources.lake import Lake
from heliolake.sources.scratch import materialize

FEATURES = ("region_id", "capacity_mwp", *CALENDAR_FEATURES, *WEATHER_FEATURES)

# The prior assumes that panels deliver 80% of their rated capacity at 1000 W/m2.
_PRIOR_WEIGHTS = {"sun": 0.8}
_REGION_SCHEMA = "region_id bigint, gain double, lean double"


@dataclass(frozen=True)
class Settings:
    """The term set to use, and the L2 penalties for the pooled weights and the region effects."""

    terms: str = "all"
    penalty: float = 1.0
    region_penalty: float = 5.0


@dataclass(frozen=True)
class OutputModel:
    """Fitted term weights, plus each region's scale (``gain``) and morning bias (``lean``)."""

    settings: Settings
    weights: Mapping[str, float]
    regions: DataFrame

    @classmethod
    def train(
        cls, samples: DataFrame, settings: Settings = Settings()
    ) -> "OutputModel":
        """Fit the model on samples with the ``FEATURES`` and ``generation_mw`` columns."""
        training = prepare_training_samples(samples)
        gram_matrix = sum(
            compute_term_gram_matrices(training, lit(0)).values(), zero_gram_matrix()
        )
        weights = solve_weights(gram_matrix, settings)
        pooled_predictions = training.withColumn(
            "pooled", predict_pooled_yield(weights)
        )
        region_effects = fit_region_effects(
            pooled_predictions, ["region_id"], lit(settings.region_penalty)
        )
        return cls(settings, weights, materialize(region_effects))

    def predict(self, df: DataFrame, prediction_col: str = "predicted_mw") -> DataFrame:
        """Add the predicted output, clipped to [0, capacity]. Requires the ``FEATURES`` columns."""
        if missing := [column for column in FEATURES if column not in df.columns]:
            raise RejectedInput(f"the model also needs {', '.join(missing)}")
        pooled_predictions = with_terms(df).withColumn(
            "pooled", predict_pooled_yield(self.weights)
        )
        joined = lookup_join(pooled_predictions, self.regions, ["region_id"], "left")
        return joined.select(
            *df.columns, predict_regional_output().alias(prediction_col)
        )

    def save(
        self, lake: Lake, name: str, artifacts: Mapping[str, str] | None = None
    ) -> None:
        """Save the model and any additional text artifacts as the latest version of ``name``."""
        version_dir = RunFolder(_model_versions_location(lake, name), "version")
        self.regions.write.parquet((version_dir / "regions").uri)
        metadata = {
            "inputs": FEATURES,
            "settings": asdict(self.settings),
            "weights": self.weights,
        }
        (version_dir / "model.json").write_text(json.dumps(metadata, indent=2))
        for filename, text in (artifacts or {}).items():
            (version_dir / filename).write_text(text)
        (version_dir / "_READY").touch()

    @classmethod
    def load(cls, lake: Lake, name: str) -> "OutputModel":
        """Load the latest fully written version of ``name``."""
        versions = reversed(_model_versions_location(lake, name).children())
        version_dir = next(
            (version for version in versions if (version / "_READY").exists()), None
        )
        if version_dir is None:
            raise FileNotFoundError(f"no model {name} has been saved in {lake.root}")
        metadata = json.loads((version_dir / "model.json").read_text())
        region_effects = lake.spark.read.schema(_REGION_SCHEMA).parquet(
            (version_dir / "regions").uri
        )
        return cls(
            Settings(**metadata["settings"]), metadata["weights"], region_effects
        )


def clip_to_unit_interval(value: Column) -> Column:
    """Clip a value to the range [0, 1]."""
    return least(greatest(value, lit(0.0)), lit(1.0))


def prepare_training_samples(samples: DataFrame) -> DataFrame:
    """Keep daylight samples with known output, adding the terms and ``yield`` clipped to [0, 1]."""
    labelled_samples = settled.with_yield(
        samples.filter(col("shortwave_radiation") > 0)
    )
    return with_terms(
        labelled_samples.withColumn("yield", clip_to_unit_interval(col("yield")))
    )


def compute_term_gram_matrices(
    training: DataFrame, group_col: Column
) -> dict[int, np.ndarray]:
    """Compute each group's Gram matrix of the terms and yield, for :func:`solve_weights`."""
    return compute_gram_matrices(training, [*TERMS, "yield"], group_col)


def zero_gram_matrix() -> np.ndarray:
    """Return the Gram matrix of an empty training set."""
    return np.zeros((len(TERMS) + 1, len(TERMS) + 1))


def solve_weights(gram_matrix: np.ndarray, settings: Settings) -> dict[str, float]:
    """Solve the ridge normal equations for the selected terms."""
    term_names = TERM_SETS[settings.terms]
    indices = [list(TERMS).index(name) for name in term_names]
    prior = np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in term_names])
    weights = np.linalg.solve(
        gram_matrix[np.ix_(indices, indices)]
        + settings.penalty * np.eye(len(term_names)),
        gram_matrix[indices, -1] + settings.penalty * prior,
    )
    return dict(zip(term_names, weights.tolist()))


def predict_pooled_yield(weights: Mapping[str, float]) -> Column:
    """Predict the yield of an average region, before region effects are applied."""
    weighted_sum_sql = " + ".join(
        f"{weight!r}D * {term}" for term, weight in weights.items()
    )
    return clip_to_unit_interval(expr(weighted_sum_sql))


def fit_region_effects(
    training: DataFrame, key: Sequence[str], penalty: Column
) -> DataFrame:
    """Fit the ``gain`` and ``lean`` effects per ``key`` to the ``pooled`` yield's residuals."""
    residual = col("yield") - col("pooled")
    effects = [
        (F.sum(term * residual) / (F.sum(term * term) + penalty)).alias(name)
        for name, term in _region_effect_terms().items()
    ]
    return training.groupBy(*key).agg(*effects)


def predict_regional_output() -> Column:
    """Predict output from the ``pooled`` yield and region effects, which are 0 for unseen regions."""
    predicted_yield = col("pooled")
    for name, term in _region_effect_terms().items():
        predicted_yield += coalesce(name, lit(0.0)) * term
    return clip_to_unit_interval(predicted_yield) * col("capacity_mwp")


def _region_effect_terms() -> dict[str, Column]:
    return {"gain": col("pooled"), "lean": col("pooled") * col("daylight_morning")}


def _model_versions_location(lake: Lake, name: str) -> Location:
    return Location(lake.spark, f"{lake.root}/models/{name}")
