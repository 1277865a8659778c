"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

The token budget is allocated top-down over a tree, such as domain, language and source, in
proportion to sibling weights. A branch's shortfall is redistributed to its siblings first, and any
remaining shortfall to its parent's siblings. Each leaf then samples its documents in seeded random
order, one epoch at a time, until its budget is exhausted.

Only token counts are shuffled. Texts are filtered and replicated within their input partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from heliolake.functions.literals import typed_literal
from heliolake.llm.frames import read_corpus, unpack_rows
from heliolake.llm.sampling import with_random_keys
from heliolake.llm.words import WORD_PATTERN
from heliolake.operators.joins import lookup_join
from heliolake.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: its branches are the values of a column, or ``groups`` of them.

    ``weights`` are relative among siblings. A key is either a branch name or a full path tuple,
    which applies under one parent only. Null and ungrouped values form a single unnamed branch.
    Unnamed and unlisted branches use ``default_weight``. A weight of 0 excludes a branch.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, Sequence[str]] | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= w < float("inf") for w in [self.default_weight, *self.weights.values()]
        ):
            raise ValueError("weights must be finite and not negative")

    def branch(self, row: Column) -> Column:
        """Return the name of the branch that ``row`` belongs to."""
        value = row[self.column].cast("string")
        if self.groups is None:
            return value
        group_by_member = {
            member: name for name, members in self.groups.items() for member in members
        }
        return try_element_at(
            typed_literal(group_by_member, "map<string,string>"), value
        )

    def weight(self, path: Column) -> Column:
        """Return the weight of the last branch in ``path``."""
        weights_by_name = {
            key: float(w) for key, w in self.weights.items() if isinstance(key, str)
        }
        name_weight = try_element_at(
            typed_literal(weights_by_name, "map<string,double>"), element_at(path, -1)
        )
        path_weights = [
            when(path == lit(list(key)), float(weight))
            for key, weight in self.weights.items()
            if isinstance(key, tuple)
        ]
        return coalesce(*path_weights, name_weight, lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixtureRecipe:
    """The tree levels, token budget (by default the corpus token count) and epoch limit."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a recipe needs a level, some epochs and no negative budget"
            )


# The standard mixture. Sources are numbered, and equally weighted within a domain and language.
_DOMAINS = {
    "web": [f"src{i}" for i in range(0, 12)],
    "books": [f"src{i}" for i in range(12, 17)],
    "science": [f"src{i}" for i in range(17, 20)],
}
STANDARD_RECIPE = MixtureRecipe(
    levels=(
        MixtureLevel(
            "source", {"web": 55, "books": 25, "science": 20}, 5, groups=_DOMAINS
        ),
        MixtureLevel("lang", {"en": 50, "de": 17, "fr": 17, "es": 16}, 2),
        MixtureLevel("source"),
    )
)


def mix_sources(
    docs: DataFrame,
    recipe: MixtureRecipe = STANDARD_RECIPE,
    token_column: str | None = None,
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per sampled document and epoch.

    Token counts come from ``token_column``, or else from the word count of ``text``. Adds the
    leaf's ``path``, the zero-based ``epoch``, the ``epoch_order`` sort key and ``tokens_taken``.
    ``tokens_taken`` is the full token count, except for the document that exhausts its leaf's
    budget, where it is truncated so that the sum matches the budget exactly. If the budget exceeds
    the capacity of the whole tree, the full capacity is returned.

    Null or empty texts and null or negative counts are treated as zero tokens, and a leaf with no
    tokens yields no rows. Duplicate rows and rows with null or duplicate ids are treated as
    separate documents.
    """
    selected = _select_documents(docs, recipe, token_column)
    sort_key = xxhash64("draw", "epoch")
    is_last = (col("epoch") == col("full_epochs")) & (sort_key == col("last_order"))
    tokens_taken = when(is_last, col("last_tokens")).otherwise(col("tokens"))
    return unpack_rows(
        selected,
        "path",
        "epoch",
        sort_key.alias("epoch_order"),
        tokens_taken.alias("tokens_taken"),
    )


def resample(
    docs: DataFrame,
    recipe: MixtureRecipe = STANDARD_RECIPE,
    token_column: str | None = None,
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources`, without truncation or added columns."""
    return unpack_rows(_select_documents(docs, recipe, token_column))


def allocate_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add a token ``budget`` to a materialized table of each leaf's ``path`` and ``tokens``.

    Leaves with no capacity, or with a weight of 0 anywhere on their path, are dropped.
    """
    eligible = leaves.withColumn(
        "capacity", floor(col("tokens") * float(recipe.max_epochs))
    )
    eligible = eligible.filter("capacity > 0")
    for depth, level in enumerate(recipe.levels, 1):
        eligible = eligible.filter(level.weight(F.slice("path", 1, depth)) > 0)

    def sum_branch_capacity(depth: int) -> DataFrame:
        grouped = eligible.groupBy(F.slice("path", 1, depth).alias("path"))
        return grouped.agg(F.sum("capacity").alias("capacity"))

    target_tokens = recipe.total_tokens
    if target_tokens is None:
        target_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = sum_branch_capacity(0).select(
        "path", least("capacity", lit(target_tokens)).alias("budget")
    )
    for depth, level in enumerate(recipe.levels, 1):
        children = sum_branch_capacity(depth).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(col("path")),
            }
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets, "path")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the standard mixture."""
    docs = read_corpus(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "lang", "source", _word_count(col("text")).alias("n_tokens")
    )
    mixed = mix_sources(materialize(token_counts), token_column="n_tokens")
    return mixed.withColumn("domain", col("path")[0]).drop("path")


def _word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: proportional to weight, capped at capacity.

    Siblings saturate in order of capacity / weight. Assuming that the first k saturate gives a
    candidate rate (tokens per unit weight) for the rest, and the true rate is the maximum over k.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(desc("place"))
    remaining_budget = (
        col("to_share") - F.sum("capacity").over(running_window) + col("capacity")
    )
    share = least("capacity", F.max("rate").over(full_window) * col("weight"))
    # Carry fractional tokens from one sibling to the next so that none are lost to rounding.
    fraction = col("share") - floor("share")
    rounding_adjustment = col("carried") - lag("carried", 1, 0).over(sibling_window)
    return (
        children.withColumns(
            {"left_over": remaining_budget, "place": row_number().over(sibling_window)}
        )
        .withColumn("rate", col("left_over") / F.sum("weight").over(reverse_window))
        .withColumn("share", share)
        .withColumn("carried", floor(F.sum(fraction).over(running_window) + 0.5))
        .select(
            "path",
            least("capacity", floor("share") + rounding_adjustment).alias("budget"),
        )
    )


def _select_documents(
    docs: DataFrame, recipe: MixtureRecipe, token_column: str | None
) -> DataFrame:
    """Return the packed rows, repeated once for each epoch in which they are sampled."""
    row = col("row")
    n_tokens = (
        row[token_column].cast("long") if token_column else _word_count(row["text"])
    )
    keyed_docs = with_random_keys(
        docs, ["doc_id"], recipe.seed, max_repeats=1
    ).withColumns(
        {
            "path": array(*[level.branch(row) for level in recipe.levels]),
            "tokens": greatest(n_tokens, lit(0)),
        }
    )
    token_counts = materialize(keyed_docs.drop("row"))
    agg_exprs = [F.sum("tokens").alias("tokens"), count("*").alias("n_docs")]
    budgets = allocate_budgets(
        materialize(token_counts.groupBy("path").agg(*agg_exprs)), recipe
    )
    epoch_plans = materialize(
        budgets.selectExpr(
            "path",
            "int(budget div tokens) AS full_epochs",
            "budget % tokens AS wanted",
            "int(log2(n_docs) / 2) + 1 AS range_bits",
        )
    )
    cutoffs = epoch_plans.select("path", "full_epochs").join(
        _find_epoch_cutoffs(token_counts, epoch_plans), "path", "left"
    )
    in_partial_epoch = xxhash64("draw", "full_epochs") <= col("last_order")
    n_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    return lookup_join(keyed_docs, materialize(cutoffs), ["path"]).withColumn(
        "epoch", explode(epochs)
    )


def _find_epoch_cutoffs(token_counts: DataFrame, epoch_plans: DataFrame) -> DataFrame:
    """Find the cutoff of each leaf's partial epoch without sorting the whole leaf.

    The sort key is bucketed into ranges. Per-range totals identify the range that exhausts the
    budget, and only that range is sorted. Each window covers about sqrt(n_docs) rows per leaf.
    """
    bucketed = (
        lookup_join(token_counts, epoch_plans.filter("wanted > 0"), ["path"])
        .withColumn("order", xxhash64("draw", "full_epochs"))
        .withColumn("range", expr("shiftright(order, 64 - range_bits)"))
    )
    range_totals = bucketed.groupBy("path", "wanted", "range").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_range = materialize(_find_budget_cutoff(range_totals, "range"))
    docs_in_range = lookup_join(
        bucketed.drop("wanted"), cutoff_range, ["path", "range"]
    )
    return _find_budget_cutoff(docs_in_range, "order").toDF(
        "path", "last_order", "last_tokens"
    )


def _find_budget_cutoff(df: DataFrame, by: str) -> DataFrame:
    """Return the row of each leaf at which the running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that row.
    """
    running_window = (
        Window.partitionBy("path").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = (
        col("wanted") - F.sum("tokens").over(running_window) + col("tokens")
    )
    cutoffs = df.withColumn("wanted", remaining_budget).filter(
        "wanted BETWEEN 1 AND tokens"
    )
    return cutoffs.select("path", by, "wanted")
