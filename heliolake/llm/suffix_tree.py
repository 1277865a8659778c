"""A word-level probabilistic suffix tree, stored as two tables per level.

Each node is a context of preceding tokens, and its parent is the same context without the oldest
token. A node is pruned unless its next-token distribution diverges significantly from its parent's
or it has a retained descendant. Each token is predicted from the longest retained context.
See Ron, Singer and Tishby, "The power of amnesia" (1996).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring

from heliolake.llm.ngrams import TOKEN_ID_DTYPE
from heliolake.sources.scratch import materialize

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TreeLevel:
    """The contexts of one length and their explicitly modelled n-grams."""

    # Keyed by ``gram``: the ``probability`` of its last token given its ``context``, and the
    # probability ``inherited`` from the parent context.
    grams: DataFrame
    # Keyed by retained ``context``: the ``backoff`` factor applied to its parent's probabilities.
    retained: DataFrame


def grow_tree(
    unigrams_df: DataFrame,
    ngram_counts: Sequence[DataFrame],
    discount: float,
    min_gain: float,
    materialize_fn: Store = materialize,
) -> list[TreeLevel]:
    """Build the tree by smoothing each frequent context's distribution and pruning against its parent.

    ``unigrams_df`` holds each token as a ``gram`` with its ``count`` and unconditional
    ``probability``. ``ngram_counts`` holds the frequent n-grams of length 2, 3 and so on. Each count
    is reduced by ``discount``. The discounted mass and that of infrequent n-grams are redistributed
    according to the parent distribution, so every distribution sums to 1.

    A context is significant if its log-likelihood gain (KL divergence times context count) exceeds
    ``min_gain`` nats per explicitly modelled token.
    """
    smoothed_dfs = [unigrams_df]
    for length, ngrams_df in enumerate(ngram_counts, 1):
        level_df = materialize_fn(
            _smooth_probabilities(
                ngrams_df, smoothed_dfs[-1], length, discount, materialize_fn
            )
        )
        smoothed_dfs.append(
            level_df.withColumn("context", _slice_ngram("gram", length))
        )
    levels = []
    for length in range(len(ngram_counts), 0, -1):
        contexts_df = _flag_divergent_contexts(smoothed_dfs[length], min_gain)
        if levels:
            parents_df = levels[0].retained.select(
                _slice_ngram("context", -length).alias("context")
            )
            required_df = parents_df.distinct().withColumn("needed", lit(True))
            contexts_df = _join_on_context(
                contexts_df, col("context"), required_df, "left"
            )
        filtered_df = contexts_df.filter("diverges OR needed" if levels else "diverges")
        retained_df = materialize_fn(
            filtered_df.select("context", "context_count", "backoff")
        )
        levels.insert(0, TreeLevel(smoothed_dfs[length], retained_df))
    return levels


def compute_ngram_weights(tree: Sequence[TreeLevel]) -> Iterator[DataFrame]:
    """Yield tables of the ``weight`` that each ``gram`` occurrence adds to a text's log10 score.

    A retained context scales its parent's probability by its backoff factor for any next token, and
    an explicit n-gram supplies the remaining factor. Ancestors of a retained context are also
    retained, so these factors convert a token's unigram probability into its probability given the
    longest retained context.
    """
    for length, level in enumerate(tree, 1):
        backoffs_df = level.retained.selectExpr(
            "context AS gram", "context_count AS count", "log10(backoff) AS weight"
        )
        ngram_weights_df = level.grams.selectExpr(
            "gram", "count", "log10(probability / (backoff * inherited)) AS weight"
        )
        yield backoffs_df.union(
            _join_on_context(
                ngram_weights_df, _slice_ngram("gram", length), level.retained, "semi"
            )
        )


def _smooth_probabilities(
    ngrams_df: DataFrame,
    lower_order_df: DataFrame,
    length: int,
    discount: float,
    materialize_fn: Store,
) -> DataFrame:
    context = _slice_ngram("gram", length)
    suffix = _slice_ngram("gram", -length)
    discounted_total = F.sum("count") - discount * F.count("*")
    contexts_df = _join_on_context(
        ngrams_df.groupBy(context.alias("context")).agg(discounted_total.alias("kept")),
        col("context"),
        lower_order_df.selectExpr("gram AS context", "count AS context_count"),
    ).selectExpr("context", "context_count", "1 - kept / context_count AS backoff")
    parents_df = lower_order_df.selectExpr(
        "gram AS context", "probability AS inherited"
    )
    discounted_probability = (col("count") - discount) / col("context_count")
    # Spark can split a skewed context partition only if the other side of the join is materialized.
    joined_df = _join_on_context(
        _join_on_context(ngrams_df, suffix, parents_df),
        context,
        materialize_fn(contexts_df),
    )
    return joined_df.withColumn(
        "probability", discounted_probability + col("backoff") * col("inherited")
    )


def _join_on_context(
    df: DataFrame, key: Column, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join a table with one row per ``context``. It has no skew, so needs no sort."""
    lookup_df = table.withColumnRenamed("context", "key").hint("shuffle_hash")
    return df.join(lookup_df, key == col("key"), how).drop("key")


def _flag_divergent_contexts(ngrams_df: DataFrame, min_gain: float) -> DataFrame:
    explicit_divergence = expr("sum(probability * ln(probability / inherited))")
    backoff_divergence = expr("backoff * (1 - sum(inherited)) * ln(backoff)")
    gain = col("context_count") * (explicit_divergence + backoff_divergence)
    is_divergent = gain > min_gain * F.count("*")
    return ngrams_df.groupBy("context", "context_count", "backoff").agg(
        is_divergent.alias("diverges")
    )


def _slice_ngram(column: str, count: int) -> Column:
    """Return the first ``count`` tokens of an n-gram, or the last ``-count`` if it is negative."""
    return substring(
        column,
        1 if count > 0 else count * TOKEN_ID_DTYPE.itemsize,
        abs(count) * TOKEN_ID_DTYPE.itemsize,
    )
