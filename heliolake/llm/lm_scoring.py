"""Score texts by their probability under a suffix tree language model trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
Every token of every training text is counted. The vocabulary and the tree grow with the corpus, so
they remain DataFrames. Words are joined to the vocabulary to get their counts and ids. A text's
score is its unigram (root) score plus the sum of its n-gram weights: weights of the most frequent
n-grams are broadcast, and the rest are looked up with a join.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from heliolake.llm import ngrams, packs
from heliolake.llm.batches import as_bytes
from heliolake.llm.frames import read_corpus
from heliolake.llm.ngrams import (
    TOKEN_ID_DTYPE,
    DistinctNgrams,
    NgramBloomFilter,
    TokenStream,
)
from heliolake.llm.packs import (
    serialize_runs,
    deserialize_runs,
    run_bounds,
    stage_by_bucket,
)
from heliolake.llm.suffix_tree import TreeLevel, compute_ngram_weights, grow_tree
from heliolake.llm.words import sizes_to_offsets, sum_segments
from heliolake.session import scoped_settings, shuffle_partition_settings
from heliolake.sources.scratch import materialize, staged, staged_by

# Additive smoothing for every unigram count, including that of the unknown token.
_PSEUDO_COUNT = 0.1
# N-grams above this fraction of all tokens are broadcast, not joined. Does not affect scores.
_HOT_SHARE = 1e-6
# The n-gram join needs more space than the texts, so texts are scored in multiple passes. Each pass
# shuffles all weights, so the pass count is capped to keep that work from growing superlinearly.
_INSTALMENT_BYTES = 32 * 2**20
_MAX_SCORING_PASSES = 3
_TOKENS_PER_TASK = 2_000_000
# Approximate bytes of text per join key (word or n-gram) emitted by a block. Used to size buckets.
_BYTES_PER_KEY = 10
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_LOW_FOOTPRINT_CONF = {
    # Every step is materialized. Its shuffle files would otherwise stay on disk until the next GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# For steps in which a row holds a text or hundreds of words or n-grams.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class TreeSettings:
    """Maximum context length, frequency thresholds and discount for the suffix tree.

    An n-gram is frequent if its count exceeds ``spare_count``, regardless of corpus size. For a
    smaller model, ``min_share`` raises that threshold by a fraction of the total token count.
    """

    max_depth: int = 3
    min_share: float = 0.0
    spare_count: int = 2
    discount: float = 0.9

    def __post_init__(self) -> None:
        if self.min_share < 0 or self.spare_count < 0:
            raise ValueError("neither the share nor the spare count may be negative")
        if not 0 < self.discount < 1:
            raise ValueError("the discount must lie between 0 and 1")


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary of every ``token`` and its ``count``, and a suffix tree over frequent tokens.

    The tree encodes n-grams and contexts by concatenating the ``gram`` values of their tokens.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    max_depth: int
    tree: Sequence[TreeLevel]
    # The ``weight`` that each occurrence of a ``gram`` adds to a text's unigram log10 probability.
    # An n-gram that is also a context has two rows, whose weights are summed.
    weights: DataFrame


def train_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings(), keep_tree: bool = True
) -> LanguageModel:
    """Train a model on ``text``, encoding it as token ids once and scanning those for each depth.

    Nulls are treated as empty texts, and duplicate rows are each counted. Scoring needs only the
    weights, so if ``keep_tree`` is false the tree's tables are dropped once those are computed.
    """
    with scoped_settings(docs.sparkSession, _LOW_FOOTPRINT_CONF):
        return _train(docs.select(as_bytes("text").alias("text")), settings, keep_tree)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row's full ``text``, labeled with its ``doc_id``.

    Returns ``n_tokens``, ``n_known`` (tokens seen in training), the unigram ``base_score``, the
    full model's ``score`` and its per-token ``perplexity``. A null or empty text has only the end
    token. Rows with null or duplicate ids are preserved. A model trained on no text scores
    everything 0. The input is read once per pass, so it should be materialized or cheap to
    recompute.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", as_bytes("text").alias("text"))
    total_bytes = _total_text_bytes(texts)
    max_order = model.max_depth + 1
    n_passes = min(total_bytes // _INSTALMENT_BYTES + 1, _MAX_SCORING_PASSES)
    assigned_pass = pmod(xxhash64("doc_id", "text"), n_passes)
    n_keys = max(
        model.weights.count(),
        model.n_distinct,
        total_bytes // n_passes // _BYTES_PER_KEY,
    )
    n_buckets = packs.choose_bucket_count(spark, n_keys)
    n_tasks = packs.choose_task_count(spark, n_keys)
    shuffle_conf = shuffle_partition_settings(
        spark, n_buckets // packs.BUCKETS_PER_TASK
    )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORE_SCHEMA}"
    with (
        scoped_settings(spark, _LOW_FOOTPRINT_CONF | _SMALL_BATCH_CONF | shuffle_conf),
        stage_by_bucket(
            ngrams.pack_vocabulary(model.vocabulary, n_buckets), n_tasks
        ) as vocabulary,
        stage_by_bucket(
            _pack_weights(model.weights, max_order, n_buckets), n_tasks
        ) as weights,
    ):
        scorer = _make_frequent_ngram_scorer(model)
        scored_dfs = []
        for pass_index in range(n_passes):
            words = ngrams.split_words(
                texts.where(assigned_pass == pass_index), n_buckets
            )
            with staged_by(words, "block", n_tasks) as tokenized:
                partial_df = ngrams.map_encoded_texts(
                    tokenized, vocabulary, scorer, f"{schema}, rare_grams binary"
                )
                with staged(partial_df) as staged_df:
                    scored_dfs.append(
                        _add_rare_ngram_scores(
                            staged_df, weights, max_order, n_buckets, n_tasks, schema
                        )
                    )
    perplexity = expr("pow(10, -score / n_tokens)")
    return reduce(DataFrame.union, scored_dfs).withColumn("perplexity", perplexity)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of the documents and score all of them. Rows with null ids are held out."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(as_bytes("doc_id")) % 10 == 0, lit(True))
    model = train_language_model(docs.where(~is_held_out), keep_tree=False)
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _train(texts: DataFrame, settings: TreeSettings, keep_tree: bool) -> LanguageModel:
    spark = texts.sparkSession
    with (
        ExitStack() as tree_stack,
        ExitStack() as counts_stack,
        ExitStack() as corpus_stack,
    ):
        vocabulary, encoded_texts = _encode_corpus(
            texts, settings.spare_count, corpus_stack
        )
        n_tokens, n_distinct = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        threshold = settings.spare_count + settings.min_share * n_tokens

        ngram_counts = [
            vocabulary.select("gram", "count").where(col("count") > threshold)
        ]
        smoothed_count = col("count") + _PSEUDO_COUNT
        root = ngram_counts[0].withColumn(
            "probability",
            smoothed_count / _smoothed_unigram_total(n_tokens, n_distinct),
        )
        # Bayesian information criterion: the log-likelihood gain required per extra parameter.
        min_gain = math.log(n_tokens + 1) / 2
        persist = (
            materialize
            if keep_tree
            else lambda df: tree_stack.enter_context(staged(df))
        )

        with scoped_settings(
            spark, shuffle_partition_settings(spark, n_tokens // _TOKENS_PER_TASK)
        ):
            for length in range(2, settings.max_depth + 2):
                lower_order_filter = NgramBloomFilter(ngram_counts[-1], length - 1)
                with scoped_settings(spark, _SMALL_BATCH_CONF):
                    grams = ngrams.count_ngrams(
                        encoded_texts, length, lower_order_filter, threshold, n_tokens
                    )
                    ngram_counts.append(counts_stack.enter_context(staged(grams)))
            corpus_stack.close()
            tree = grow_tree(
                root, ngram_counts[1:], settings.discount, min_gain, persist
            )
            counts_stack.close()
            empty_df = ngram_counts[0].withColumn("weight", lit(0.0)).limit(0)
            weights = reduce(
                DataFrame.union, map(materialize, compute_ngram_weights(tree)), empty_df
            )
    retained_tree = tree if keep_tree else []
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, settings.max_depth, retained_tree, weights
    )


def _encode_corpus(
    texts: DataFrame, threshold: int, stack: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and the encoded texts. The texts are staged until ``stack`` closes."""
    spark = texts.sparkSession
    n_keys = _total_text_bytes(texts) // _BYTES_PER_KEY
    n_buckets = packs.choose_bucket_count(spark, n_keys)
    n_tasks = packs.choose_task_count(spark, n_keys)
    shuffle_conf = shuffle_partition_settings(
        spark, n_buckets // packs.BUCKETS_PER_TASK
    )
    with (
        scoped_settings(spark, _SMALL_BATCH_CONF | shuffle_conf),
        staged_by(ngrams.split_words(texts, n_buckets), "block", n_tasks) as tokenized,
    ):
        vocabulary = materialize(ngrams.count_words(tokenized, n_buckets, threshold))
        encoded_texts = ngrams.encode_texts(
            tokenized, ngrams.pack_vocabulary(vocabulary, n_buckets)
        )
        return vocabulary, stack.enter_context(staged(encoded_texts))


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _smoothed_unigram_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + _PSEUDO_COUNT * (n_distinct + 1)


def _make_frequent_ngram_scorer(
    model: LanguageModel,
) -> Callable[[pa.Table, TokenStream, np.ndarray], pa.Table]:
    """Build a scorer that applies the unigram probabilities and the broadcast n-gram weights.

    Any other n-grams that may have a weight are returned in ``rare_grams`` to be joined later.
    """
    max_order = model.max_depth + 1
    unigram_total = _smoothed_unigram_total(model.n_tokens, model.n_distinct)
    bloom_filter = NgramBloomFilter(model.weights, max_order)
    hot_df = model.weights.where(col("count") > _HOT_SHARE * model.n_tokens)
    hot_table = hot_df.groupBy("gram").agg(F.sum("weight").alias("weight")).toArrow()
    hot_grams = ngrams.ngram_ids(hot_table["gram"], max_order)
    # On a hash collision, keep one n-gram; the others fall back to the join.
    hot_hashes, unique_indices = np.unique(
        ngrams.hash_grams(hot_grams), return_index=True
    )
    hash_index, hot_grams = pd.Index(hot_hashes), hot_grams[unique_indices]
    hot_weights = hot_table["weight"].to_numpy()[unique_indices]

    def score_batch(
        docs: pa.Table, tokens: TokenStream, counts: np.ndarray
    ) -> pa.Table:
        bounds = tokens.bounds
        sizes = np.diff(tokens.bounds)
        is_known = counts > 0
        token_scores = np.log10((counts + _PSEUDO_COUNT) / unigram_total)
        # The end token preceding each text only provides context and is not scored.
        is_known[bounds[:-1]], token_scores[bounds[:-1]] = False, 0
        base_score = sum_segments(token_scores, bounds)
        rare_by_length = []
        for length in range(1, max_order + 1):
            hashes = tokens.hashes(length)
            starts = tokens.starts(length, bloom_filter.passes(hashes))
            grams = tokens.grams(starts, length, max_order)
            hot_indices = hash_index.get_indexer(hashes[starts])
            hits = np.flatnonzero(hot_indices >= 0)
            is_rare = np.ones(len(starts), bool)
            is_rare[hits] = ngrams.rows_differ(
                grams.take(hits, 0), hot_grams.take(hot_indices[hits], 0)
            )
            hits = np.flatnonzero(~is_rare)
            misses = np.flatnonzero(is_rare)
            token_scores[starts[hits]] += hot_weights[hot_indices[hits]]
            rare_by_length.append((starts[misses], grams.take(misses, 0)))
        starts, grams = map(np.concatenate, zip(*rare_by_length))
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)[starts]
        rare_grams = grams.take(np.argsort(doc_indices, kind="stable"), 0)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": sizes - 1,
                "n_known": sum_segments(is_known, bounds),
                "base_score": base_score,
                "score": sum_segments(token_scores, bounds),
                "rare_grams": serialize_runs(
                    rare_grams,
                    sizes_to_offsets(np.bincount(doc_indices, minlength=len(sizes))),
                ),
            }
        )

    return score_batch


def _pack_weights(weights: DataFrame, max_order: int, n_buckets: int) -> DataFrame:
    def pack_block(block: pa.Table) -> pa.Table:
        distinct = DistinctNgrams(ngrams.ngram_ids(block["gram"], max_order))
        bucket_ids, bounds = distinct.buckets(n_buckets)
        weight_sums = serialize_runs(
            distinct.totals(block["weight"].to_numpy()), bounds
        )
        return pa.table(
            {
                "bucket": bucket_ids,
                "grams": serialize_runs(distinct.grams, bounds),
                "weights": weight_sums,
            }
        )

    schema = "bucket long, grams binary, weights binary"
    return packs.map_blocks(weights.select("gram", "weight"), pack_block, schema)


def _add_rare_ngram_scores(
    partial_df: DataFrame,
    weights: DataFrame,
    max_order: int,
    n_buckets: int,
    n_tasks: int,
    schema: str,
) -> DataFrame:
    """Join each text's ``rare_grams`` to the packed weights and materialize the final scores."""
    gram_bytes = max_order * TOKEN_ID_DTYPE.itemsize

    def deserialize_grams(runs: pa.ChunkedArray) -> np.ndarray:
        return deserialize_runs(runs, TOKEN_ID_DTYPE).reshape(-1, max_order)

    def build_requests(block: pa.Table) -> pa.Table:
        distinct = DistinctNgrams(deserialize_grams(block["rare_grams"]))
        bucket_ids, bounds = distinct.buckets(n_buckets)
        gram_indices = serialize_runs(
            distinct.numbers(), run_bounds(block["rare_grams"], gram_bytes)
        )
        metadata = block.drop_columns("rare_grams").append_column("needs", gram_indices)
        requests = pa.table(
            {"bucket": bucket_ids, "grams": serialize_runs(distinct.grams, bounds)}
        )
        return packs.with_block_metadata(requests, metadata)

    def lookup_weights(requests: pa.ChunkedArray, lookup_table: pa.Table) -> pa.Array:
        values = deserialize_runs(lookup_table["weights"], "f8")
        distinct = DistinctNgrams(
            np.concatenate(
                [deserialize_grams(lookup_table["grams"]), deserialize_grams(requests)]
            )
        )
        table_indices, request_indices = np.split(distinct.numbers(), [len(values)])
        weight_sums = np.bincount(table_indices, values, len(distinct.grams)).astype(
            np.float64
        )
        return serialize_runs(
            weight_sums.take(request_indices), run_bounds(requests, gram_bytes)
        )

    def finalize_scores(metadata: pa.Table, responses: pa.ChunkedArray) -> pa.Table:
        rare_weights = deserialize_runs(responses, "f8").take(
            deserialize_runs(metadata["needs"], "i4")
        )
        scores = metadata["score"].to_numpy() + sum_segments(
            rare_weights, run_bounds(metadata["needs"], 4)
        )
        return metadata.drop_columns(["needs", "score"]).append_column(
            "score", [scores]
        )

    blocks = packs.map_blocks(
        partial_df, build_requests, "bucket long, grams binary, note binary"
    )
    with staged_by(blocks, "block", n_tasks) as requests_df:
        return materialize(
            packs.join_packs(
                requests_df, weights, lookup_weights, finalize_scores, schema
            )
        )
