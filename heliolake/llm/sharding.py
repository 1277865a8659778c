"""Uniform random shuffle into exactly sized shards, using only DataFrame operations.

1. Assign rows to blocks by a seeded hash and count the rows in each block.
2. Sample a communication matrix from the hypergeometric distribution: the number of rows each block
   would send to each shard if all rows were shuffled globally and then split into shards.
3. Permute each block and split it into segments of those lengths.
4. Exchange the segments and permute each shard.

No task ever holds a full shard: the second permutation splits it into roughly block-sized
sub-partitions (lanes).
See Gustedt, "Efficient sampling of random permutations" (2008).
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from heliolake.llm.batches import as_bytes
from heliolake.llm.frames import read_corpus, unpack_rows
from heliolake.llm.sampling import uniform, with_random_keys
from heliolake.sources.files import write_parquet
from heliolake.sources.scratch import materialize

DEFAULT_NUM_SHARDS = 24
_MIN_BLOCKS = 256
# Number of bisection rounds after which the submatrices are repartitioned across new tasks.
_HALVINGS_PER_STAGE = 4


def shuffle_into_shards(
    df: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one, with larger shards first, and every permutation is equally
    likely. The result depends on the keys and parameters, not on the input partitioning. Null keys,
    duplicate keys and duplicate rows are all preserved, each in its own slot. If there are fewer
    rows than shards, the last shards are empty. The keys are scanned several times, so the input
    must be deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_blocks = max(_MIN_BLOCKS, math.ceil(df.count() / rows_per_block))
    bucketed_df = with_random_keys(df, key, seed, max_repeats=100).withColumn(
        "block", pmod("draw", num_blocks)
    )
    matrix_df = materialize(
        sample_communication_matrix(
            bucketed_df.groupBy("block").count(), num_blocks, shards, seed
        )
    )
    # A block's route is an array of target shards, indexed by row rank.
    segments = transform(
        "counts", lambda count, shard: array_repeat(shard, count.cast("int"))
    )
    routes_df = matrix_df.select("block", flatten(segments).alias("route"))

    duplicate_rank = row_number().over(
        Window.partitionBy("block", "draw").orderBy(_content_hash())
    )
    block_window = Window.partitionBy("block").orderBy(
        xxhash64("draw", "copy"), "draw", "copy"
    )
    routed_df = (
        bucketed_df.repartition("block")
        .withColumn("copy", duplicate_rank)
        .withColumn("rank", row_number().over(block_window) - 1)
        .join(routes_df.hint("merge"), "block")
        .select("row", "block", "rank", col("route")[col("rank")].alias("shard"))
    )

    # The second permutation depends only on a row's block and rank, so lane sizes can be derived
    # from the matrix without recounting the rows.
    shuffle_key = xxhash64(lit(seed), "block", "rank")
    lane = pmod(shuffle_key, math.ceil(num_blocks / shards)).alias("lane")
    assignments_df = routes_df.select(
        "block", posexplode("route").alias("rank", "shard")
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        assignments_df.groupBy("shard", lane)
        .count()
        .select("shard", "lane", lane_offset.alias("offset"))
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy(
        shuffle_key, "block", "rank"
    )
    ranked_df = (
        routed_df.select("*", lane)
        .withColumn("place", row_number().over(lane_window) - 1)
        .join(offsets_df.hint("merge"), ["shard", "lane"])
    )
    return unpack_rows(ranked_df, "shard", (col("offset") + col("place")).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write shuffled rows to a new directory, partitioned by shard with each file sorted by slot."""
    write_parquet(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def sample_communication_matrix(
    block_sizes_df: DataFrame, num_blocks: int, shards: int, seed: int
) -> DataFrame:
    """Sample the row ``counts`` that each ``block`` sends to the shards.

    ``block_sizes_df`` holds the row ``count`` of at most ``num_blocks`` blocks, which are bisected
    recursively. At each split, one half samples its shard counts without replacement from the
    capacity shared by both halves.
    """
    total_rows = _array_sum(col("blocks.count"))
    shard_sizes = transform(
        sequence(lit(0), lit(shards - 1)),
        lambda shard: call_function(
            "div", col("total") + (shards - 1) - shard, lit(shards)
        ),
    )
    submatrices_df = (
        block_sizes_df.agg(
            array_sort(collect_list(struct("block", "count"))).alias("blocks")
        )
        .withColumn("total", total_rows)
        .select("blocks", shard_sizes.alias("counts"))
    )
    sampled_counts = _multivariate_hypergeometric(
        col("counts"), _array_sum(col("half.count")), col("seed")
    )
    split_expr = """inline(array(
        struct(half AS blocks, taken AS counts),
        struct(slice(blocks, size(half) + 1, size(blocks)) AS blocks,
               zip_with(counts, taken, (both, gone) -> both - gone) AS counts)))"""
    max_partitions = int(
        block_sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    for depth in range(math.ceil(math.log2(num_blocks))):
        submatrices_df = submatrices_df.filter("size(blocks) > 0").selectExpr(
            "*",
            "slice(blocks, 1, int(size(blocks) / 2)) AS half",
            f"xxhash64({seed}L, {depth}, blocks[0].block) AS seed",
        )
        if depth and depth % _HALVINGS_PER_STAGE == 0:
            submatrices_df = submatrices_df.repartition(
                min(max_partitions, 2**depth), "seed"
            )
        submatrices_df = submatrices_df.withColumn("taken", sampled_counts).selectExpr(
            split_expr
        )
    return submatrices_df.select(explode("blocks.block").alias("block"), "counts")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents and return each one's shard, slot, and post-shuffle size and checksum."""
    docs_df = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce(as_bytes("text"), lit(b""))
    return shuffle_into_shards(docs_df).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # With equal row counts, a shard cannot be added without moving rows between existing shards.
        lit(None).cast("int").alias("grown_shard"),
    )


def _content_hash() -> Column:
    return xxhash64(col("row").cast("string"))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _multivariate_hypergeometric(
    category_counts: Column, sample_size: Column, seed: Column
) -> Column:
    """Sample ``sample_size`` items without replacement and return the count for each category."""

    def make_state(
        sampled_counts: Column, remaining_draws: Column, remaining_items: Column
    ) -> Column:
        return struct(
            sampled_counts.alias("taken"),
            remaining_draws.alias("draws"),
            remaining_items.alias("pool"),
        )

    def sample_category(acc: Column, category_count: Column) -> Column:
        sampled_counts = acc["taken"]
        remaining_items = acc["pool"] - category_count
        return _hypergeometric(
            category_count,
            remaining_items,
            acc["draws"],
            xxhash64(seed, size(sampled_counts)),
            then=lambda count: make_state(
                array_append(sampled_counts, count),
                acc["draws"] - count,
                remaining_items,
            ),
        )

    initial_state = make_state(
        array().cast("array<long>"), sample_size, _array_sum(category_counts)
    )
    return aggregate(
        category_counts, initial_state, sample_category, lambda acc: acc["taken"]
    )


def _hypergeometric(
    num_good: Column,
    num_bad: Column,
    sample_size: Column,
    seed: Column,
    then: Callable[[Column], Column],
) -> Column:
    """Sample a success count from the hypergeometric distribution and pass it to ``then``.

    Uses the Gumbel-max trick, which is exact and needs only the ratios of adjacent probabilities.
    By Bernstein's inequality, outcomes outside the scanned range have a total probability under
    1e-17, which is below double precision.
    """
    mean = sample_size.cast("double") * num_good / greatest(num_good + num_bad, lit(1))
    half_width = 9 * sqrt(mean) + 28
    outcomes = sequence(
        greatest(lit(0), sample_size - num_bad, floor(mean - half_width)),
        least(sample_size, num_good, ceil(mean + half_width)),
    )

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, k: Column) -> Column:
        return struct(score.alias("score"), k.alias("hits"))

    def update_state(acc: Column, k: Column) -> Column:
        score = acc["log_weight"] - log(-log(uniform(seed, k)))
        pmf_ratio = (
            (num_good - k)
            / (k + 1)
            * (sample_size - k)
            / (num_bad - sample_size + k + 1)
        )
        return make_state(
            acc["log_weight"] + log(pmf_ratio),
            greatest(acc["best"], make_candidate(score, k)),
        )

    initial_state = make_state(
        lit(0.0), make_candidate(lit(-math.inf), lit(0).cast("long"))
    )
    return aggregate(
        outcomes, initial_state, update_state, lambda acc: then(acc["best"]["hits"])
    )
