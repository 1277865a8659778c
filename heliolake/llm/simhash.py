"""Near-duplicate detection with SimHash.

Texts are scanned once and reduced to 64-bit fingerprints. Identical fingerprints are aggregated
before any shuffle, so a million duplicates cost no more than one. A trie self-join finds edges
between distinct fingerprints, and the connected components form the duplicate groups.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, lpad, to_json

from heliolake.llm.batches import map_texts
from heliolake.llm.components import connected_components, spanning_links
from heliolake.llm.frames import pack_rows, read_corpus, unpack_rows
from heliolake.llm.trie_join import hamming_links
from heliolake.operators.joins import lookup_join
from heliolake.operators.latest import first_per_key
from heliolake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a long.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text that is null or has no words hashes to 0.
    """
    return map_texts(
        partial(_compute_fingerprints, size=shingle_words), "bits long", text
    )["bits"]


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest ID) and
    ``component_size`` for every row, including duplicate rows. Texts without words form one group.
    Rows with a null ID are grouped normally; ``component_id`` is null if every ID in the group is.
    """
    return _assign_duplicate_groups(docs_df, shingle_words, max_distance).select(
        "identity.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group to the single row with the smallest ID, preserving all columns.

    Null IDs sort last, and ties are broken by content. Empty input returns an empty DataFrame.
    """
    duplicate_keys_df = materialize(
        _assign_duplicate_groups(docs_df, shingle_words, max_distance)
        .filter("component_size > 1")
        .groupBy("identity", expr("identity = first").alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    packed_df = pack_rows(docs_df, identity=_document_key())
    unique_df = unpack_rows(
        lookup_join(packed_df, duplicate_keys_df, ["identity"], "anti")
    )
    tied_keys_df = duplicate_keys_df.filter("stays")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_rows_df = lookup_join(packed_df, tied_keys_df, ["identity"], "semi")
    return unique_df.union(
        unpack_rows(first_per_key(tied_rows_df, ["identity"], [to_json("row")]))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _document_key() -> Column:
    """Build a key that distinguishes texts with null or duplicate IDs; the canonical one sorts first."""
    return expr("struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content)")


def _assign_duplicate_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's canonical key (``first``) and size."""
    simhash = fingerprint("text", shingle_words)
    fingerprints_df = materialize(
        docs_df.select(_document_key().alias("identity"), simhash.alias("fingerprint"))
    )
    distinct_fingerprints_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("n")
        )
    )
    edges_df = materialize(
        hamming_links(distinct_fingerprints_df, max_distance, condense=spanning_links)
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "root")
    # Most documents are singletons and need no entry in the lookup table.
    duplicates_df = materialize(
        lookup_join(distinct_fingerprints_df, components_df, ["fingerprint"], "left")
        .filter("root IS NOT NULL OR n > 1")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    groups_df = duplicates_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    group_lookup_df = lookup_join(
        duplicates_df.select("fingerprint", "root"), materialize(groups_df), ["root"]
    )
    return lookup_join(
        fingerprints_df, materialize(group_lookup_df), ["fingerprint"], "left"
    ).select(
        "identity",
        "fingerprint",
        coalesce("first", "identity").alias("first"),
        coalesce("n", lit(1)).alias("component_size"),
    )


def _compute_fingerprints(texts: list[bytes], size: int) -> dict[str, np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(min(size, len(words)))])
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            batch_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            bit_counts += (
                np.unpackbits(batch_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return {"bits": np.packbits(majority_bits).view("<i8")}
