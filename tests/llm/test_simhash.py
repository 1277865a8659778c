"""Test SimHash fingerprints, the trie join and connected components against brute force."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import greatest, least, lit

from heliolake.llm.components import connected_components
from heliolake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    simhash_groups,
)
from heliolake.llm.trie_join import hamming_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_words,
    random_text,
    sample_rows,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text):
    words = lowercase_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    actual = collect_sorted_rows(
        make_documents_df(spark, EDGE_CASE_TEXTS).select(
            "doc_id", fingerprint("text").alias("bits")
        )
    )
    assert [bits % 2**64 for _, bits in actual] == [
        plain_fingerprint(text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    "budget, subtree_size", [(2, 10_000), (3, 10_000), (2, 60), (0, 60)]
)
def test_trie_join_finds_each_pair_within_hamming_distance_once(
    spark, budget, subtree_size
):
    rng = random.Random(3)
    values = {0, 1, -1, -2, 2**63 - 1, -(2**63)}
    # Skew a third of the values into one cluster to force trie splits at several depths.
    for centre, size in [(rng.getrandbits(64), size) for size in [300, *[6] * 100]]:
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(40, 64), rng.randrange(4))
            )
            values.add((centre ^ flip_mask ^ rng.getrandbits(2)) - 2**63)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": sorted(values)}))
    edges_df = hamming_links(fingerprints_df, budget, subtree_size)
    actual = collect_sorted_rows(edges_df.select(least("a", "b"), greatest("a", "b")))
    assert actual == [
        pair
        for pair in combinations(sorted(values), 2)
        if hamming_distance(*pair) <= budget
    ]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(400)]
    edges = [
        *chain,
        *[(5000, node) for node in range(1000, 1400)],
        (7000, 7001),
        (7001, 7000),
    ]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = dict(collect_sorted_rows(connected_components(edges_df), "node", "root"))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert reference_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == 3


def test_groups_match_all_pairs_comparison(spark, tmp_path):
    # Each text differs slightly from the previous one, forming chains of near-duplicates.
    chained_texts = [random_text(0, 2000)[12 * i :] for i in range(60)]
    texts = [row["text"] for row in sample_rows("documents")] + chained_texts
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[roots[doc_id]]) > 2
        for doc_id in fingerprints
    )
    groups_df = simhash_groups(spark, str(tmp_path))
    expected = sorted(
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    )
    assert (
        collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, either_join
):
    a, b, c = (random_text(seed, 3000) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (6, a + " more"),
        (None, a.upper()),
        (5, b),
        (None, c),
        (None, c),
    ]
    ids, texts = zip(*rows, (9, None), (8, " "))
    docs_df = make_documents_df(spark, texts, ids).withColumns(
        {"identity": lit(1), "row": lit(2)}
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "component_size"
    ) == [
        *[(None, None, 2)] * 2,
        (None, 5, 4),
        (5, 5, 1),
        *[(5, 5, 4)] * 2,
        (6, 5, 4),
        (8, 8, 2),
        (9, 8, 2),
    ]
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs_df))
    assert deduplicated == [
        (None, c, 1, 2),
        *sorted([(5, a, 1, 2), (5, b, 1, 2)]),
        (8, " ", 1, 2),
    ]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
