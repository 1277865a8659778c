"""Test token budgets against hand-computed values and sampling against an ordered scan per leaf."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from heliolake.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    allocate_budgets,
    mix_sources,
    resample,
    source_mixture,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder

MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 3, "junk": 0}),
    MixtureLevel("lang", {("web", "en"): 2}),
    MixtureLevel("source"),
)
AVAILABLE_BY_SOURCE = {
    ("web", "en", "a"): 50,
    ("web", "en", "b"): 1000,
    ("web", "de", "a"): 1000,
    ("books", "en", "c"): 1000,
    ("books", None, "c"): 20,
    ("junk", "en", "d"): 1000,
}


@pytest.mark.parametrize(
    "total, expected",
    [
        # A shortfall is reallocated to the sibling without affecting other branches.
        (1200, [50, 550, 300, 280, 20]),
        # Once English web text is exhausted, the remainder goes to German web text, not to books.
        (2400, [50, 1000, 750, 580, 20]),
        (3000, [50, 1000, 1000, 930, 20]),
        (9000, [50, 1000, 1000, 1000, 20]),
        (0, [0, 0, 0, 0, 0]),
    ],
)
def test_shortfalls_are_reallocated_to_siblings_before_ancestors(
    spark, total, expected
):
    rows = [(list(path), tokens) for path, tokens in AVAILABLE_BY_SOURCE.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, tokens long")
    budgets = allocate_budgets(
        leaves_df, MixtureRecipe(MIXTURE_LEVELS, total, max_epochs=1)
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(AVAILABLE_BY_SOURCE, expected)
    )


def test_each_leaf_is_sampled_in_epoch_order_up_to_its_budget(spark, either_join):
    docs_df = spark.range(900).selectExpr(
        "id doc_id", "IF(id < 800, 'big', NULL) source", "id % 7 n"
    )
    recipe = MixtureRecipe([MixtureLevel("source")], total_tokens=1501, max_epochs=3)
    rows_by_source = defaultdict(list)
    all_epochs_df = mix_sources(docs_df, replace(recipe, total_tokens=10**9), "n")
    for source, *row in collect_sorted_rows(
        all_epochs_df, "source", "epoch", "epoch_order", "doc_id", "n"
    ):
        rows_by_source[source].append(row)
    assert [len(rows) for rows in rows_by_source.values()] == [300, 2400]
    assert [row[2] for row in rows_by_source[None][:100]] != [
        row[2] for row in rows_by_source[None][100:200]
    ]

    expected = []
    for source, remaining_budget in [(None, 751), ("big", 750)]:
        for epoch, _, doc_id, tokens in rows_by_source[source]:
            if remaining_budget > 0:
                expected.append((doc_id, epoch, min(tokens, remaining_budget)))
                remaining_budget -= tokens
    mixed_df = mix_sources(docs_df.repartition(5), recipe, "n")
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch", "tokens_taken") == sorted(
        expected
    )


def test_standard_mixture_matches_weights_without_shuffling_documents(spark):
    mixed_df = source_mixture(spark, sample_folder("sf0.01"))
    tokens = dict(
        collect_sorted_rows(mixed_df.groupBy("domain").agg(F.sum("tokens_taken")))
    )
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"web": 0.55, "books": 0.25, "science": 0.2}, abs=1e-4
    )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_handles_null_and_duplicate_rows(spark):
    rows = [(None, "a b", "x")] * 100 + [
        (1, None, "empty"),
        (1, "", "empty"),
        (2, "w " * 50, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df = docs_df.withColumns({"epoch": lit("mine"), "tokens": lit("mine")})
    recipe = MixtureRecipe([MixtureLevel("source")], total_tokens=160)
    assert Counter(
        collect_sorted_rows(resample(docs_df, recipe), "source", "epoch", "tokens")
    ) == {
        ("x", "mine", "mine"): 40,
        (None, "mine", "mine"): 2,
    }
    assert mix_sources(docs_df.limit(0), recipe).count() == 0


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})
    with pytest.raises(ValueError):
        MixtureRecipe([MixtureLevel("source")], max_epochs=0)
