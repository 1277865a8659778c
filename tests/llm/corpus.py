"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "ÉCOLE école\u00a0x \u2003 😀 a\x00b \x1c c\x85d",
    "a b c a b c a b c\n\na b c\n a b c\na b c\n \n \n",
    "#*$%&|<> " * 30,
    "x" * 300_000,
    " ".join(f"w{i % 9973}" for i in range(200_000)),
]


def random_text(seed, num_words=200):
    """Generate text of random words drawn from a vocabulary of a few thousand."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark, texts, doc_ids=None):
    """Build a documents DataFrame, with sequential IDs from 0 unless ``doc_ids`` is given."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def sample_rows(table_name, scale="sf0.01"):
    """Read a sample table as a list of dicts."""
    return pq.read_table(
        Path(sample_folder(scale), f"{table_name}.parquet")
    ).to_pylist()


def lowercase_words(text):
    """Split text into words as bytes, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()
