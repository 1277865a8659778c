"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``: the previous stage's output and the data directory,
which also holds the labels and the benchmark. Every stage except the last returns its input
columns unchanged. See each operator for how it handles nulls, duplicates and empty tables.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from heliolake.llm.decontamination import drop_contaminated
from heliolake.llm.frames import read_corpus
from heliolake.llm.mixing import resample
from heliolake.llm.quality import train_corpus_quality_model, drop_low_quality
from heliolake.llm.sharding import shuffle_into_shards, write_shards
from heliolake.llm.simhash import drop_near_duplicates
from heliolake.session import build_session
from heliolake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by the trained quality model."""
    return drop_low_quality(docs, train_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Match the default weights: downsample abundant sources and upsample scarce ones up to 2x."""
    return resample(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into 24 equal shards, adding ``shard`` and ``slot`` columns."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_dir), arguments.output_dir)
