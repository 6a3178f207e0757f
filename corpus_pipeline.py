"""Pipeline that turns a raw corpus into sharded training data.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the tables `documents`, `labels` and
`benchmark`. Its result is written as Parquet and read back as the next stage's `docs`, so losing an
executor recomputes at most part of one stage. Every stage accepts an empty table and nulls in any
column, and preserves its input columns; the last stage adds `shard` and `slot`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.llm.decontamination import decontaminate
from liftworks.llm.frames import pack_row, unpack_row
from liftworks.llm.mixing import apply_mix, plan_mix, cyclic_source_weights, word_count
from liftworks.llm.near_duplicates import drop_near_duplicates
from liftworks.llm.quality import filter_by_quality
from liftworks.llm.queries import (
    MIN_QUALITY,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    train_quality_model,
    read_table,
)
from liftworks.llm.sharding import assign_shards, write_shards
from liftworks.session import get_session
from liftworks.sources.workspace import (
    checkpoint_as_table,
    cleanup_workspace,
    scratch_tables,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels. Keeps all if there are no labels."""
    return filter_by_quality(
        docs, train_quality_model(spark, docs, sf_dir), MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near duplicates and empty texts, keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, update `n_chars`, and drop documents that are mostly benchmark text."""
    decontaminated_df = decontaminate(
        pack_row(docs, text=F.col("text")), read_table(spark, sf_dir, "benchmark")
    )
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(decontaminated_df, text=F.col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their id; texts with no words are dropped."""
    sized_df = pack_row(
        docs,
        size=word_count(F.col("text")),
        **{name: F.col(name) for name in ("doc_id", "source", "lang")},
    )
    return unpack_row(
        apply_mix(
            plan_mix(
                sized_df, cyclic_source_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
            )
        )
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Copies of a document are assigned to the same shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Intermediate tables are deleted once the final one is written."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_as_table(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = get_session()
    try:
        write_shards(run(spark, args.tables), args.output)
    finally:
        cleanup_workspace(spark)


if __name__ == "__main__":
    main()
