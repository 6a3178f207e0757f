"""Queries that run each corpus operator with its typical parameters on a directory of Parquet tables.

    documents (doc_id, text, lang, source, n_chars)    labels (doc_id, quality)
    benchmark (item_id, text)                          embeddings (vec_id, embedding)

Each query returns the operator's full result, with spans, ids and texts reduced to checksums where
that makes runs easier to compare. If a result can be expressed in plain SQL, the `<NAME>_SQL`
constant next to the query holds the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.llm.additive_model import AdditiveModel
from liftworks.llm.decontamination import find_contamination
from liftworks.llm.licenses import scan_licenses
from liftworks.llm.line_dedup import deduplicate_lines
from liftworks.llm.mixing import MixConfig, plan_mix, cyclic_source_weights, word_count
from liftworks.llm.near_duplicates import find_near_duplicate_groups
from liftworks.llm.quality import fit_quality_model, score_quality
from liftworks.llm.secrets import (
    RULE_KINDS,
    common_format_examples,
    label_by_rules,
    learn_formats,
    scan_secrets,
)
from liftworks.llm.sharding import assign_shards, shard_for_key
from liftworks.llm.token_files import read_token_files, write_token_files
from liftworks.llm.vector_search import quantize_vector, top_k_search
from liftworks.sources.workspace import checkpoint_as_table, new_scratch_path

NUM_SHARDS = 40
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixConfig(volume=1.5, max_copies=2, keep_shares=("lang",))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train the quality classifier on `docs`, excluding the holdout labels."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, its shard and slot with 40 shards, and its shard with 41."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the rules and formats learned from corpus and common examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    formats = learn_formats(
        label_by_rules(docs).unionByName(common_format_examples(spark))
    )
    scanned = scan_secrets(docs, formats, whole_matches=True)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, * FROM benchmark)),
placed AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM placed),
windows AS (SELECT id::VARCHAR AS item, len(run) AS size, run FROM ahead WHERE is_item AND len(run) = least(n, 10)),
hits AS (
    SELECT id, item, unnest(range(place, place + size)) AS place
    FROM (SELECT id, place, size, run[:size] AS run FROM ahead, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (size, run))
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, n_words"""


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token files, read them back, and return each one's offset, length and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path, end_id=2
    )
    return read_token_files(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's license mentions and the licenses its text matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a training mix 1.5x the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_as_table(
        docs.select("doc_id", "source", "lang", word_count(F.col("text")).alias("size"))
    )
    mix_plan = plan_mix(
        doc_sizes, cyclic_source_weights(doc_sizes, SOURCE_WEIGHTS), TRAINING_MIX
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize_vector(F.col("embedding"))
    )
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets `MIN_QUALITY`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )
