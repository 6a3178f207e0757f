"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrameWriter

import corpus_pipeline
from liftworks.llm.decontamination import find_contamination
from liftworks.llm.near_duplicates import find_near_duplicate_groups
from liftworks.llm.queries import document_quality, read_table
from liftworks.sources.workspace import checkpoint_as_table
from tests.compare import assert_rows_equal, simulate_executor_loss
from tests.llm import made_up
from tests.llm.brute_force import tokenize_whitespace
from tests.llm.test_sharding import assert_contiguous_slots


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus, monkeypatch):
    tables = [read_table(spark, odd_corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(checkpoint_as_table(stage(spark, tables[-1], odd_corpus)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        table.collect() for table in tables
    )

    accepted_ids = {
        row.doc_id
        for row in document_quality(spark, odd_corpus).collect()
        if row.predicted
    }
    assert_rows_equal(filtered, [row for row in raw if row.doc_id in accepted_ids])
    canonical_ids = {
        row.component_id for row in find_near_duplicate_groups(tables[1]).collect()
    }
    assert_rows_equal(
        deduplicated, [row for row in filtered if row.doc_id in canonical_ids]
    )
    assert len(raw) - 50 > len(filtered) > len(deduplicated) + 10

    benchmark = read_table(spark, odd_corpus, "benchmark")
    contaminated_ids = {
        row.doc_id
        for row in find_contamination(tables[2], benchmark)
        .filter("contaminated")
        .collect()
    }
    assert (
        contaminated_ids
        and find_contamination(tables[3], benchmark).filter("contaminated").isEmpty()
    )
    assert_rows_equal(
        *(
            [row for row in rows if row.doc_id not in contaminated_ids]
            for rows in (decontaminated, deduplicated)
        )
    )
    assert all(
        row.n_chars == len(row.text)
        for row in decontaminated
        if row.doc_id in contaminated_ids
    )

    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    tokens_before, tokens_after = (
        [len(tokenize_whitespace(row.text)) for row in rows]
        for rows in (decontaminated, mixed)
    )
    assert abs(sum(tokens_after) - 1.5 * sum(tokens_before)) < max(tokens_before)
    assert_rows_equal([row[:5] for row in sharded], mixed)
    assert_contiguous_slots(sharded)

    def write_after_executor_loss(
        writer, *args, original_write=DataFrameWriter.parquet, **options
    ):
        simulate_executor_loss(spark)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_rows_equal(corpus_pipeline.run(spark, odd_corpus), sharded)


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == [*made_up.SCHEMAS["documents"], "shard", "slot"]
        and result.isEmpty()
    )


def test_stages_handle_nulls_duplicates_and_column_name_collisions(spark, tmp_path):
    rows = [(None,) * 5, (None, "no id at all here", None, None, None)]
    rows += [(1, "one text twice over", "en", "a", 19)] * 2
    data_dir = made_up.write_tables(tmp_path, {"documents": rows})
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS row", "2 AS size", "3 AS copies", "4 AS score"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint_as_table(stage(spark, docs, data_dir))
    assert {tuple(row[:9]) for row in docs.collect()} == {
        (*row, 1, 2, 3, 4) for row in rows[1:]
    }


def test_main_writes_shards(spark, tmp_path, monkeypatch):
    data_dir = made_up.write_tables(
        tmp_path,
        {"documents": [(n, f"text {n} {n * n}", "en", "a", 9) for n in range(20)]},
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, f"{data_dir}/shards"]
    )
    corpus_pipeline.main()
    assert spark.read.parquet(f"{data_dir}/shards").count() == 30
