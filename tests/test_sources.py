"""Tests for CSV readers, versioned tables, and the shared workspace directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from liftworks.session import scoped_settings
from liftworks.sources import workspace
from liftworks.sources.catalog import PROFILES, USER_COUNTRIES, WAREHOUSE_SOURCES
from liftworks.sources.readers import create_local_df, scan_csv
from liftworks.sources.tables import StoredTable, read_mart, write_mart
from tests.compare import assert_rows_equal
from tests.made_up import write_csv_exports


@pytest.mark.parametrize(
    "source", WAREHOUSE_SOURCES[3:], ids=lambda source: source.name
)
def test_csv_round_trip_with_reordered_columns(spark, tmp_path, odd_tables, source):
    df = scan_csv(
        spark, write_csv_exports(tmp_path, odd_tables), source, multiline=True
    )
    assert_rows_equal(
        df,
        (
            [None if value == "" else value for value in row]
            for row in odd_tables[source]
        ),
    )


def _countries(spark, data_dir, *csv_contents):
    (data_dir / "countries.csv").mkdir()
    for index, content in enumerate(csv_contents):
        (data_dir / "countries.csv" / f"{index}.csv").write_text(
            content, encoding="utf-8"
        )
    return scan_csv(spark, str(data_dir), USER_COUNTRIES).collect()


def test_reads_csv_with_byte_order_mark_and_extra_column(spark, tmp_path):
    assert_rows_equal(
        _countries(
            spark, tmp_path, '\ufeffcountry,my note,user_id\r\nUS,"a, ""b""",1\r\n'
        ),
        [(1, "US")],
    )


# These malformed exports are synthetic test data.
@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (["uid,country\n1,US\n"], "lacks the columns"),
        (["user_id,country\nx1,US\n"], "MALFORMED"),
        (
            ["user_id,country\n1,2\n", "country,user_id\n3,4\n"],
            "header does not conform",
        ),
    ],
)
def test_malformed_csv_fails_job(spark, tmp_path, texts, complaint):
    with pytest.raises(Exception, match=complaint):
        _countries(spark, tmp_path, *texts)


# These dates are intentionally malformed.
@pytest.mark.parametrize("day", ["2025", "2025-03", "2025-03-04 junk", "2025-02-30"])
def test_malformed_date_fails_job(spark, tmp_path, day):
    (tmp_path / "user_table.csv").write_text(
        f"user_id,date,device,sex\n1,{day},Mobile,Male\n"
    )
    with pytest.raises(Exception, match=f"malformed date: {day}"):
        scan_csv(spark, str(tmp_path), PROFILES).collect()


def test_replace_removes_stale_rows_without_affecting_existing_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = write_mart(spark.range(3), tmp_path)
    table.replace(spark.range(2, 4))
    assert_rows_equal(StoredTable(spark, tmp_path).read(), [(2,), (3,)])
    assert_rows_equal(spark.read.parquet(*table.current_folders()), [(2,), (3,)])
    assert previous_df.count() == 3


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    failing_col = (
        F.when(F.col("id") == 999, F.raise_error("lost executor"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost executor"):
        table.replace(spark.range(1000, numPartitions=4).select(failing_col))
    assert table.read().count() == 3
    assert write_mart(spark.range(1000), tmp_path).count() == 1000


def test_detects_concurrent_writer(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(spark.range(1), verify=lambda _: table.replace(spark.range(2)))
    assert table.read().count() == 2


def test_unused_folders_excludes_current_and_previous_versions(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("not the table's")
    version_dirs = []
    for num_rows in range(3):
        table.replace(spark.range(num_rows))
        version_dirs += table.current_folders()
    assert table.unused_folders() == version_dirs[:1]
    assert all(Path(version_dir).exists() for version_dir in version_dirs)


def test_versioned_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for version in (0, 1, 1):
        table.append(spark.range(1), version=version)
    assert (table.read().count(), table.read(before=1).count()) == (2, 1)
    for version in (0, 3):
        with pytest.raises(ValueError, match="expects version 2"):
            table.append(spark.range(1), version=version)
    with pytest.raises(ValueError, match="both appends and upserts"):
        table.upsert(spark.range(1), ["id"])


@pytest.mark.parametrize("partition_by", [(), ["key"]])
def test_upserts_match_reference_dict_across_compactions(spark, tmp_path, partition_by):
    table, expected = StoredTable(spark, tmp_path, partition_by, fan_in=2), {}
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: "c", 3: "d"},
        {1: None, 2: "e"},
        {1: "f", 3: None},
        {},
        {2: None},
    ]
    batches += [{3: "g"}, {1: None}]
    for changes in batches:
        changes_df = create_local_df(spark, changes.items(), "key long, value string")
        table.upsert(changes_df, ["key"], delete_where=F.col("value").isNull())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_equal(read_mart(spark, tmp_path), expected.items())
        assert len(table.current_folders()) <= 3
        if changes == {2: None}:
            table.replace(table.read(), note="rebuilt")
    assert len(table.current_folders()) == 1 and table.note() == "rebuilt"


def test_appends_are_compacted_and_cleanup_is_limited_to_current_run(spark, tmp_path):
    table = StoredTable(spark, tmp_path, fan_in=3)
    other_run_dir = tmp_path / f"{0:012d}-full-{'0' * 32}"
    other_run_dir.mkdir()
    for version in range(20):
        table.append(
            spark.range(version, version + 1, numPartitions=1), version=version
        )
        table.release_unused()
        assert len(table.current_folders()) <= 1 + 2 * 3
    assert_rows_equal(table.read(), zip(range(20)))
    assert_rows_equal(table.read(before=19), zip(range(19)))
    assert table.unused_folders() == [str(other_run_dir)]


@pytest.fixture
def own_shared_folder(spark, tmp_path):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": tmp_path.as_uri()}):
            yield tmp_path


def test_cleanup_removes_scratch_tables_and_workspace_but_not_other_runs(
    spark, own_shared_folder
):
    def get_table_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    checkpoint_dir = get_table_dir(workspace.checkpoint_as_table(spark.range(1)))
    other_run_dir = own_shared_folder / "liftworks" / "run-of-another-process"
    other_run_dir.mkdir()
    with workspace.scratch_tables(spark) as materialize:
        scratch_dir = get_table_dir(materialize(spark.range(1)))
    assert checkpoint_dir.exists() and not scratch_dir.exists()
    workspace.cleanup_workspace(spark)
    assert other_run_dir.exists() and not checkpoint_dir.exists()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_checkpoint_can_be_joined_to_its_source(spark, adaptive):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        df = spark.range(6).selectExpr("id % 2 AS key")
        assert (
            df.join(workspace.checkpoint(df.groupBy("key").count()), "key").count() == 6
        )


def test_scratch_path_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert workspace.new_scratch_path(session, "marts").startswith(
        f"hdfs:///shared/liftworks/run-{workspace.RUN_ID}/marts-"
    )


def test_checkpoint_uses_dir_configured_after_startup(spark, own_shared_folder):
    workspace.checkpoint(spark.range(3))
    assert list(own_shared_folder.glob("*/rdd-*"))


def test_cluster_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_scoped_settings_are_restored_on_exit(spark):
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "liftworks.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("liftworks.example", None),
    ) == ("8", None)
