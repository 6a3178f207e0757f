"""End-to-end job tests: written tables, reports, and failure recovery."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from liftworks.definitions import SEARCH
from liftworks.operators.staging import stage_experiment
from liftworks.plans import exports, marts, reports
from liftworks.plans.checks import FailedChecks, parse_checks
from liftworks.plans.incremental import (
    load_daily_funnel,
    merge_delivery,
    update_experiment_mart,
)
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    INT_USER_JOURNEY,
    STG_EXPERIMENT,
    MODELS,
    STG_COUNTRIES,
    STG_USERS,
    Models,
)
from liftworks.plans.warehouse import build_warehouse, open_warehouse
from liftworks.queries.cleaning import EXPERIMENT_MART_MERGE_SQL, EXPERIMENT_RESULTS_SQL
from liftworks.queries.funnel import FUNNEL_METRICS_SQL
from liftworks.queries.quality import quality_report
from liftworks.queries.segments import FUNNEL_SEGMENTS_SQL
from liftworks.session import scoped_settings
from liftworks.sources import catalog
from liftworks.sources.readers import scan_parquet
from liftworks.sources.tables import StoredTable, read_mart
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    find_file_scans,
    stored_plans,
)
from tests.made_up import SAMPLE_TABLES, write_csv_exports

SEARCH_SOURCE = catalog.STEP_SOURCES[SEARCH]
INVALID_TABLES = {
    **SAMPLE_TABLES,
    SEARCH_SOURCE: [*SAMPLE_TABLES[SEARCH_SOURCE], (1, "again"), (None, "anonymous")],
}


@pytest.fixture
def csv_models(spark, tmp_path_factory):
    def create_registry(tables):
        return Models.from_csv(
            spark,
            write_csv_exports(tmp_path_factory.mktemp("csv"), tables),
            multiline=True,
        )

    return create_registry


def _read_users_per_step(spark, output_dir):
    return [
        row.users
        for row in read_mart(spark, f"{output_dir}/{FUNNEL_METRICS}")
        .orderBy("step_order")
        .collect()
    ]


def test_failed_check_skips_only_downstream_models_and_preserves_their_data(
    spark, csv_models, tmp_path
):
    initial_status = build_warehouse(csv_models(SAMPLE_TABLES), str(tmp_path)).collect()
    assert len(initial_status) == 24 and {row.status for row in initial_status} == {
        "passed"
    }

    status = build_warehouse(csv_models(INVALID_TABLES), str(tmp_path), set_aside=False)
    assert_rows_equal(
        status.filter("status <> 'passed'"),
        [(1, "stg_funnel_search", "failed", 2, 8)]
        + [
            (1, name, "skipped", None, None)
            for name in (INT_USER_JOURNEY, FUNNEL_METRICS, FUNNEL_SEGMENTS)
        ],
    )
    assert _read_users_per_step(spark, tmp_path) == [8, 5, 4, 2]


def test_retry_quarantines_invalid_rows_and_passes(spark, csv_models, tmp_path):
    status = (
        build_warehouse(csv_models(INVALID_TABLES), str(tmp_path))
        .filter("attempt = 2")
        .collect()
    )
    assert {row.status for row in status} == {"passed"}
    assert {row.model: row.row_count for row in status} == {
        name: spark.table(name).count() for name in MODELS
    }
    assert _read_users_per_step(spark, tmp_path) == [8, 4, 4, 2]
    written_tables = {path.name for path in tmp_path.iterdir()}
    assert written_tables & set(MODELS) == {
        FUNNEL_METRICS,
        FUNNEL_SEGMENTS,
        EXPERIMENT_RESULTS,
    }
    assert "InMemoryTableScan" not in get_executed_plan(spark.table(INT_USER_JOURNEY))

    quarantined_rows = read_mart(spark, f"{tmp_path}/set_aside_rows").collect()
    assert_rows_equal(
        (
            (row.check_name, *json.loads(row.delivered_row).values())
            for row in quarantined_rows
        ),
        [
            ("unique", 1, "page"),
            ("unique", 1, "again"),
            ("not_null", None, "anonymous"),
        ],
    )


def test_rejects_checks_on_unknown_model(csv_models, tmp_path):
    with pytest.raises(ValueError, match="stg_user"):
        build_warehouse(
            csv_models(SAMPLE_TABLES),
            str(tmp_path),
            parse_checks('[stg_user]\nunique = ["user_id"]'),
        )


@pytest.mark.parametrize(
    ("build", "name", "sql", "checks"),
    [
        (marts.build_funnel_metrics, FUNNEL_METRICS, FUNNEL_METRICS_SQL, 8),
        (marts.build_funnel_segments, FUNNEL_SEGMENTS, FUNNEL_SEGMENTS_SQL, 13),
        (marts.build_experiment_results, EXPERIMENT_RESULTS, EXPERIMENT_RESULTS_SQL, 8),
    ],
    ids=["metrics", "segments", "results"],
)
def test_marts_build_from_dirty_csv_and_report_failed_source_checks(
    spark, csv_models, odd_tables, odd_dir, tmp_path, build, name, sql, checks
):
    assert_matches_sql(build(csv_models(odd_tables), str(tmp_path)), sql, odd_dir)
    assert [
        row.passed
        for row in read_mart(spark, f"{tmp_path}/{name}_source_checks").collect()
    ] == [False] * checks


def test_mart_is_not_published_when_checks_fail(spark, models_of, tmp_path):
    results = marts.publish_mart(
        models_of(SAMPLE_TABLES)[EXPERIMENT_RESULTS], EXPERIMENT_RESULTS, str(tmp_path)
    )
    with pytest.raises(FailedChecks):
        marts.publish_mart(results.union(results), EXPERIMENT_RESULTS, str(tmp_path))
    assert read_mart(spark, f"{tmp_path}/{EXPERIMENT_RESULTS}").count() == 4


def test_out_of_order_interrupted_and_replayed_merges_match_full_build(
    spark, odd_dir, tmp_path, monkeypatch
):
    models = Models.from_parquet(spark, odd_dir)
    output_dir = str(tmp_path)
    incremental_batch = stage_experiment(
        scan_parquet(spark, odd_dir, catalog.INCREMENTAL_EXPOSURES)
    )
    merge_delivery(incremental_batch, models[STG_COUNTRIES], output_dir)

    def fail_between_table_writes(*args):
        update_experiment_mart(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(
            "liftworks.plans.incremental.update_experiment_mart",
            fail_between_table_writes,
        )
        merge_delivery(models[STG_EXPERIMENT], models[STG_COUNTRIES], output_dir)

    for batch in (models[STG_EXPERIMENT], incremental_batch):
        assert_matches_sql(
            merge_delivery(batch, models[STG_COUNTRIES], output_dir),
            EXPERIMENT_MART_MERGE_SQL,
            odd_dir,
        )
    last_write_dir = StoredTable(
        spark, f"{output_dir}/{EXPERIMENT_RESULTS}"
    ).current_folders()[-1]
    assert spark.read.parquet(last_write_dir).isEmpty()


def test_rejects_merge_into_mart_without_user_summaries(models_of, tmp_path):
    models = models_of(SAMPLE_TABLES)
    marts.publish_mart(models[EXPERIMENT_RESULTS], EXPERIMENT_RESULTS, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="user_summaries"):
        merge_delivery(models[STG_EXPERIMENT], models[STG_COUNTRIES], str(tmp_path))


def test_daily_load_overwrites_only_its_date_range(models_of, tmp_path):
    models = models_of(SAMPLE_TABLES)
    path = str(tmp_path)
    steps, users = models.steps(), models[STG_USERS]
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    load_daily_funnel(steps, users, path, load_no=1)
    for _ in range(2):
        funnel_df = load_daily_funnel(
            steps, users.filter("device = 'mobile'"), path, 2, day2, day2
        )
        assert_rows_equal(
            funnel_df.select("session_date", "device", "home_users", "load_no"),
            [(day1, "desktop", 2, 1), (day2, "mobile", 1, 2), (day3, "mobile", 2, 1)],
        )


def test_funnel_reports_write_supporting_tables_with_row_order_preserved(
    spark, models_of, tmp_path
):
    marts.refresh_funnel_marts(models_of(SAMPLE_TABLES), str(tmp_path))
    tables = reports.funnel_study(spark, str(tmp_path)) | reports.funnel_dashboard(
        spark, str(tmp_path)
    )
    assert all(
        str(tmp_path) in file for df in tables.values() for file in df.inputFiles()
    )

    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        reports.deliver(spark, tables, str(tmp_path))
    written_tables = {name: read_mart(spark, f"{tmp_path}/{name}") for name in tables}
    assert len(written_tables["dropoff_table"].inputFiles()) > 1
    assert [row["Users"] for row in written_tables["dropoff_table"].collect()] == [
        8,
        5,
        4,
        2,
    ]
    assert [row.gender for row in written_tables["gender_choices"].collect()] == [
        "female",
        "male",
    ]
    by_gender = written_tables["gender_rollup"].select(
        "gender", "home_users", "payment_users"
    )
    assert_rows_equal(by_gender, [("female", 3, 1), ("male", 3, 2)])


def test_readout_warns_on_sample_ratio_mismatch_and_applies_custom_thresholds(
    spark, models_of, tmp_path, caplog
):
    start = datetime(2025, 3, 1)
    exposures = [
        (user_id, start, "control", "old_page", int(user_id < 10))
        for user_id in range(100)
    ]
    exposures += [
        (user_id, start, "treatment", "new_page", int(user_id < 130))
        for user_id in range(100, 300)
    ]
    models = models_of({catalog.EXPOSURES: exposures})
    marts.publish_mart(models[EXPERIMENT_RESULTS], EXPERIMENT_RESULTS, str(tmp_path))

    with caplog.at_level(logging.WARNING, "liftworks"):
        readout = reports.build_experiment_readout(
            spark,
            str(tmp_path),
            models[STG_EXPERIMENT],
            alpha=0.3,
            threshold_pp=6,
            horizon_days=2,
        )
    assert "sample ratio mismatch: 100 control and 200 treatment users" in caplog.text
    decision = readout.select("verdict", "practical", "test_days", "monthly_delta")
    assert_rows_equal(decision, [("GO", "below_threshold", 1, 30.0)])

    headline = reports.experiment_dashboard(spark, str(tmp_path))["experiment_headline"]
    assert_rows_equal(
        headline.select("srm_flag", "rel_lift_pct", "ci_low_pp"),
        [(True, 50.0, readout.first().ci_low_pp)],
    )
    shares = headline.select("control_share_pct", "treatment_share_pct", "z_stat")
    assert_rows_equal(shares, [(100 / 3, 200 / 3, readout.first().z_stat)])


def test_export_overwrites_previous_export(spark, models_of, tmp_path):
    results = models_of(SAMPLE_TABLES)[EXPERIMENT_RESULTS]
    path = str(tmp_path)
    (tmp_path / "_notes.txt").write_text("not the export's")
    exports.export_arm_cohort(results, path, "control")
    exported_df = exports.export_arm_cohort(results, path, "treatment", "UK")
    expected = [(2, "treatment", "new_page", 1, "UK")]
    for df in (
        exported_df,
        spark.read.parquet(path),
        spark.read.parquet(path, recursiveFileLookup=True),
    ):
        assert_rows_equal(df, expected)
    assert pq.read_table(path).num_rows == 1 and (tmp_path / "_notes.txt").exists()
    with pytest.raises(ValueError, match="arm must be"):
        exports.export_arm_cohort(results, path, "Treatment")


def test_failed_export_preserves_previous_export_and_unrelated_files(spark, tmp_path):
    (tmp_path / "export-own.parquet").touch()
    previous_df = exports.export_rows(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="power cut"):
        exports.export_rows(
            spark.range(9).selectExpr("int(raise_error('power cut')) AS id"),
            str(tmp_path),
        )
    assert previous_df.count() == 3
    assert (
        exports.export_rows(spark.range(0), str(tmp_path)).isEmpty()
        and (tmp_path / "export-own.parquet").exists()
    )


@pytest.mark.parametrize("rebuild", [marts.build_experiment_results, build_warehouse])
def test_merge_does_not_reinsert_user_excluded_by_full_build(
    spark, models_of, tmp_path, monkeypatch, rebuild
):
    start = datetime(2025, 3, 1)
    output_dir = str(tmp_path)
    initial_batch = [(user_id, start, "control", "old_page", 0) for user_id in (1, 2)]
    crossover_models = models_of(
        {catalog.EXPOSURES: [*initial_batch, (2, start, "treatment", "new_page", 0)]}
    )

    def merge(rows):
        models = models_of({catalog.EXPOSURES: rows})
        return merge_delivery(
            models[STG_EXPERIMENT], models[STG_COUNTRIES], output_dir
        ).select("user_id", "converted")

    merge(initial_batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "liftworks.plans.incremental.write_mart", lambda *args, **kwargs: 1 / 0
        )
        rebuild(crossover_models, output_dir)
    # The rebuild failed between its two table writes, so the mart and its summaries are still at their previous versions.
    assert_rows_equal(
        merge([(2, datetime(2025, 2, 2), "control", "old_page", 1)]), [(1, 0), (2, 1)]
    )
    rebuild(crossover_models, output_dir)
    assert_rows_equal(
        merge(
            [(uid, datetime(2025, 2, 1), "control", "old_page", 1) for uid in (1, 2, 3)]
        ),
        [(1, 1), (3, 1)],
    )


def test_new_session_opens_all_models_without_quarantined_rows(
    spark, odd_tables, tmp_path
):
    raw_dir = write_csv_exports(tmp_path / "raw", odd_tables)
    output_dir = tmp_path / "out"
    build_warehouse(Models.from_csv(spark, raw_dir, multiline=True), str(output_dir))
    files_before = sorted(output_dir.rglob("*"))
    new_session = spark.newSession()
    assert list(open_warehouse(new_session, str(output_dir))) == [
        FUNNEL_METRICS,
        FUNNEL_SEGMENTS,
        EXPERIMENT_RESULTS,
    ]
    with stored_plans() as write_plans:
        open_warehouse(
            new_session,
            str(output_dir),
            Models.from_csv(new_session, raw_dir, multiline=True),
        )
    for name in MODELS:
        assert_rows_equal(
            new_session.sql(f"SELECT * FROM {name}"), spark.table(name).collect()
        )
    assert not write_plans and sorted(output_dir.rglob("*")) == files_before
    with pytest.raises(FileNotFoundError):
        open_warehouse(new_session, raw_dir)


@pytest.mark.parametrize(
    ("build", "sources"),
    [
        (build_warehouse, 7),
        (marts.build_funnel_metrics, 4),
        (marts.build_funnel_segments, 5),
        (marts.build_experiment_results, 2),
    ],
)
def test_build_scans_each_csv_source_once(csv_models, tmp_path, build, sources):
    with stored_plans() as plans:
        build(csv_models(INVALID_TABLES), str(tmp_path))
    assert sum(plan.count("FileScan csv") for plan in plans) == sources


def test_quality_report_computes_each_intermediate_model_once(spark, odd_dir):
    with stored_plans() as plans:
        quality_report(spark, odd_dir)
    assert len(find_file_scans(plans, odd_dir)) == len(catalog.WAREHOUSE_SOURCES)


def test_daily_load_filters_every_table_before_shuffle(models_of, tmp_path):
    backdated = [(3, date(2024, 1, 1), "Mobile", "Male")]
    models = models_of(
        {**SAMPLE_TABLES, catalog.PROFILES: SAMPLE_TABLES[catalog.PROFILES] + backdated}
    )
    day = date(2024, 1, 2)
    with stored_plans() as plans:
        funnel_df = load_daily_funnel(
            models.steps(), models[STG_USERS], str(tmp_path), 1, day, day
        )
    assert_rows_equal(funnel_df, [(day, "mobile", 1, 0, 1, 0, 1)])
    assert (
        "GreaterThanOrEqual(session_date,2024-01-02)" in plans[0]
        and plans[0].count("LeftSemi") == 5
    )
