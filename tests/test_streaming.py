"""Test that streaming jobs match their batch equivalents on the data delivered, across restarts and batch replays."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from liftworks.definitions import DIMENSIONS
from liftworks.operators import cleaning, diagnostics, experiment, funnel, journey
from liftworks.operators.staging import stage_experiment
from liftworks.plans.models import (
    EXPERIMENT_KEYS,
    STG_COUNTRIES,
    STG_USERS,
    Models,
    stage_portfolio,
)
from liftworks.sources.catalog import (
    EVENTS,
    EXPOSURES,
    PORTFOLIO_EXPOSURES,
    STEP_SOURCES,
)
from liftworks.sources.readers import read_parquet_stream
from liftworks.sources.tables import StoredTable
from liftworks.streaming.exposures import CleanUsers, ExposureIngest, HourlyExposures
from liftworks.streaming.funnel import FunnelSegments
from liftworks.streaming.portfolio import ContaminationAlerts, PortfolioMonitor
from liftworks.streaming.sightings import _encode_berger_code
from liftworks.streaming.signups import SignupAbandonment
from tests.compare import assert_rows_equal, find_file_scans, stored_plans
from tests.made_up import write_rows

NOON = datetime(2025, 3, 8, 12)
DAY = timedelta(days=1)


class LandingFolder:
    """A landing directory that receives Parquet files for one source."""

    def __init__(self, spark, base_dir, source):
        self._spark = spark
        self._folder = base_dir / source.name
        self._source = source
        self._folder.mkdir()
        self._files = 0

    def deliver(self, rows, days_old=0):
        self._files += 1
        path = self._folder / f"{self._files}.parquet"
        mtime = (datetime.now() - days_old * DAY).timestamp()
        write_rows(path, self._source, rows)
        os.utime(path, (mtime, mtime))

    def stream(self):
        return read_parquet_stream(
            self._spark, str(self._folder), self._source, files_per_batch=1
        )

    def so_far(self):
        return self._spark.read.schema(self._source.schema).parquet(str(self._folder))


def _raise_simulated_crash(*args, **kwargs):
    raise RuntimeError("power cut")


def _crash_before_commit(job, stream_df):
    """Fail a job after it writes a micro-batch but before the checkpoint commit, so the batch is replayed."""
    original_store = job.store
    job.store = lambda batch_df, batch_id: _raise_simulated_crash(
        original_store(batch_df, batch_id)
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df, partitions=2)


def _assert_stream_matches_batch(
    spark, base_dir, job_factory, source, rows, compute_expected
):
    """Assert that streaming output matches the batch result across a restart and a crash.

    `rows` are delivered in three files, the last with its modification time backdated by 30 days.
    """
    landing = LandingFolder(spark, base_dir, source)
    create_job = partial(job_factory, spark, str(base_dir))
    landing.deliver(rows[0::3])
    assert_rows_equal(
        create_job().catch_up(landing.stream(), partitions=2),
        compute_expected(landing.so_far()),
    )
    landing.deliver(rows[1::3])
    _crash_before_commit(create_job(), landing.stream())
    landing.deliver(rows[2::3], days_old=30)
    assert_rows_equal(
        create_job().catch_up(landing.stream(), partitions=2),
        compute_expected(landing.so_far()),
    )


def test_exposure_ingest(spark, tmp_path, odd_tables):
    _assert_stream_matches_batch(
        spark,
        tmp_path,
        ExposureIngest,
        EXPOSURES,
        odd_tables[EXPOSURES],
        lambda raw: set(raw.collect()),
    )


def test_hourly_exposures(spark, tmp_path, odd_tables):
    def compute_expected(raw):
        return diagnostics.hourly_exposures(stage_experiment(raw)).collect()

    _assert_stream_matches_batch(
        spark,
        tmp_path,
        HourlyExposures,
        EXPOSURES,
        odd_tables[EXPOSURES],
        compute_expected,
    )


def test_clean_users(spark, tmp_path, odd_tables, odd_dir):
    countries_df = Models.from_parquet(spark, odd_dir)[STG_COUNTRIES]

    def compute_expected(raw):
        clean_df = cleaning.clean_users(stage_experiment(raw))
        return cleaning.experiment_results(
            cleaning.attach_country(clean_df, countries_df)
        ).collect()

    job_factory = partial(CleanUsers, countries=countries_df)
    _assert_stream_matches_batch(
        spark, tmp_path, job_factory, EXPOSURES, odd_tables[EXPOSURES], compute_expected
    )


def test_contamination_alerts(spark, tmp_path, odd_tables):
    def compute_expected(raw):
        contaminated_df = cleaning.find_contaminated_users(
            cleaning.filter_valid_assignments(stage_portfolio(raw)), EXPERIMENT_KEYS
        )
        return contaminated_df.select("experiment_id", "user_id").collect()

    rows = odd_tables[PORTFOLIO_EXPOSURES]
    _assert_stream_matches_batch(
        spark,
        tmp_path,
        ContaminationAlerts,
        PORTFOLIO_EXPOSURES,
        rows,
        compute_expected,
    )


def test_alert_is_emitted_once_when_cached_batch_is_evicted(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, PORTFOLIO_EXPOSURES)
    job = ContaminationAlerts(spark, str(tmp_path))
    original_store = job.store
    job.store = lambda batch_df, batch_id: original_store(
        batch_df.unpersist(blocking=True), batch_id
    )
    control_row = (1, 7, None, "control", "old_page", 0)
    treatment_row = (1, 7, None, "treatment", "new_page", 0)
    for row, expected_alerts in (
        (control_row, []),
        (treatment_row, [(1, 7)]),
        (treatment_row, [(1, 7)]),
    ):
        landing.deliver([row])
        assert_rows_equal(job.catch_up(landing.stream(), partitions=2), expected_alerts)


def _scoreboard(raw):
    counts_df = experiment.arm_counts(
        cleaning.clean_users(stage_portfolio(raw), EXPERIMENT_KEYS), EXPERIMENT_KEYS
    )
    return (
        experiment.with_split_check(experiment.with_lift(counts_df))
        .drop("rel_lift_pct", "chi2")
        .collect()
    )


def test_portfolio_monitor(spark, tmp_path, odd_tables):
    _assert_stream_matches_batch(
        spark,
        tmp_path,
        PortfolioMonitor,
        PORTFOLIO_EXPOSURES,
        odd_tables[PORTFOLIO_EXPOSURES],
        _scoreboard,
    )


def test_portfolio_monitor_recovers_from_crash_between_state_update_and_table_write(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, PORTFOLIO_EXPOSURES)
    job = PortfolioMonitor(spark, str(tmp_path))
    landing.deliver(
        [(1, 7, NOON, "control", "old_page", 1), (2, 7, NOON, "control", "old_page", 1)]
    )
    job.catch_up(landing.stream(), partitions=2)

    landing.deliver(
        [
            (1, 7, NOON - DAY, "control", "old_page", 0),
            (2, 7, None, "treatment", "new_page", 0),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "replace", _raise_simulated_crash)
        job.catch_up(landing.stream(), partitions=2)
    assert_rows_equal(
        job.catch_up(landing.stream()).select("experiment_id", *experiment.ARM_COUNTS),
        [(1, 1, 0, 0, 0)],
    )


def _expected_abandoned_signups(raw):
    events = [
        row for row in raw.collect() if row.user_id is not None and row.ts is not None
    ]
    max_ts = max(row.ts for row in events)
    purchases = [row for row in events if row.event_type == "purchase"]
    return {
        (user_id, ts, ts + DAY)
        for user_id, ts, event_type in events
        if event_type == "signup"
        and ts + DAY < max_ts
        and not any(
            row.user_id == user_id and ts <= row.ts <= ts + DAY for row in purchases
        )
    }


def test_signup_abandonment(spark, tmp_path, odd_tables):
    _assert_stream_matches_batch(
        spark,
        tmp_path,
        SignupAbandonment,
        EVENTS,
        odd_tables[EVENTS],
        _expected_abandoned_signups,
    )


def test_signup_is_marked_abandoned_after_deadline_and_retracted_by_late_arriving_purchase(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path, EVENTS)
    job = SignupAbandonment(spark, str(tmp_path))
    batches = [
        (
            [
                (1, NOON, "signup"),
                (2, NOON + DAY, "view"),
                (None, NOON + 2 * DAY, "view"),
            ],
            [],
        ),
        ([(2, NOON + DAY + timedelta(microseconds=1), None)], [(1, NOON, NOON + DAY)]),
        ([(1, NOON + DAY, "purchase")], []),
    ]
    for rows, expected in batches:
        landing.deliver(rows)
        assert_rows_equal(job.catch_up(landing.stream(), partitions=2), expected)


def test_funnel_segments_counts_out_of_order_steps(
    spark, tmp_path, odd_tables, odd_dir
):
    users_df = Models.from_parquet(spark, odd_dir)[STG_USERS]
    landing_by_step = {
        step: LandingFolder(spark, tmp_path, source)
        for step, source in STEP_SOURCES.items()
    }
    stream_df = journey.union_step_ids(
        {step: landing.stream() for step, landing in landing_by_step.items()}
    )
    for chunk_index in range(3):
        for step, landing in landing_by_step.items():
            landing.deliver(
                odd_tables[STEP_SOURCES[step]][chunk_index::3],
                days_old=30 * (chunk_index == 2),
            )
        job = FunnelSegments(spark, str(tmp_path), users_df)
        if chunk_index == 1:
            _crash_before_commit(job, stream_df)
            continue
        flags_df = journey.step_flags(
            {step: landing.so_far() for step, landing in landing_by_step.items()}
        )
        expected_df = funnel.funnel_counts(
            journey.build_visitors(flags_df, users_df), by=DIMENSIONS
        )
        assert_rows_equal(job.catch_up(stream_df, partitions=2), expected_df.collect())


def test_running_job_writes_each_micro_batch(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, EXPOSURES)
    job = HourlyExposures(spark, str(tmp_path))
    query = job.start(landing.stream(), every="100 milliseconds", partitions=2)
    try:
        for expected_count in (1, 2):
            landing.deliver([(1, NOON, "control", "old_page", 0)])
            query.processAllAvailable()
            assert job.read().agg(F.sum("exposures")).first()[0] == expected_count
    finally:
        query.stop()


def test_berger_codes_are_unique_and_never_subsets_of_each_other(spark):
    timestamps_ms = [
        0,
        2**42 - 1,
        *range(2**40 - 100, 2**40 + 100),
        *range(1_800_000_000_000, 1_800_000_000_200),
    ]
    millis_col = F.explode(F.lit(timestamps_ms))
    masks = [
        mask
        for (mask,) in spark.range(1)
        .select(millis_col)
        .select(_encode_berger_code(F.timestamp_millis("col")))
        .collect()
    ]
    assert len(set(masks)) == 402 and all(
        other & ~mask for mask in masks for other in masks if other != mask
    )


def test_small_batch_avoids_scanning_full_state_and_static_table(
    spark, tmp_path, odd_tables, odd_dir
):
    models = Models.from_parquet(spark, odd_dir)
    home_step = next(iter(STEP_SOURCES))
    cases = [
        (
            partial(CleanUsers, countries=models[STG_COUNTRIES]),
            EXPOSURES,
            (1, NOON, "control", "old_page", 0),
        ),
        (
            partial(FunnelSegments, users=models[STG_USERS]),
            STEP_SOURCES[home_step],
            (1, "page"),
        ),
        (PortfolioMonitor, PORTFOLIO_EXPOSURES, (1, 1, NOON, "control", "old_page", 0)),
    ]
    for job_factory, source, row in cases:
        landing = LandingFolder(spark, tmp_path, source)
        job = job_factory(spark, f"{tmp_path}/{source.name}-job")
        stream_df = (
            journey.union_step_ids({home_step: landing.stream()})
            if source == STEP_SOURCES[home_step]
            else landing.stream()
        )
        landing.deliver(odd_tables[source])
        job.catch_up(stream_df, partitions=2)
        landing.deliver([row])
        with stored_plans() as plans:
            query = job.start(stream_df)
            query.awaitTermination()
        (progress,) = query.recentProgress
        assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
            1,
            1,
        )
        assert not find_file_scans(plans, "user_id")


def test_signup_abandonment_prunes_state_partitions_to_batch_dates(
    spark, tmp_path, odd_tables
):
    landing = LandingFolder(spark, tmp_path, EVENTS)
    job = SignupAbandonment(spark, str(tmp_path))
    landing.deliver(odd_tables[EVENTS])
    job.catch_up(landing.stream(), partitions=2)
    landing.deliver([(1, NOON, "signup")])
    with stored_plans() as plans:
        job.catch_up(landing.stream())
    state_scans = find_file_scans(plans, "unsettled_signups")
    assert state_scans and all(
        "2025-03-08" in scan.partition("PartitionFilters")[2] for scan in state_scans
    )


def test_clean_users_state_partitions_scale_with_exposure_and_country_rows(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    rows_per_partition = CleanUsers.rows_per_partition
    countries_df = spark.range(2 * cores * rows_per_partition).selectExpr(
        "id AS user_id", "'US' AS country"
    )
    job = CleanUsers(spark, str(tmp_path), countries_df)
    assert [
        job.partitions_for(row_count)
        for row_count in (0, 1, 60 * cores * rows_per_partition)
    ] == [2 * cores, 3 * cores, 62 * cores]


def test_portfolio_monitor_uses_more_partitions_for_wide_state_rows(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    monitor, alerts = (
        job_cls(spark, str(tmp_path))
        for job_cls in (PortfolioMonitor, ContaminationAlerts)
    )
    assert monitor.partitions_for(0) == cores
    assert [job.partitions_for(cores * 12_000_000) for job in (monitor, alerts)] == [
        24 * cores,
        6 * cores,
    ]


def test_funnel_segments_state_partitions_scale_with_step_and_profile_rows(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    rows_per_partition = FunnelSegments.rows_per_partition
    job = FunnelSegments(
        spark,
        str(tmp_path),
        spark.range(3 * cores * rows_per_partition).toDF("user_id"),
    )
    assert [
        job.partitions_for(row_count)
        for row_count in (0, 10 * cores * rows_per_partition)
    ] == [3 * cores, 13 * cores]
