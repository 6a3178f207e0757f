"""Tests for CSV ingestion against a pure-Python reference parser. All malformed input is synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from liftworks.definitions import FUNNEL
from liftworks.functions.csv_text import field_text, split_record
from liftworks.operators.deliveries import audit_deliveries, parse_records
from liftworks.plans import ingest
from liftworks.plans.from_deliveries import build_from_deliveries
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    STAGING_MODELS,
)
from liftworks.queries import deliveries
from liftworks.queries.cleaning import EXPERIMENT_RESULTS_SQL
from liftworks.queries.funnel import FUNNEL_METRICS_SQL
from liftworks.queries.segments import FUNNEL_SEGMENTS_SQL
from liftworks.session import scoped_settings
from liftworks.sources import catalog
from liftworks.sources.readers import create_local_df, read_raw_csv_files, scan_parquet
from liftworks.sources.tables import read_mart
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    run_sql,
    find_file_scans,
    stored_plans,
)
from tests.made_up import write_tables


def _parse_csv_line(line):
    """Split a line into fields per RFC 4180, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else ("quoted", fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def _parse_value(text, data_type):
    """Parse a field as the given data type. Raise ValueError if it is malformed."""
    if not text or data_type == "string":
        return text or None
    digit_mask = re.sub("[0-9]", "9", text)
    if data_type == "date" and digit_mask == "9999-99-99":
        return datetime.strptime(text, "%Y-%m-%d").date()
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"9999-99-99 99:99:99(\.9{1,6})?", digit_mask
    ):
        return datetime.fromisoformat(text)
    bound = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if re.fullmatch("-?9+", digit_mask) and -bound <= int(text) < bound:
        return int(text)
    raise ValueError(text)


def _parse_record(header, cells, fields):
    """Return a record's parse outcome and its values, which are None if it is rejected."""
    if header is None or any(header.count(field.header) != 1 for field in fields):
        return "header", None
    if cells is None or len(cells) != len(header):
        return "quoting" if cells is None else "field_count", None
    values = []
    for field in fields:
        try:
            values.append(
                _parse_value(cells[header.index(field.header)], field.data_type)
            )
        except ValueError:
            return f"malformed {field.header}", None
    return "accepted", values


def _read_files(data_dir, source_name, fields):
    files = run_sql(
        f"SELECT file_id, csv_text FROM raw_csv_files WHERE source_name = '{source_name}'",
        data_dir,
    )
    for file_id, text in files.fetchall():
        records = [
            _parse_csv_line(line)
            for line in text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
            if line
        ]
        yield from (
            (file_id, *_parse_record(records[0], cells, fields))
            for cells in records[1:]
        )


def _read_accepted_records(data_dir, source_name, fields):
    return [
        (file_id, *values)
        for file_id, _, values in _read_files(data_dir, source_name, fields)
        if values
    ]


def test_split_record_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    lines_df = create_local_df(spark, [(line,) for line in lines], "line string")
    actual = dict(
        lines_df.select(
            "line", F.transform(split_record(F.col("line")), field_text)
        ).collect()
    )
    for line in lines:
        cells = _parse_csv_line(line)
        assert actual[line] == (cells and [cell or None for cell in cells]), line


def test_dry_run_counts_records_by_outcome(spark, data_dir):
    file_ids_by_outcome = defaultdict(list)
    for source in catalog.WAREHOUSE_SOURCES:
        fields = (
            [catalog.USER_ID]
            if source in catalog.STEP_SOURCES.values()
            else source.fields
        )
        for file_id, outcome, _ in _read_files(data_dir, source.name, fields):
            file_ids_by_outcome[source.name, outcome].append(file_id)
    expected = [(*key, len(ids), min(ids)) for key, ids in file_ids_by_outcome.items()]
    assert_rows_equal(deliveries.csv_load_dry_run(spark, data_dir), expected)


def test_ingests_exposure_files(spark, data_dir):
    expected = _read_accepted_records(data_dir, "ab_data", catalog.EXPOSURES.fields)
    assert_rows_equal(deliveries.ingest_exposure_csv(spark, data_dir), expected)


def test_ingests_country_files(spark, data_dir):
    expected = _read_accepted_records(
        data_dir, "countries", catalog.USER_COUNTRIES.fields
    )
    assert_rows_equal(deliveries.ingest_country_csv(spark, data_dir), expected)


def test_ingests_profile_files(spark, data_dir):
    accepted = _read_accepted_records(data_dir, "user_table", catalog.PROFILES.fields)
    expected = [
        (*row, device and device.lower(), sex and sex.lower())
        for *row, device, sex in accepted
    ]
    assert_rows_equal(deliveries.ingest_profile_csv(spark, data_dir), expected)


def test_ingests_step_files(spark, data_dir):
    expected = [
        (file_id, step_order, user_id)
        for step_order, source in enumerate(catalog.STEP_SOURCES.values(), start=1)
        for file_id, user_id in _read_accepted_records(
            data_dir, source.name, [catalog.USER_ID]
        )
    ]
    assert_rows_equal(deliveries.ingest_step_csv(spark, data_dir), expected)


def _files(spark, source_name, *texts):
    rows = [(file_id, source_name, text) for file_id, text in enumerate(texts)]
    return create_local_df(spark, rows, catalog.CSV_FILES.schema)


def test_rejected_records_are_stored_with_file_position_reason_and_text(
    spark, tmp_path
):
    files_df = _files(
        spark,
        "countries",
        'country,user_id\nUS,1\n\n"UK,2\nCA\nU"S,4\nUS, 5\n"",""',
        "uid,country\n7,US",
    )
    ingest.ingest_countries(files_df, str(tmp_path))
    ingested = ingest.read_ingested(spark, str(tmp_path))
    assert_rows_equal(ingested.staged, [(0, 1, "US"), (0, None, None)])
    assert_rows_equal(
        ingested.rejected.drop("source_name"),
        [
            (0, 2, "quoting", '"UK,2'),
            (0, 3, "field_count", "CA"),
            (0, 4, "quoting", 'U"S,4'),
            (0, 5, "malformed user_id", "US, 5"),
            (1, 1, "header", "7,US"),
        ],
    )


@pytest.mark.parametrize(
    ("data_type", "sound", "malformed"),
    [
        (
            "bigint",
            ["-0", "007", str(-(2**63)), "0" * 40 + "1"],
            ["+1", "1.0", "1e3", "1 ", "-", "٣", str(2**63), "1L"],
        ),
        ("int", [str(2**31 - 1)], [str(2**31)]),
        (
            "date",
            ["2024-02-29", "0001-01-01"],
            ["2025-02-29", "2025-1-01", "2025-01", "0000-01-01", "2025-01-01T"],
        ),
        (
            "timestamp_ntz",
            ["2025-03-09 02:30:00", "2025-03-09 02:30:00.1"],
            [
                "2025-03-09 24:00:00",
                "2025-03-09 23:59:60",
                "2025-03-09 02:30:00.",
                "2025-03-09 02:30:00.1234567",
            ],
        ),
    ],
)
def test_parses_valid_values_and_rejects_malformed_values(
    spark, data_type, sound, malformed
):
    records_df = parse_records(
        _files(spark, "any", "\n".join(["x", *sound, *malformed])),
        [catalog.Field("x", data_type)],
    )
    expected = [(_parse_value(text, data_type), None) for text in sound] + [
        (None, text) for text in malformed
    ]
    assert_rows_equal(records_df.select("x", "record"), expected)


def test_very_long_lines_are_not_truncated(spark):
    value, num_extra_fields = 'a,"b' * 300_000, 50_000
    long_field_csv = 'user_id,country\n1,"' + value.replace('"', '""') + '"'
    many_fields_csv = (
        f"user_id{',x' * num_extra_fields},country\n"
        + "2"
        + ',""' * num_extra_fields
        + ",US"
    )
    records_df = parse_records(
        _files(spark, "countries", long_field_csv, many_fields_csv),
        catalog.USER_COUNTRIES.fields,
    )
    assert_rows_equal(records_df.select("user_id", "country"), [(1, value), (2, "US")])


def test_large_file_is_parsed_across_multiple_partitions(spark):
    files_df = _files(
        spark, "any", "\n".join(["user_id", *map(str, range(5000))]), "user_id\n-1"
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records_df = parse_records(files_df, [catalog.USER_ID], spread=True)
        rows = records_df.select(
            "record_no", "user_id", F.spark_partition_id()
        ).collect()
    assert_rows_equal(
        (row[:2] for row in rows), [(1, -1), *enumerate(range(5000), start=1)]
    )
    assert len({partition_id for *_, partition_id in rows}) >= 8


def test_dates_before_the_gregorian_calendar_can_be_stored(spark, tmp_path):
    files_df = _files(spark, "user_table", "user_id,date,device,sex\n1,0025-03-01,A,B")
    ingested = ingest.ingest_profiles(files_df, str(tmp_path))
    assert_rows_equal(ingested.staged, [(0, 1, datetime(25, 3, 1).date(), "a", "b")])


@pytest.mark.parametrize(
    "query", [deliveries.csv_load_dry_run, deliveries.ingest_exposure_csv]
)
def test_load_scans_csv_text_once(spark, odd_dir, query):
    with stored_plans() as plans:
        plans.append(get_executed_plan(query(spark, odd_dir)))
    assert len(find_file_scans(plans, "csv_text")) == 1


def test_audit_includes_empty_raw_csv_file(spark, tmp_path):
    (tmp_path / "countries").mkdir()
    (tmp_path / "countries" / "full.csv").write_text("user_id,country\n1,US")
    (tmp_path / "countries" / "empty.csv").touch()
    audit_df = audit_deliveries(read_raw_csv_files(spark, str(tmp_path)))
    expected = [("countries", "", 1), ("countries", "country,user_id", 0)]
    assert_rows_equal(
        audit_df.select("source_name", "missing_columns", "data_lines"), expected
    )


def test_marts_from_deliveries_match_marts_from_accepted_records(
    spark, data_dir, tmp_path
):
    audit_rows = run_sql(deliveries.CSV_DELIVERY_AUDIT_SQL, data_dir).fetchall()
    resent_files = {
        file_id: name
        for file_id, name, *_, resend_of in audit_rows
        if resend_of is not None
    }
    tables, expected = {}, []
    for model, source in zip(STAGING_MODELS, catalog.WAREHOUSE_SOURCES, strict=True):
        fields = [field for field in source.fields if field.name != "page"]
        records = [
            values
            for file_id, _, values in _read_files(data_dir, source.name, fields)
            if file_id not in resent_files
        ]
        tables[source] = [
            (*values, None)[: len(source.fields)] for values in records if values
        ]
        counts = (
            len(tables[source]),
            records.count(None),
            list(resent_files.values()).count(source.name),
        )
        metrics = zip(("accepted", "rejected", "resent_files"), counts, strict=True)
        expected += [(model.name, "all", "all", *metric) for metric in metrics]

    output_dir = str(tmp_path / "out")
    accepted_dir = write_tables(tmp_path / "accepted", tables)
    summary_df = build_from_deliveries(
        scan_parquet(spark, data_dir, catalog.CSV_FILES), output_dir
    )
    sql_by_mart = {
        FUNNEL_METRICS: FUNNEL_METRICS_SQL,
        FUNNEL_SEGMENTS: FUNNEL_SEGMENTS_SQL,
        EXPERIMENT_RESULTS: EXPERIMENT_RESULTS_SQL,
    }
    for name, sql in sql_by_mart.items():
        assert_matches_sql(read_mart(spark, f"{output_dir}/{name}"), sql, accepted_dir)
    assert read_mart(spark, f"{output_dir}/quality_report").count() == 43

    for step, _, users, *_ in run_sql(FUNNEL_METRICS_SQL, accepted_dir).fetchall():
        expected.append((FUNNEL_METRICS, step, "all", "users", users))
    for row in run_sql(FUNNEL_SEGMENTS_SQL, accepted_dir).fetchall():
        expected += [
            (FUNNEL_SEGMENTS, *row[:2], step.users, n)
            for step, n in zip(FUNNEL, row[2:6], strict=True)
        ]
    cohorts_sql = f"SELECT experiment_group, country, count(*), sum(converted) FROM ({EXPERIMENT_RESULTS_SQL}) GROUP BY ALL"
    for *cohort, users, conversions in run_sql(cohorts_sql, accepted_dir).fetchall():
        expected.append((EXPERIMENT_RESULTS, *cohort, "users", users))
        expected.append((EXPERIMENT_RESULTS, *cohort, "conversions", conversions))
    assert_rows_equal(summary_df, expected)
