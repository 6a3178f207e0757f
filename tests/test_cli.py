"""End-to-end CLI tests on a small sample dataset."""

from __future__ import annotations

import pytest

from liftworks.cli import main
from liftworks.plans.ingest import read_ingested
from liftworks.sources.catalog import EXPOSURES, USER_COUNTRIES
from liftworks.sources.readers import read_raw_csv_files
from liftworks.sources.tables import read_mart
from tests.compare import assert_rows_equal
from tests.made_up import SAMPLE_TABLES, write_csv_exports, write_rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, odd_dir):
    root = tmp_path_factory.mktemp("shop")
    raw_dir = write_csv_exports(root / "raw", SAMPLE_TABLES)
    marts_dir = str(root / "marts")
    write_rows(
        root / "inbox" / EXPOSURES.name / "first.parquet",
        EXPOSURES,
        SAMPLE_TABLES[EXPOSURES],
    )
    assert main(["build", "--raw", raw_dir, "--out", marts_dir]) == 0
    return {
        "raw": raw_dir,
        "marts": marts_dir,
        "inbox": root / "inbox",
        "data": odd_dir,
    }


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("mart mart_funnel_metrics --raw {raw} --out {out}", "Confirmation Page"),
        ("report funnel-study --marts {marts} --out {out}", "Cumulative % (from home)"),
        ("readout --marts {marts} --raw {raw} --alpha 0.1", "NO-GO"),
        ("sql --marts {marts} --raw {raw} SELECT*FROM`stg_users`", "signup_date"),
        ("report overview --marts {marts} --out {out}", "treatment_share_pct"),
        ("build-delivered --data {data} --out {out}", "resent_files"),
        ("rollup device desktop --marts {marts}", "66.67"),
        ("merge --raw {raw} --out {out}", "Unknown"),
        (
            "load-days --raw {raw} --out {out} --load-no 4 --first-date 2024-01-03",
            "2024-01-03",
        ),
        (
            "export-cohort --marts {marts} --out {out} --arm treatment --country UK",
            "new_page",
        ),
        ("export-abandoners --raw {raw} --out {out}", "2024-01-02"),
        ("load-csv profiles --data {data} --out {out}", "field_count"),
        (
            "stream clean-users --inbox {inbox} --raw {raw} --out {out} --tidy",
            "Unknown",
        ),
        ("query funnel_counts --data {data} --out {out}", "home_users"),
        ("folders {marts}/mart_funnel_metrics", "-full-"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_succeeds_and_prints_expected_output(
    folders, tmp_path, capsys, command, printed
):
    assert main(command.format(out=tmp_path, **folders).split()) == 0
    assert printed in capsys.readouterr().out


def test_failed_checks_set_the_exit_status(spark, tmp_path):
    raw_dir = write_csv_exports(
        tmp_path / "raw", {**SAMPLE_TABLES, USER_COUNTRIES: [(1, "MX")]}
    )
    (tmp_path / "checks.toml").write_text(
        '[stg_countries]\naccepted_values.country = ["US"]\n'
    )
    assert (
        main(
            [
                "check",
                "--raw",
                raw_dir,
                "--out",
                f"{tmp_path}/report",
                "--checks",
                f"{tmp_path}/checks.toml",
            ]
        )
        == 1
    )
    assert read_mart(spark, f"{tmp_path}/report").count() == 1
    assert (
        main(
            ["build", "--raw", raw_dir, "--out", f"{tmp_path}/marts", "--no-set-aside"]
        )
        == 1
    )


def test_loads_raw_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "files" / "countries").mkdir(parents=True)
    # The malformed user_id in the last record is synthetic test data.
    for name, text in (
        ("monday", "user_id,country\n1,US\n"),
        ("tuesday", "country,user_id\nUK,2\nCA,x3\n"),
    ):
        (tmp_path / "files" / "countries" / f"{name}.csv").write_text(text)
    assert (
        main(
            [
                "load-csv",
                "countries",
                "--loose",
                "--data",
                f"{tmp_path}/files",
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )

    ingested = read_ingested(spark, f"{tmp_path}/out")
    assert_rows_equal(ingested.staged.drop("file_id"), [(1, "US"), (2, "UK")])
    (rejected_row,) = ingested.rejected.join(
        read_raw_csv_files(spark, f"{tmp_path}/files"), "file_id"
    ).collect()
    assert rejected_row.record == "CA,x3" and rejected_row.path.endswith("tuesday.csv")


def test_missing_mart_logs_a_clear_error(spark, tmp_path, caplog):
    assert main(["rollup", "device", "mobile", "--marts", str(tmp_path)]) == 2
    assert "no table has been stored" in caplog.text
