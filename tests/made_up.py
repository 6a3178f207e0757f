"""Synthetic source tables for tests. All users, events and data quality issues are fictitious."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import ARMS, EXPECTED_PAGES
from liftworks.functions.rows import explode_records
from liftworks.sources import catalog
from liftworks.sources.catalog import Source
from liftworks.sources.readers import create_local_df

Tables = Mapping[Source, Sequence[tuple]]

ALL_SOURCES = (
    *catalog.WAREHOUSE_SOURCES,
    catalog.INCREMENTAL_EXPOSURES,
    catalog.PORTFOLIO_EXPOSURES,
    catalog.FOLLOWUP_EXPOSURES,
    catalog.CONVERSION_HISTORY,
    catalog.EVENTS,
    catalog.CSV_FILES,
)
BOT, MONITOR = 2**63 - 1, -(2**63)

# The logs span the spring DST transition in New York, the session time zone used by the tests.
_START_TIME = datetime(2025, 3, 8, 22)
_EDGE_CASE_STRINGS = (
    *(None, "", " ", "NULL", "Unknown", "Mobile ", "MÓVIL", "😀", "ﬁ"),
    *(
        '"',
        '""',
        'say "hi", twice',
        "two\nlines",
        "cut\r",
        "cr\r\nlf",
        "c:\\temp\\",
        "#note",
        "nul\0",
    ),
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, source: Source, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the source's schema."""
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.data_type]) for field in source.fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write one Parquet file per source. Sources missing from `tables` are written as empty tables."""
    for source in ALL_SOURCES:
        write_rows(
            output_dir / f"{source.name}.parquet", source, tables.get(source, ())
        )
    return str(output_dir)


def _inject_noise(
    rng: random.Random, rows: list[tuple], rate: float = 0.02
) -> list[tuple]:
    """Replace random values with nulls or edge-case strings, duplicate some rows and shuffle the result."""

    def maybe_corrupt(value: object) -> object:
        if rng.random() >= rate:
            return value
        return rng.choice(_EDGE_CASE_STRINGS) if isinstance(value, str) else None

    rows = [tuple(map(maybe_corrupt, row)) for row in rows]
    rows += rng.sample(rows, len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random, days: int) -> datetime:
    """Return a timestamp within 1 microsecond of a 30-minute boundary, so ties and whole-hour gaps are common."""
    return _START_TIME + timedelta(
        minutes=30 * rng.randrange(days * 48), microseconds=rng.choice((0, 0, 0, 1, -1))
    )


def generate_exposures(
    rng: random.Random, users: Iterable[int], lift: float = 0.05, days: int = 18
) -> list[tuple]:
    """Generate an exposure log with repeat visits, timestamp ties, cross-arm users and mismatched pages.

    Includes a monitoring account and a bot that accounts for a third of the rows.
    """
    rows = []
    for user in users:
        arm = rng.choice(ARMS)
        base_time = _generate_timestamp(rng, days)
        for _ in range(rng.choice((1, 1, 2, 3))):
            exposed_arm = rng.choice(ARMS) if rng.random() < 0.08 else arm
            page = EXPECTED_PAGES[
                rng.choice(ARMS) if rng.random() < 0.08 else exposed_arm
            ]
            converted = (
                rng.choice((2, -1))
                if rng.random() < 0.01
                else int(rng.random() < 0.3 + lift * ARMS.index(exposed_arm))
            )
            rows.append(
                (
                    user,
                    rng.choice((base_time, _generate_timestamp(rng, days))),
                    exposed_arm,
                    page,
                    converted,
                )
            )
    for user, arms, count in ((BOT, ARMS, len(rows) // 2), (MONITOR, ARMS[:1], 25)):
        for arm in rng.choices(arms, k=count):
            rows.append(
                (
                    user,
                    _generate_timestamp(rng, 2),
                    arm,
                    EXPECTED_PAGES[arm],
                    rng.randrange(2),
                )
            )
    return _inject_noise(rng, rows)


def generate_portfolio_exposures(rng: random.Random, users: int = 2500) -> list[tuple]:
    """Generate logs for large, tiny, single-arm, null-timestamp and duplicate experiments, plus null-key rows."""
    logs = {
        key: generate_exposures(
            rng, rng.sample(range(users), users // 3), lift=0.06 * key - 0.1
        )
        for key in range(5)
    }
    logs |= {
        key: generate_exposures(
            rng, rng.sample(range(45), rng.choice((2, 30, 40))), days=1
        )
        for key in range(10, 45)
    }
    logs[50] = logs[None] = logs[0]
    logs[51] = [row for row in logs[1] if row[2] == "control"]
    logs[52] = [(user, None, *rest) for user, _, *rest in logs[2]]
    logs[53] = [(*row[:-1], 0) for row in logs[3]]
    logs[54] = [row for row in logs[4] if row[0] == BOT]
    rows = [(key, *row) for key, log in logs.items() for row in log]
    rng.shuffle(rows)
    return rows


def generate_events(rng: random.Random, num_events: int = 3000) -> list[tuple]:
    """Generate a skewed event log in which a bot accounts for a third of the rows."""
    event_types = ("view", "click", "signup", "purchase", "error")
    users = (
        rng.choice((BOT, rng.randrange(60), rng.randrange(60)))
        for _ in range(num_events)
    )
    return _inject_noise(
        rng,
        [
            (user, _generate_timestamp(rng, 9), rng.choice(event_types))
            for user in users
        ],
    )


def generate_funnel_tables(rng: random.Random, num_visitors: int = 3000) -> Tables:
    """Generate funnel tables with skipped steps, a bot, conflicting profiles, a month without visits and an outage."""
    days = [date(2024, 12, 20) + timedelta(days=n) for n in range(115)]
    days = [day for day in days if day.month != 2]
    steps = {
        source: [(BOT, "page")] * (num_visitors // 3)
        for source in catalog.STEP_SOURCES.values()
    }
    profiles = []
    for user in range(-5, num_visitors):
        day, device = rng.choice(days), rng.choice(
            ("Desktop", "Desktop", "DESKTOP", "Mobile", "mobile", "Tablet")
        )
        profiles.append(
            (
                user,
                day,
                device,
                rng.choice(("Female", "Male", "MALE", "female", "Other")),
            )
        )
        if rng.random() < 0.15:
            profiles.append(
                (
                    user,
                    rng.choice((day, rng.choice(days))),
                    rng.choice((device, "Mobile")),
                    "Male",
                )
            )
        is_outage = device.lower() == "desktop" and day.month == 3
        for source, probability in zip(
            steps, (0.95, 0.7, 0.6, 0.02 if is_outage else 0.55), strict=True
        ):
            if rng.random() < probability:
                steps[source].append((user, "page"))
    return {
        source: _inject_noise(rng, rows)
        for source, rows in {**steps, catalog.PROFILES: profiles}.items()
    }


def generate_corrupted_csv_files(rng: random.Random, tables: Tables) -> list[tuple]:
    """Generate CSV exports of sampled table rows with deliberately malformed headers and fields."""
    noise = (
        '"',
        '""',
        ",",
        " ",
        "\r",
        "\n",
        "\r\n",
        "-",
        "+",
        ".",
        "0",
        "9" * 12,
        "٣",
        "\ufeff",
        "\u2028",
        "\\",
        "T",
    )

    def format_noisy_field(value: object) -> str:
        text = "" if value is None else str(value)
        if rng.random() < 0.2:
            text = '"' + text.replace('"', '""') + '"'
        if rng.random() < 0.04:
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(noise)
                + text[position + rng.randrange(2) :]
            )
        return text

    files = [
        ("ab_data", ""),
        ("ab_data", ""),
        ("countries", ""),
        ("other", "\ufeff\r\n\n"),
        ("other", 'b,,b,"a",page'),
    ]
    for source in rng.choices(catalog.WAREHOUSE_SOURCES, k=120):
        column_indices = [
            *range(len(source.fields)),
            *rng.choice(((), (), (), (-1,), (-1, -1), (0,))),
        ]
        rng.shuffle(column_indices)
        rows = [[*(field.header for field in source.fields), "note"]]
        rows += [
            [*row, "a, b"]
            for row in rng.sample(list(tables[source]), rng.choice((0, 5, 40)))
        ]
        line_ending = rng.choice(("\n", "\r\n", "\n\n"))
        text = rng.choice(("", "\ufeff")) + line_ending.join(
            ",".join(format_noisy_field(row[i]) for i in column_indices) for row in rows
        )
        files.append((source.name, text + rng.choice(("", line_ending, "\r"))))
    files += rng.choices(files, k=15)
    return [
        (file_id, *file)
        for file_id, file in zip(
            rng.sample(range(1000), len(files)), files, strict=True
        )
    ]


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate a small table for every source, covering the edge cases that source allows."""
    rng = random.Random(seed)
    countries = [
        (user, rng.choice(("US", "US", "UK", "CA")))
        for user in (*range(2400), *range(0, 2400, 9), BOT)
    ]
    tables = {
        **generate_funnel_tables(rng),
        catalog.EXPOSURES: generate_exposures(rng, range(2500)),
        catalog.INCREMENTAL_EXPOSURES: generate_exposures(rng, range(2100, 2700)),
        catalog.PORTFOLIO_EXPOSURES: generate_portfolio_exposures(rng),
        catalog.USER_COUNTRIES: _inject_noise(rng, countries),
        catalog.EVENTS: generate_events(rng),
    }
    tables[catalog.CSV_FILES] = generate_corrupted_csv_files(rng, tables)
    # Experiment 4 continues from the portfolio log; the others share nearly all of their users.
    followups = [
        (key, *row)
        for key in (4, 60, 61, None)
        for row in generate_exposures(rng, range(900))
    ]
    days_ago = (-3, 0, 1, 2, 40, 270, 271)
    history = [
        (rng.randrange(600), _START_TIME.date() - timedelta(rng.choice(days_ago)))
        for _ in range(2000)
    ]
    return {
        **tables,
        catalog.FOLLOWUP_EXPOSURES: followups,
        catalog.CONVERSION_HISTORY: _inject_noise(rng, history),
    }


def _make_exposure(
    user_id: int, timestamp: str, arm: str, page: str, converted: int
) -> tuple:
    return user_id, datetime.fromisoformat(timestamp), arm, page, converted


# Funnel: visitor 99 has no home page visit, 4 skipped search, and 7 and 8 have no profile. Exposures: user 3
# saw the wrong page, 4 is in both arms, 5 converted only on a repeat visit, and 6 has one invalid row.
SAMPLE_TABLES: Tables = {
    **{
        source: [(user, "page") for user in users]
        for source, users in zip(
            catalog.STEP_SOURCES.values(),
            (range(1, 9), (1, 2, 3, 5, 7, 99), (1, 2, 4, 7), (1, 7)),
            strict=True,
        )
    },
    catalog.PROFILES: [
        (1, date(2024, 1, 1), "Desktop", "Male"),
        (2, date(2024, 1, 1), "DESKTOP", "Male"),
        (3, date(2024, 1, 2), "Desktop", "Female"),
        (4, date(2024, 1, 2), "Mobile", "Female"),
        (5, date(2024, 1, 3), "Mobile", "Female"),
        (6, date(2024, 1, 3), "Mobile", "Male"),
        (50, date(2024, 1, 4), "Mobile", "Male"),
    ],
    catalog.EXPOSURES: [
        _make_exposure(1, "2024-01-02 13:00:05", "control", "old_page", 0),
        _make_exposure(2, "2024-01-03 09:00", "treatment", "new_page", 1),
        _make_exposure(3, "2024-01-04 09:00", "control", "new_page", 1),
        _make_exposure(4, "2024-01-05 09:00", "control", "old_page", 0),
        _make_exposure(4, "2024-01-06 09:00", "treatment", "new_page", 1),
        _make_exposure(5, "2024-01-08 09:00", "treatment", "new_page", 1),
        _make_exposure(5, "2024-01-07 09:00", "treatment", "new_page", 0),
        _make_exposure(6, "2024-01-09 09:00", "treatment", "old_page", 0),
        _make_exposure(6, "2024-01-10 09:00", "control", "old_page", 1),
        _make_exposure(7, "2024-01-24 13:00", "treatment", "old_page", 0),
    ],
    catalog.USER_COUNTRIES: [(1, "US"), (2, "UK"), (4, "US"), (5, "CA")],
}


def write_csv_exports(output_dir: Path, tables: Tables) -> str:
    """Write the warehouse sources as CSV files, with their columns in reverse order."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for source in catalog.WAREHOUSE_SOURCES:
        with open(
            output_dir / f"{source.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            rows = [[field.header for field in source.fields], *tables.get(source, ())]
            csv.writer(file, lineterminator="\n").writerows(
                reversed(row) for row in rows
            )
    return str(output_dir)


def create_users_df(
    spark: SparkSession, cases: Mapping[str, tuple[int, ...]], key: str = "case"
) -> DataFrame:
    """Expand each case's (control conversions, control users, treatment conversions, treatment users) to user rows."""
    schema = f"`{key}` string, x0 int, n0 int, x1 int, n1 int"
    counts_df = create_local_df(
        spark, [(name, *row) for name, row in cases.items()], schema
    )
    arm_counts = explode_records(
        {"experiment_group": arm, "x": F.col(f"x{i}"), "n": F.col(f"n{i}")}
        for i, arm in enumerate(ARMS)
    )
    return (
        counts_df.select(key, arm_counts)
        .filter("n > 0")
        .withColumn("user_id", F.explode(F.sequence(F.lit(1), "n")))
        .select(
            key,
            "user_id",
            "experiment_group",
            (F.col("user_id") <= F.col("x")).cast("int").alias("converted"),
        )
    )
