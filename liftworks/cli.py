"""The command line: one subcommand per job. Each shows the first rows of its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftworks.definitions import ALPHA, ARMS, DIMENSIONS, MONTH_DAYS, PRACTICAL_LIFT_PP
from liftworks.operators.journey import union_step_ids
from liftworks.operators.quality import Check
from liftworks.operators.segments import rollup_selected
from liftworks.plans import exports, incremental, ingest, marts, reports, warehouse
from liftworks.plans.checks import (
    DECLARED_CHECKS,
    FailedChecks,
    parse_checks,
    report_checks,
)
from liftworks.plans.from_deliveries import build_from_deliveries
from liftworks.plans.models import (
    EXPERIMENT_RESULTS,
    FUNNEL_METRICS,
    FUNNEL_SEGMENTS,
    STG_EXPERIMENT,
    STG_COUNTRIES,
    STG_USERS,
    Models,
)
from liftworks.queries import all_queries
from liftworks.session import get_session
from liftworks.sources import catalog
from liftworks.sources.readers import (
    read_parquet_stream,
    read_raw_csv_files,
    scan_parquet,
)
from liftworks.sources.tables import StoredTable, read_mart, write_mart
from liftworks.sources.workspace import cleanup_workspace
from liftworks.streaming.exposures import CleanUsers, ExposureIngest, HourlyExposures
from liftworks.streaming.funnel import FunnelSegments
from liftworks.streaming.portfolio import ContaminationAlerts, PortfolioMonitor
from liftworks.streaming.signups import SignupAbandonment

CHECKS_FAILED = 1
TABLE_MISSING = 2

_MARTS = {
    FUNNEL_METRICS: marts.build_funnel_metrics,
    FUNNEL_SEGMENTS: marts.build_funnel_segments,
    EXPERIMENT_RESULTS: marts.build_experiment_results,
}
_REPORTS = {
    "funnel-study": reports.funnel_study,
    "funnel-dashboard": reports.funnel_dashboard,
    "experiment-dashboard": reports.experiment_dashboard,
    "overview": reports.warehouse_overview,
}
_INGESTS = {
    "exposures": ingest.ingest_exposures,
    "profiles": ingest.ingest_profiles,
    "steps": ingest.ingest_steps,
    "countries": ingest.ingest_countries,
}
_STREAMS = {
    "exposures": (ExposureIngest, catalog.EXPOSURES),
    "hourly-exposures": (HourlyExposures, catalog.EXPOSURES),
    "contamination-alerts": (ContaminationAlerts, catalog.PORTFOLIO_EXPOSURES),
    "portfolio-monitor": (PortfolioMonitor, catalog.PORTFOLIO_EXPOSURES),
    "signup-abandonment": (SignupAbandonment, catalog.EVENTS),
}


def _show_dataframe(rows: DataFrame, vertical: bool = False) -> None:
    rows.show(50, truncate=60, vertical=vertical)


def _models(spark: SparkSession, args: Namespace) -> Models:
    if args.format == "parquet":
        return Models.from_parquet(spark, args.raw)
    return Models.from_csv(spark, args.raw, multiline=args.format == "multiline-csv")


def _load_delivered_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_raw_csv_files(spark, args.data)
        if args.loose
        else scan_parquet(spark, args.data, catalog.CSV_FILES)
    )


def _read_checks(path: str) -> tuple[Check, ...]:
    return parse_checks(Path(path).read_text(encoding="utf-8"))


def build(spark: SparkSession, args: Namespace) -> int | None:
    """Build all twelve models, stopping the dependents of any that fails a check."""
    status = warehouse.build_warehouse(
        _models(spark, args), args.out, args.checks, set_aside=args.set_aside
    )
    _show_dataframe(status)
    last_attempt = status.filter(
        F.col("attempt") == status.agg(F.max("attempt")).scalar()
    )
    return (
        None
        if last_attempt.filter(F.col("status") != warehouse.PASSED).isEmpty()
        else CHECKS_FAILED
    )


def build_delivered(spark: SparkSession, args: Namespace) -> None:
    """Build the three marts from delivered CSV files, without resent files and malformed records."""
    _show_dataframe(
        build_from_deliveries(_load_delivered_files(spark, args), args.out, args.checks)
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement over a built warehouse: its marts, and with --raw all twelve models."""
    warehouse.open_warehouse(
        spark, args.marts, _models(spark, args) if args.raw else None
    )
    _show_dataframe(spark.sql(args.statement))


def mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one mart in full, reporting faults in its sources without stopping for them."""
    _show_dataframe(_MARTS[args.name](_models(spark, args), args.out, args.checks))


def check(spark: SparkSession, args: Namespace) -> int | None:
    """Run all declared checks and store their report."""
    report = report_checks(_models(spark, args), args.checks, args.out)
    _show_dataframe(report.orderBy("passed", "model", "column_name"))
    return None if report.filter(~F.col("passed")).isEmpty() else CHECKS_FAILED


def report(spark: SparkSession, args: Namespace) -> None:
    """Store the tables of a study or dashboard, made from the stored marts."""
    for name, rows in reports.deliver(
        spark, _REPORTS[args.name](spark, args.marts), args.out
    ).items():
        print(name)
        _show_dataframe(rows)


def readout(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the experiment, from the split check to the ship decision."""
    log = _models(spark, args)[STG_EXPERIMENT]
    row = reports.build_experiment_readout(
        spark, args.marts, log, args.alpha, args.threshold_pp, args.horizon_days
    )
    _show_dataframe(row, vertical=True)


def rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll the stored segment mart up to chosen values of one dimension."""
    _show_dataframe(
        rollup_selected(
            read_mart(spark, f"{args.marts}/{FUNNEL_SEGMENTS}"),
            args.dimension,
            args.values,
        )
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of exposures into the per-user mart."""
    models = _models(spark, args)
    _show_dataframe(
        incremental.merge_delivery(
            models[STG_EXPERIMENT], models[STG_COUNTRIES], args.out
        )
    )


def load_days(spark: SparkSession, args: Namespace) -> None:
    """Replace a range of days in the stored daily funnel counts."""
    models = _models(spark, args)
    days = (args.first_date, args.last_date)
    _show_dataframe(
        incremental.load_daily_funnel(
            models.steps(), models[STG_USERS], args.out, args.load_no, *days
        )
    )


def export_cohort(spark: SparkSession, args: Namespace) -> None:
    """Export the clean users of one arm, optionally within one country."""
    results = read_mart(spark, f"{args.marts}/{EXPERIMENT_RESULTS}")
    _show_dataframe(
        exports.export_arm_cohort(results, args.out, args.arm, args.country)
    )


def export_abandoners(spark: SparkSession, args: Namespace) -> None:
    """Export the visitors who reached payment and never confirmed."""
    _show_dataframe(
        exports.export_payment_abandoners(_models(spark, args).visitors(), args.out)
    )


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files, setting malformed records aside."""
    loaded = _INGESTS[args.name](
        _load_delivered_files(spark, args), args.out, args.spread
    )
    _show_dataframe(loaded.staged)
    _show_dataframe(loaded.rejected.groupBy("reject_reason").count())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a stream job over the Parquet files that arrive in <inbox>/<source name>."""

    def feed(source: catalog.Source) -> DataFrame:
        return read_parquet_stream(
            spark, f"{args.inbox}/{source.name}", source, args.files_per_batch
        )

    if args.name in _STREAMS:
        job_type, source = _STREAMS[args.name]
        job = job_type(spark, args.out)
        arrivals = feed(source)
    elif args.raw is None:
        raise SystemExit(f"{args.name} needs --raw, the folder with its static table")
    elif args.name == "clean-users":
        job = CleanUsers(spark, args.out, _models(spark, args)[STG_COUNTRIES])
        arrivals = feed(catalog.EXPOSURES)
    else:
        job = FunnelSegments(spark, args.out, _models(spark, args)[STG_USERS])
        arrivals = union_step_ids(
            {step: feed(source) for step, source in catalog.STEP_SOURCES.items()}
        )
    job.start(arrivals, every=args.every, tidy=args.tidy).awaitTermination()
    _show_dataframe(job.read())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    rows = all_queries()[args.name](spark, args.data)
    _show_dataframe(write_mart(rows, args.out) if args.out else rows)


def folders(spark: SparkSession, args: Namespace) -> None:
    """List the Parquet folders that make up a stored table, or those it no longer uses."""
    table = StoredTable(spark, args.table)
    for folder in table.unused_folders() if args.unused else table.current_folders():
        print(folder)


_SHARED_OPTIONS = {
    "--raw": {"required": True, "help": "folder of the raw sources"},
    "--format": {
        "choices": ("csv", "multiline-csv", "parquet"),
        "default": "csv",
        "help": "of the raw sources",
    },
    "--data": {"required": True, "help": "folder of the raw Parquet tables"},
    "--loose": {
        "action": "store_true",
        "help": "read <data>/<source name>/*.csv instead of the raw_csv_files table",
    },
    "--marts": {"required": True, "help": "folder of the stored marts"},
    "--out": {"required": True, "help": "where to store the result"},
    "--checks": {
        "type": _read_checks,
        "default": DECLARED_CHECKS,
        "help": "TOML file of checks to use instead",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftworks", description="Conversion-funnel and A/B-test jobs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: str, **settings: object) -> Callable:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **settings
        )
        subparser.set_defaults(run=run)
        for option in shared:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser.add_argument

    raw = ("--raw", "--format")
    add = command(build, *raw, "--out", "--checks")
    add(
        "--no-set-aside",
        dest="set_aside",
        action="store_false",
        help="stop after the first attempt",
    )

    command(build_delivered, "--data", "--loose", "--out", "--checks")

    add = command(sql, "--marts", "--format")
    add("statement")
    add("--raw", help="folder of the raw sources that the warehouse was built from")

    add = command(mart, *raw, "--out", "--checks")
    add("name", choices=_MARTS)

    command(check, *raw, "--out", "--checks")

    add = command(report, "--marts", "--out")
    add("name", choices=_REPORTS)

    add = command(readout, "--marts", *raw)
    add("--alpha", type=float, default=ALPHA)
    add(
        "--threshold-pp",
        type=float,
        default=PRACTICAL_LIFT_PP,
        help="the smallest lift worth having",
    )
    add(
        "--horizon-days",
        type=int,
        default=MONTH_DAYS,
        help="the period over which impact is projected",
    )

    add = command(rollup, "--marts")
    add("dimension", choices=DIMENSIONS)
    add("values", nargs="*")

    command(merge, *raw, "--out")

    add = command(load_days, *raw, "--out")
    add("--load-no", type=int, required=True)
    add("--first-date", type=date.fromisoformat)
    add("--last-date", type=date.fromisoformat)

    add = command(export_cohort, "--marts", "--out")
    add("--arm", choices=ARMS, required=True)
    add("--country")

    command(export_abandoners, *raw, "--out")

    add = command(load_csv, "--data", "--loose", "--out")
    add("name", choices=_INGESTS)
    add(
        "--spread",
        action="store_true",
        help="deal the lines of very large files over the cluster",
    )

    add = command(stream, "--format", "--out")
    add("name", choices=[*_STREAMS, "clean-users", "funnel-segments"])
    add("--inbox", required=True)
    add(
        "--raw",
        help="folder of the countries or profiles, for clean-users and funnel-segments",
    )
    add(
        "--every",
        help="how often to look for files, such as '1 minute'; without it, stop once caught up",
    )
    add("--files-per-batch", type=int, default=1000)
    add(
        "--tidy",
        action="store_true",
        help="delete the table versions that this run writes once they are superseded",
    )

    queries = all_queries()
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(function)}"
        for name, function in sorted(queries.items())
    )
    add = command(
        query,
        "--data",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add("name", choices=queries, metavar="name")
    add("--out", help="where to store the result")

    add = command(folders)
    add("table")
    add("--unused", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it ends with a failed check, and 2 if it lacks a stored table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("liftworks").setLevel(logging.INFO)
    spark = get_session()
    try:
        return args.run(spark, args) or 0
    except (FailedChecks, FileNotFoundError) as error:
        logging.getLogger(__name__).error("%s", error)
        return CHECKS_FAILED if isinstance(error, FailedChecks) else TABLE_MISSING
    finally:
        cleanup_workspace(spark)
