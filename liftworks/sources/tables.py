"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old files first, so an interrupted job leaves nothing to read.
Instead, every write goes to a new subfolder and is committed by creating an empty marker file:

    <table>/000000000007-full-1f3a.../part-*.parquet
    <table>/_published/0000000000/000000000007-full-1f3a...

Writes never delete data. `release_unused` deletes the superseded folders written by this process, and
`unused_folders` lists the others for a retention job. A table supports a single writer and any
number of concurrent readers.
"""

from __future__ import annotations

import json
import math
import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftworks.functions.rows import union_all
from liftworks.sources.folders import Folder
from liftworks.sources.workspace import RUN_ID

_COMMIT_MARKER_DIR = "_published"
_LAYOUT_FILE = "_layout.json"
_FULL = "full"
_APPENDED = "appended"
_CHANGED = "changed"
_POSITION_COLUMN = "_position"


class _Version(NamedTuple):
    number: int
    kind: str
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.kind}-{self.token}"

    @property
    def marker(self) -> str:
        """Commit marker path. Buckets of 100 keep the latest-version lookup fast for long-running streams."""
        return f"{_COMMIT_MARKER_DIR}/{self.number // 100:010d}/{self.name}"


def _parse_versions_desc(names: Iterable[str]) -> list[_Version]:
    matches = (
        re.fullmatch(r"([0-9]{12})-([a-z]+)-([0-9a-f]{32})", name) for name in names
    )
    return sorted(
        (_Version(int(match[1]), match[2], match[3]) for match in matches if match),
        reverse=True,
    )


def _apply_changes(
    rows: DataFrame, changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    unchanged_df = rows.join(
        changes_df.select(*key_columns), list(key_columns), "left_anti"
    ).select(*rows.columns)
    return unchanged_df.unionByName(
        changes_df.filter(~F.col("_deleted")).select(*rows.columns)
    )


def _get_latest_changes(changes_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(F.desc("_version"))
    )
    return (
        changes_df.withColumn("_age", recency_rank)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


class StoredTable:
    """A versioned Parquet table supporting full overwrites, with either appends or upserts in between.

    Versions are numbered from 0. A stream passes its batch ID as `version` when writing and as
    `before` when reading, which makes replays idempotent: a replayed batch reads the same snapshot,
    and an already committed version is not written again.

    Small writes use tiered compaction. With a `fan_in` of 16, every 16th write compacts the previous
    15, every 256th the previous 255, and so on. After a million writes, a row has been rewritten
    at most four times and a reader opens fewer than 80 folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        fan_in: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._fan_in = fan_in

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, considering only those earlier than `before` if given."""
        return self._newest(before) is not None

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `narrow` is an optional filter on the key columns, applied before any shuffle.
        """

        def scan(versions: Sequence[_Version]) -> DataFrame:
            return narrow(self._scan(versions)) if narrow else self._scan(versions)

        base, *deltas = self._live(before)
        if not deltas or deltas[0].kind == _APPENDED:
            df = scan([base, *deltas])
            return (
                df.orderBy(_POSITION_COLUMN).drop(_POSITION_COLUMN)
                if _POSITION_COLUMN in df.columns
                else df
            )
        key_columns = self._layout(deltas[0])["key"]
        return _apply_changes(
            scan([base]),
            (
                _get_latest_changes(scan(deltas), key_columns)
                if len(deltas) > 1
                else scan(deltas)
            ),
            key_columns,
        )

    def note(self) -> object:
        """Return the `note` metadata passed to the last `replace`, if any."""
        return self._layout(latest).get("note") if (latest := self._newest()) else None

    def replace(
        self,
        rows: DataFrame,
        *,
        version: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        keep_order: bool = False,
        note: object = None,
    ) -> None:
        """Atomically overwrite the table with `rows`.

        `verify` validates the written rows before the commit. If it raises, the table is unchanged.
        `keep_order` preserves the current row order for readers. `note` is any JSON-serializable
        metadata, committed atomically with the rows.
        """
        if keep_order:
            rows = rows.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())
        if (version_number := self._claim(version)) is not None:
            self._write(rows, _FULL, version_number, {"note": note}, verify)

    def append(self, rows: DataFrame, *, version: int | None = None) -> None:
        """Append `rows` to the table."""
        if (version_number := self._claim(version, _APPENDED)) is None:
            return
        to_compact = self._absorbed_by(version_number)
        kind = (
            _FULL
            if version_number == 0 or (to_compact and to_compact[0].kind == _FULL)
            else _APPENDED
        )
        self._write(
            self._scan(to_compact).unionByName(rows) if to_compact else rows,
            kind,
            version_number,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        *,
        delete_where: Column | bool = False,
        version: int | None = None,
    ) -> None:
        """Apply one change per non-null key: a delete if `delete_where` is true, otherwise an insert or update.

        Uses merge-on-read: only the changes are written, and readers apply them to the last full version.
        """
        if (version_number := self._claim(version, _CHANGED)) is None:
            return
        delta_df = changes_df.withColumns(
            {
                "_deleted": F.lit(delete_where),
                "_version": F.lit(version_number).cast("long"),
            }
        )
        to_compact = self._absorbed_by(version_number)
        if prior_deltas := [
            version for version in to_compact if version.kind == _CHANGED
        ]:
            delta_df = _get_latest_changes(
                self._scan(prior_deltas).unionByName(delta_df), key_columns
            )
        if version_number == 0:
            self._write(
                delta_df.filter(~F.col("_deleted")).select(*changes_df.columns),
                _FULL,
                version_number,
            )
        elif prior_deltas != to_compact:
            self._write(
                _apply_changes(self._scan(to_compact[:1]), delta_df, key_columns),
                _FULL,
                version_number,
            )
        else:
            self._write(delta_df, _CHANGED, version_number, {"key": list(key_columns)})

    def current_folders(self) -> list[str]:
        """Return the current snapshot's Parquet folders, oldest first. After `replace` there is only one."""
        return [self._folder.child(version.name) for version in self._live()]

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced or compacted versions, and of aborted writes since superseded.

        The previous snapshot is excluded because slow readers and replayed batches may still need it.
        """
        return [self._folder.child(version.name) for version in self._unused()]

    def release_unused(self) -> None:
        """Delete the `unused_folders` written by this process."""
        for version in self._unused():
            if version.token.startswith(RUN_ID):
                self._folder.remove(version.name)

    def _unused(self) -> list[_Version]:
        latest_number = self._next_number() - 1
        used_versions = {
            version
            for before in (None, latest_number)
            if self.exists(before)
            for version in self._live(before)
        }
        written_versions = _parse_versions_desc(self._folder.names_in("."))
        return [
            version
            for version in written_versions
            if version.number <= latest_number and version not in used_versions
        ]

    def _newest(self, before: int | None = None) -> _Version | None:
        """Return the latest committed version, considering only those earlier than `before` if given."""
        limit = math.inf if before is None else before
        buckets = (
            name
            for name in sorted(self._folder.names_in(_COMMIT_MARKER_DIR), reverse=True)
            if int(name) * 100 < limit
        )
        committed = chain.from_iterable(
            _parse_versions_desc(self._folder.names_in(f"{_COMMIT_MARKER_DIR}/{name}"))
            for name in buckets
        )
        return next((version for version in committed if version.number < limit), None)

    def _next_number(self) -> int:
        return latest.number + 1 if (latest := self._newest()) else 0

    def _claim(self, version_number: int | None, kind: str = _FULL) -> int | None:
        """Return the next version number, or None if `version_number` is already the latest commit."""
        latest = self._newest()
        expected = latest.number + 1 if latest else 0
        if latest and version_number == latest.number:
            return None
        if version_number not in (None, expected):
            raise ValueError(
                f"{self._folder.path} expects version {expected} next, not {version_number}"
            )
        if latest and {kind, latest.kind} == {_APPENDED, _CHANGED}:
            raise ValueError(
                f"{self._folder.path} cannot take both appends and upserts"
            )
        return expected

    def _first_covered(self, version_number: int) -> int:
        """Return the first version number in this write's compaction range, usually `version_number` itself."""
        span = 1
        while version_number and version_number % (span * self._fan_in) == 0:
            span *= self._fan_in
        return version_number - span + 1

    def _absorbed_by(self, version_number: int) -> list[_Version]:
        range_start = self._first_covered(version_number)
        return (
            [version for version in self._live() if version.number >= range_start]
            if range_start < version_number
            else []
        )

    def _live(self, before: int | None = None) -> list[_Version]:
        """Return the last full version and all later commits not yet compacted away, oldest first."""
        live_versions = []
        while version := self._newest(before):
            live_versions.append(version)
            if version.kind == _FULL:
                return live_versions[::-1]
            before = self._layout(version).get("covers_from", version.number)
        raise FileNotFoundError(f"no table has been stored at {self._folder.path}")

    def _layout(self, version: _Version) -> dict:
        return json.loads(self._folder.read_text(f"{version.name}/{_LAYOUT_FILE}"))

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        layout = self._layout(versions[-1])
        schema = StructType.fromJson(layout["schema"])
        folders = [self._folder.child(version.name) for version in versions]
        if not layout.get("partition_by"):
            return self._spark.read.schema(schema).parquet(*folders)
        # Partition discovery handles one root path at a time and moves partition columns to the end.
        return union_all(
            self._spark.read.schema(schema).parquet(folder) for folder in folders
        ).select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version_number: int,
        extra_metadata: Mapping[str, object] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        version = _Version(version_number, kind, RUN_ID + secrets.token_hex(8))
        layout = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(self._partition_by),
            "note": self.note(),
        }
        if kind != _FULL:
            retained_versions = [
                version
                for version in self._live()
                if version.number < self._first_covered(version_number)
            ]
            layout["covers_from"] = retained_versions[-1].number + 1

        rows.write.partitionBy(*self._partition_by).parquet(
            self._folder.child(version.name)
        )
        self._folder.create(
            f"{version.name}/{_LAYOUT_FILE}",
            json.dumps({**layout, **(extra_metadata or {})}),
        )
        if verify:
            verify(self._scan([version]))
        if self._next_number() != version_number:
            raise RuntimeError(
                f"another job wrote to {self._folder.path} in the meantime"
            )
        self._folder.create(version.marker)


def write_mart(
    rows: DataFrame,
    path: str,
    verify: Callable[[DataFrame], None] | None = None,
    keep_order: bool = False,
    note: object = None,
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored result."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows, verify=verify, keep_order=keep_order, note=note)
    return table.read()


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the table stored at `path` by any job, without scanning the raw files."""
    return StoredTable(spark, path).read()


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as the temporary view `name`, without materializing them, and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
