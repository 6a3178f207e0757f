"""Raw source tables and their schemas.

The sources enforce no constraints: any column may be null or hold any value, and IDs and rows may be duplicated.
Funnel visitors and experiment users are unrelated, so funnel and experiment tables are never joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from liftworks.definitions import CONFIRMATION, HOME, PAYMENT, SEARCH


@dataclass(frozen=True)
class Field:
    """A column definition. `csv_name` is set when the column's CSV header is a SQL keyword."""

    name: str
    data_type: str
    csv_name: str | None = None

    @property
    def header(self) -> str:
        return self.csv_name or self.name


@dataclass(frozen=True)
class Source:
    """A raw table stored as `<name>.csv` or `<name>.parquet`, either a single file or a directory of files."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)


USER_ID = Field("user_id", "bigint")
_STEP_FIELDS = (USER_ID, Field("page", "string"))
_EXPOSURE_FIELDS = (
    USER_ID,
    Field("ts", "timestamp_ntz", csv_name="timestamp"),
    Field("grp", "string", csv_name="group"),
    Field("landing_page", "string"),
    Field("converted", "int"),
)

STEP_SOURCES = {
    HOME: Source("home_page_table", _STEP_FIELDS),
    SEARCH: Source("search_page_table", _STEP_FIELDS),
    PAYMENT: Source("payment_page_table", _STEP_FIELDS),
    CONFIRMATION: Source("payment_confirmation_table", _STEP_FIELDS),
}
PROFILES = Source(
    "user_table",
    (
        USER_ID,
        Field("session_date", "date", csv_name="date"),
        Field("device", "string"),
        Field("sex", "string"),
    ),
)
EVENTS = Source(
    "events", (USER_ID, Field("ts", "timestamp_ntz"), Field("event_type", "string"))
)

EXPOSURES = Source("ab_data", _EXPOSURE_FIELDS)
INCREMENTAL_EXPOSURES = Source("ab_data_delta", _EXPOSURE_FIELDS)
PORTFOLIO_EXPOSURES = Source(
    "experiment_log", (Field("experiment_id", "bigint"), *_EXPOSURE_FIELDS)
)
FOLLOWUP_EXPOSURES = Source("followup_log", PORTFOLIO_EXPOSURES.fields)
CONVERSION_HISTORY = Source(
    "conversion_history", (USER_ID, Field("conversion_date", "date"))
)
USER_COUNTRIES = Source("countries", (USER_ID, Field("country", "string")))

CSV_FILES = Source(
    "raw_csv_files",
    (
        Field("file_id", "bigint"),
        Field("source_name", "string"),
        Field("csv_text", "string"),
    ),
)

# The seven source tables used to build the warehouse.
WAREHOUSE_SOURCES = (*STEP_SOURCES.values(), PROFILES, EXPOSURES, USER_COUNTRIES)
