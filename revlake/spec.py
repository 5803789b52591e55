"""Column conventions shared by every operator.

A history is described by a :class:`HistorySpec`: the key column, the version
column, the columns that give a landed row's position (used to pick the first
of several rows landed under one version key) and the bookkeeping columns the
history adds.  Nothing downstream hard-codes bicycle field names except the
serving projection, which is the serving table's declared layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten columns of the relational serving table, in declared order.
SERVING_COLUMNS = (
    "id",
    "registration_updated_at",
    "api_url",
    "stolen_location",
    "manufacturer_name",
    "frame_model",
    "status",
    "stolen",
    "title",
    "type_of_cycle",
)

# The eight serving fields compared when looking for payload edits.
COMPARED_FIELDS = (
    "api_url",
    "stolen_location",
    "manufacturer_name",
    "frame_model",
    "status",
    "stolen",
    "title",
    "type_of_cycle",
)

# Record fields of a landed registration, in stored order.
RECORD_FIELDS = (
    "id",
    "registration_updated_at",
    "api_url",
    "stolen_location",
    "manufacturer_name",
    "frame_model",
    "status",
    "stolen",
    "title",
    "type_of_cycle",
    "year",
    "serial",
    "frame_colors",
    "description",
    "stolen_record",
)

# Columns that say where a row was landed; they never reach the history.
LANDING_COLUMNS = ("run_id", "run_date", "listing", "page", "slot")

# Columns the history adds to every stored version.
BOOKKEEPING_COLUMNS = ("revision_number", "ingest_year", "ingest_month", "ingest_day")

INGEST_DATE_COLUMNS = ("ingest_year", "ingest_month", "ingest_day")


@dataclass(frozen=True)
class HistorySpec:
    """Names the key, the version and the landing position of a history."""

    key: str = "id"
    version: str = "registration_updated_at"
    position: tuple[str, ...] = ("run_id", "listing", "page", "slot")
    run_date: str = "run_date"
    landing_columns: tuple[str, ...] = field(default=LANDING_COLUMNS)
    revision: str = "revision_number"
    ingest_date: tuple[str, ...] = field(default=INGEST_DATE_COLUMNS)

    @property
    def bookkeeping(self) -> tuple[str, ...]:
        return (self.revision, *self.ingest_date)


DEFAULT_SPEC = HistorySpec()
