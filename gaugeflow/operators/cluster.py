"""Flattened views of the JSON status documents published by compute-cluster masters.

Each view parses only the fields it needs, and none requires a shuffle.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_multiply,
    when,
)

from gaugeflow import schemas
from gaugeflow.functions.documents import with_json_object
from gaugeflow.functions.evaluation import evaluate_once, let
from gaugeflow.functions.instants import format_to_second
from gaugeflow.operators.messages import MALFORMED_JSON, MISSING_FIELD, filter_valid

SNAPSHOT_COLUMNS = tuple(schemas.column_names(schemas.SNAPSHOT_ID_SCHEMA))
ACTIVE, COMPLETED = "active", "completed"
RUNNING, FINISHED = "RUNNING", "FINISHED"

WORKER_SCHEMA = (
    "id STRING, host STRING, port BIGINT, cores BIGINT, memory BIGINT, state STRING"
)
_APP_SCHEMA = "id STRING, name STRING, state STRING, cores BIGINT, memoryperslave BIGINT, starttime BIGINT"
_DOCUMENT_FIELDS = {
    "status": "STRING",
    "cores": "BIGINT",
    "coresused": "BIGINT",
    "memory": "BIGINT",
    "memoryused": "BIGINT",
    "workers": f"ARRAY<STRUCT<{WORKER_SCHEMA}>>",
    "activeapps": f"ARRAY<STRUCT<{_APP_SCHEMA}>>",
    "completedapps": f"ARRAY<STRUCT<{_APP_SCHEMA}>>",
}
# Maps each application list to its document field and the default state of its entries.
_APP_LISTS = {ACTIVE: ("activeapps", RUNNING), COMPLETED: ("completedapps", FINISHED)}


def parse_snapshots(
    snapshots: DataFrame, fields: Sequence[str] = tuple(_DOCUMENT_FIELDS)
) -> DataFrame:
    """Parse ``payload`` into the ``document`` struct, null unless it is one complete JSON object.

    Already parsed snapshots are returned unchanged, so several views can reuse the parsed result.
    """
    if "document" in snapshots.columns:
        return snapshots
    schema = ", ".join(f"{field} {_DOCUMENT_FIELDS[field]}" for field in fields)
    parsed = with_json_object(snapshots, "document", col("payload"), schema)
    return parsed.select(*snapshots.columns, evaluate_once("document"))


def status_rows(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with the master's reported totals or a ``reject_reason``."""
    document = col("document")
    metrics = {
        "total_cores": document["cores"],
        "used_cores": document["coresused"],
        "total_memory": document["memory"],
        "used_memory": document["memoryused"],
        "worker_count": array_size(document["workers"]),
        "active_app_count": array_size(document["activeapps"]),
    }
    columns = {"status": coalesce(document["status"], lit("UNKNOWN"))}
    columns |= {name: _zero_if_null(metric) for name, metric in metrics.items()}
    is_valid = document.isNotNull()
    fields = [field for field in _DOCUMENT_FIELDS if field != "completedapps"]
    return parse_snapshots(snapshots, fields).select(
        *SNAPSHOT_COLUMNS,
        *(when(is_valid, column).alias(name) for name, column in columns.items()),
        when(~is_valid, MALFORMED_JSON).alias("reject_reason"),
    )


def worker_rows(snapshots: DataFrame) -> DataFrame:
    """Return one row per worker entry, with a ``reject_reason`` if any field is missing."""
    return (
        parse_snapshots(snapshots, ["workers"])
        .select(
            *SNAPSHOT_COLUMNS, posexplode("document.workers").alias("position", "entry")
        )
        .select(*SNAPSHOT_COLUMNS, "position", "entry.*")
        .withColumn(
            "reject_reason", _missing_field_reason(*schemas.column_names(WORKER_SCHEMA))
        )
    )


def app_rows(snapshots: DataFrame, include_completed: bool = False) -> DataFrame:
    """Return one row per application entry, with defaults filled in.

    Entries missing an id or a name get a ``reject_reason``.
    """
    app_lists = [ACTIVE, COMPLETED] if include_completed else [ACTIVE]
    apps = _explode_apps(_with_apps(snapshots, app_lists))
    return apps.withColumn("reject_reason", _missing_field_reason("id", "name"))


def with_distinct_apps(snapshots: DataFrame, app_lists: Sequence[str]) -> DataFrame:
    """Build each snapshot's ``apps`` array from the first valid entry per id in ``app_lists``."""
    valid_apps = F.filter(
        "apps", lambda app: app["id"].isNotNull() & app["name"].isNotNull()
    )
    return _with_apps(snapshots, app_lists).withColumn(
        "apps", first_entry_per_id(valid_apps)
    )


def apps_by_id(snapshots: DataFrame) -> DataFrame:
    """Return the first valid entry per snapshot and app id, preferring active over completed."""
    detail_columns = ("name", "state", "cores", "memory_per_executor", "submitted_time")
    apps = _explode_apps(with_distinct_apps(snapshots, [ACTIVE, COMPLETED]))
    return apps.select(*SNAPSHOT_COLUMNS, "id", "app_list", *detail_columns)


def find_app(snapshots: DataFrame, app_id: str) -> DataFrame:
    """Return the application ``app_id`` from every snapshot that lists it."""
    return apps_by_id(snapshots).filter(col("id") == app_id)


def filter_apps_by_state(apps: DataFrame, state: str = RUNNING) -> DataFrame:
    """Filter the output of ``app_rows`` to valid entries in the given ``state``."""
    return filter_valid(apps).filter(col("state") == state)


def format_apps(apps: DataFrame) -> DataFrame:
    """Add the display columns ``memory_text`` and ``submitted_text`` (UTC; ``-`` if unknown)."""
    submitted_ms = nullif("submitted_time", lit(0))
    submitted_at = timestamp_micros(try_multiply(submitted_ms, lit(1000)))
    return apps.withColumns(
        {
            "memory_text": concat(
                col("memory_per_executor").cast("string"), lit(" MB")
            ),
            "submitted_text": coalesce(format_to_second(submitted_at), lit("-")),
        }
    )


def first_entry_per_id(entries: Column) -> Column:
    """Deduplicate the ``entries`` array, keeping the first entry for each non-null id.

    Sorting the array within each row avoids both a shuffle and a quadratic search.
    """

    def with_sort_key(entry: Column, position: Column) -> Column:
        return struct(entry["id"].alias("id"), position, entry.alias("entry"))

    def deduplicate_sorted(items: Column) -> Column:
        return F.filter(
            items, lambda item, i: ~item["id"].eqNullSafe(get(items, i - 1)["id"])
        )

    return let(sort_array(transform(entries, with_sort_key)), deduplicate_sorted)[
        "entry"
    ]


def _with_apps(snapshots: DataFrame, app_lists: Sequence[str]) -> DataFrame:
    parsed = parse_snapshots(
        snapshots, [_APP_LISTS[app_list][0] for app_list in app_lists]
    )
    apps = flatten(array_compact(array(*map(_extract_apps, app_lists))))
    return parsed.select(*SNAPSHOT_COLUMNS, apps.alias("apps"))


def _explode_apps(df: DataFrame) -> DataFrame:
    # With a plain inline, Spark would evaluate each array twice more to filter out empty ones.
    return df.select(*SNAPSHOT_COLUMNS, inline_outer("apps")).filter(
        isnotnull("app_list")
    )


def _extract_apps(app_list: str) -> Column:
    field, default_state = _APP_LISTS[app_list]

    def with_defaults(app: Column, position: Column) -> Column:
        return struct(
            lit(app_list).alias("app_list"),
            position.alias("position"),
            app["id"].alias("id"),
            app["name"].alias("name"),
            coalesce(app["state"], lit(default_state)).alias("state"),
            _zero_if_null(app["cores"]).alias("cores"),
            _zero_if_null(app["memoryperslave"]).alias("memory_per_executor"),
            app["starttime"].alias("submitted_time"),
        )

    return transform(f"document.{field}", with_defaults)


def _zero_if_null(column: Column) -> Column:
    return coalesce(column, lit(0)).cast("bigint")


def _missing_field_reason(*required: str) -> Column:
    return when(functools.reduce(operator.or_, map(isnull, required)), MISSING_FIELD)
