"""Check every query expressible in SQL against its DuckDB reference query."""

import importlib
import json
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gaugeflow.plans import (
    alert_jobs_sql,
    alerts_sql,
    messages_sql,
    stats_jobs_sql,
    words_sql,
)
from gaugeflow.plans.alerts import alerts_json
from gaugeflow.plans.index import named_queries
from gaugeflow.runtime import session_settings
from tests.building import SMALL_LIMITS_CONF
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

QUERIES = named_queries()


def _find_reference_sql(name: str) -> str | None:
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, name.upper(), None)


# Maps each query name to its reference SQL and the columns excluded from the comparison.
REFERENCE_SQL = {
    name: (sql, []) for name in QUERIES if (sql := _find_reference_sql(name))
} | {
    "hourly_stats": (stats_jobs_sql.HOURLY_STATS, ["processed_at"]),
    "hourly_stats_job": (stats_jobs_sql.HOURLY_STATS, ["processed_at"]),
    "hourly_stats_replace_job": (
        stats_jobs_sql.HOURLY_STATS_REPLACED,
        ["processed_at"],
    ),
    "hourly_stats_backfill": (stats_jobs_sql.HOURLY_STATS_BACKFILL, ["processed_at"]),
    "minutely_stats_job": (stats_jobs_sql.MINUTELY_STATS, []),
    "anomaly_alerts_job": (alert_jobs_sql.STREAMED_ALERTS, ["alert_id", "detected_at"]),
    "publish_readings": (messages_sql.PUBLISH_READINGS, ["payload"]),
    "word_count_job": (words_sql.WORD_COUNTS, []),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, recorded, awkward) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison. They run concurrently, as their jobs are small."""
    datasets = {"recorded": (recorded, {}), "awkward": (awkward, SMALL_LIMITS_CONF)}

    def compare(query_name: str, dataset_name: str) -> None:
        (sql, ignored_columns), (folder, conf) = (
            REFERENCE_SQL[query_name],
            datasets[dataset_name],
        )
        session = spark.newSession()
        with session_settings(session, conf):
            assert_matches_sql(
                QUERIES[query_name](session, folder), sql, folder, ignored_columns
            )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(compare, *case) for case in cases}


@pytest.mark.parametrize("tables", ["recorded", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_alert_json_contains_expected_fields_in_order(spark, folder):
    expected = run_sql(alerts_sql.ALERT_DOCUMENTS, folder)
    actual = []
    for partition, offset, alert_id, alert_type, json_text in collect_rows(
        alerts_json(spark, folder)
    ):
        document = json.loads(json_text)
        assert list(document) == ["alertId", *expected.column_names[2:]]
        assert (document.pop("alertId"), document["alertType"]) == (
            alert_id,
            alert_type,
        )
        actual.append((partition, offset, *document.values()))
    assert_same_rows(actual, collect_rows(expected))
