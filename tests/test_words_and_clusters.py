"""Example-based tests for word counts and cluster snapshots."""

import json

from gaugeflow import schemas
from gaugeflow.operators import cluster, cluster_history, words
from gaugeflow.sources.text_files import read_lines
from tests.building import at, create_dataframe
from tests.comparing import assert_same_rows, collect_rows

WORKER = {
    "id": "w-1",
    "host": "n1",
    "port": 7,
    "cores": 4,
    "memory": 8192,
    "state": "UNHEARD_OF",
}
MASTER = {
    "status": "ALIVE",
    "cores": 8,
    "coresused": 2,
    "memory": 16384,
    "memoryused": 4096,
    "workers": [WORKER, {"id": "w-2"}],
    "activeapps": [
        {
            "id": "a-1",
            "name": "again",
            "memoryperslave": 1024,
            "starttime": 1741503600999,
        }
    ],
    "completedapps": [{"id": "a-1", "name": "first"}, {"id": "a-0", "name": "done"}],
}


def view(spark, transform, *documents, **options) -> list[tuple]:
    rows = [
        (n, "c", at("2025-03-10T00:00"), json.dumps(body))
        for n, body in enumerate(documents)
    ]
    return collect_rows(
        transform(
            create_dataframe(spark, rows, schemas.SNAPSHOT_SCHEMA), **options
        ).drop(*cluster.SNAPSHOT_COLUMNS)
    )


def test_word_counts_preserve_punctuation_and_break_ties_by_code_point(spark):
    lines_df = read_lines(spark, [" Pump\tpump  VALVE ", "", "valve, real-time pump"])
    counts_df = words.count_words(lines_df)
    assert collect_rows(words.get_top_words(counts_df, 3)) == [
        (1, "pump", 3),
        (2, "real-time", 1),
        (3, "valve", 1),
    ]
    assert collect_rows(words.compute_totals(lines_df, counts_df)) == [(3, 6, 4)]


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert collect_rows(words.tokenize(read_lines(spark, ["ÜNIT ΟΔΟΣ"]))) == [
            ("ünit",),
            ("οδος",),
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_empty_corpus_has_zero_totals(spark):
    lines_df = read_lines(spark, [])
    assert collect_rows(
        words.compute_totals(lines_df, words.count_words(lines_df))
    ) == [(0, 0, 0)]


def test_status_uses_master_totals_and_fills_defaults(spark):
    assert view(spark, cluster.status_rows, MASTER, {"cores": 4}, []) == [
        ("ALIVE", 8, 2, 16384, 4096, 2, 1, None),
        ("UNKNOWN", 4, 0, 0, 0, 0, 0, None),
        (*[None] * 7, "malformed_json"),
    ]


def test_worker_with_missing_fields_is_flagged(spark):
    assert view(spark, cluster.worker_rows, MASTER, {"workers": []}, {}) == [
        (0, *WORKER.values(), None),
        (1, "w-2", *[None] * 5, "missing_field"),
    ]


def test_completed_apps_are_listed_only_on_request(spark):
    assert [row[4] for row in view(spark, cluster.app_rows, MASTER)] == ["RUNNING"]
    all_apps = view(spark, cluster.app_rows, MASTER, include_completed=True)
    assert [row[4] for row in all_apps] == ["RUNNING", "FINISHED", "FINISHED"]


def test_find_app_prefers_active_entry(spark):
    expected = ("a-1", "active", "again", "RUNNING", 0, 1024, 1741503600999)
    assert view(spark, cluster.find_app, MASTER, app_id="a-1") == [expected]
    assert view(spark, cluster.find_app, MASTER, app_id="a-9") == []


def test_snapshot_with_trailing_content_is_malformed(spark):
    # Synthetic documents, deliberately corrupted for this test.
    suffixes = ['],"x":[', '],"x":[{}', '],"_closed":true} junk', ",{}]} junk"]
    rows = [
        (0, "c", at("2025-03-10T00:00"), json.dumps(MASTER) + suffix)
        for suffix in suffixes
    ]
    status_df = cluster.status_rows(
        create_dataframe(spark, rows, schemas.SNAPSHOT_SCHEMA)
    )
    assert collect_rows(status_df.select("reject_reason")) == [
        ("malformed_json",)
    ] * len(suffixes)


def test_core_hours_count_full_interval_when_app_is_in_both_polls(spark):
    apps = [
        {"id": "long", "name": "a", "cores": 2},
        {"id": "short", "name": "b", "cores": 4},
    ]
    polls = {
        "00": {"activeapps": apps},
        "01": "unreadable",
        "03": {"activeapps": apps[:1]},
    }
    rows = [
        (0, "c", at(f"2025-03-10T{hour}:00"), json.dumps(body))
        for hour, body in polls.items()
    ]
    assert_same_rows(
        cluster_history.core_hours(
            create_dataframe(spark, rows, schemas.SNAPSHOT_SCHEMA)
        ),
        [("c", "long", 3.0, 6.0, 0.0, 0.0), ("c", "short", 0.0, 0.0, 3.0, 12.0)],
    )
