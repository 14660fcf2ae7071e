"""Streams over the change feed: one run, and a run in pieces with a restart, agree."""

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest
from pairsim.plans import streams

JOBS = ["stream_dedupe_changes", "stream_pair_features", "stream_current_class_balance", "stream_score_changes", "stream_hourly_changes"]


@pytest.fixture(scope="module")
def feed(tables):
    return pq.read_table(f"{tables}/pair_updates.parquet")


def values(df):
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.mark.parametrize("name", JOBS)
def test_pieces_and_a_restart_change_nothing(spark, tables, feed, tmp_path, name):
    job = getattr(streams, name)
    shutil.copy(f"{tables}/question_pairs.parquet", tmp_path)
    third = len(feed) // 3
    add = lambda i, rows: pq.write_table(rows, tmp_path / f"pair_updates_{i}.parquet")
    add(1, feed.slice(0, third))
    add(2, feed.slice(third, third))
    root = str(tmp_path / "run")
    first = values(job(spark, str(tmp_path), root=root, max_files_per_trigger=1))
    add(3, feed.slice(2 * third))
    again = values(job(spark, str(tmp_path), root=root, max_files_per_trigger=1))
    assert first != again
    assert again == values(job(spark, tables))
    assert again == values(job(spark, str(tmp_path), root=root)), "a run without new files"


def test_hourly_counts_match_a_loop_over_arrivals(spark, tables):
    rows = {r.change_id: r for r in spark.read.parquet(f"{tables}/pair_updates.parquet").collect()}
    newest, want = None, {}
    for r in sorted(rows.values(), key=lambda r: (r.received_at, r.change_id)):
        hour = r.changed_at.replace(minute=0, second=0, microsecond=0)
        late = newest is not None and r.changed_at < newest - dt.timedelta(hours=6)
        want.setdefault(hour, [0, 0, 0])[2 if late else int(r.op == "delete")] += 1
        newest = max(newest or r.changed_at, r.changed_at)
    zone = spark.conf.get("spark.sql.session.timeZone")
    got = streams.stream_hourly_changes(spark, tables)
    assert {r[0]: list(r[1:]) for r in got.collect()} == want
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        half_past = streams.stream_hourly_changes(spark, tables).selectExpr("unix_seconds(window_start) % 3600 AS s").distinct().collect()
        assert [r.s for r in half_past] == [0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
