"""Tests for streaming jobs under restarts, crashes and out-of-order arrival. All test data is synthetic."""

import hashlib
import random
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from chatlake.errors import DataQualityError
from chatlake.operators.mart import MART_SQL
from chatlake.streaming import conversations, couriers, feed, matching
from chatlake.streaming.input_folder import FolderIngest
from chatlake.streaming.job import LIVE_PERIOD
from chatlake.streaming.live import LIVE_JOBS, build_live_job
from tests.made_up import (
    COURIER,
    CUSTOMER,
    NOON,
    RUN_DATE,
    edge_case_tables,
    append_table_file,
    to_json_text,
    make_message,
    utc_datetime,
    order,
    write_files,
    write_tables,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    sorted_rows,
    snapshot_mtimes,
    stopping,
)

SECONDS_PER_DAY = 24 * 3600
# Seconds from noon to the next storage period boundary.
PERIOD_BOUNDARY_OFFSET = -NOON % LIVE_PERIOD


@pytest.fixture
def catch_up(spark, tmp_path):
    """Append input rows, then run a new job instance from its checkpoint until it terminates."""

    def run(job_name, **tables):
        for table, rows in tables.items():
            append_table_file(tmp_path / "live", table, rows)
        job, streams = build_live_job(
            spark, job_name, str(tmp_path / "live"), str(tmp_path / "state")
        )
        job.start(*streams).awaitTermination()
        return job

    return run


def make_feed_line(line_id, offset_seconds, payload):
    return {
        "line_id": line_id,
        "received_at": utc_datetime(NOON + offset_seconds),
        "payload": payload,
    }


def any_order(row):
    return random.Random(repr(row)).random()


def by_receipt(row):
    return row["received_at"], row["line_id"]


@pytest.mark.parametrize(
    "name, statement, arrival, commits_before_crash",
    [
        ("mart", MART_SQL, any_order, 0),
        ("city-counts", conversations.CITY_HOURLY_COUNTS_SQL, any_order, 0),
        ("unanswered", couriers.UNANSWERED_SQL, any_order, 1),
        ("courier-sessions", couriers.COURIER_SESSIONS_SQL, any_order, 0),
        ("feed-dedupe", feed.DEDUPLICATED_FEED_SQL, by_receipt, 1),
        ("feed-quality", feed.FEED_QUALITY_SQL, any_order, 0),
        ("match-orders", matching.ORDER_MATCHES_SQL, lambda row: row["run_date"], 1),
    ],
    ids=lambda value: value if value in LIVE_JOBS else "",
)
def test_crash_recovery_is_exactly_once(
    catch_up, tmp_path, name, statement, arrival, commits_before_crash
):
    tables = edge_case_tables(seed=2)
    source_tables = LIVE_JOBS[name][1]

    def get_batch(index):
        sorted_tables = {
            table: sorted(tables[table], key=arrival) for table in source_tables
        }
        return {
            table: rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
            for table, rows in sorted_tables.items()
        }

    catch_up(name, **get_batch(0))
    with stopping(commits_before_crash), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        catch_up(name, **get_batch(1))
    catch_up(name)
    # Simulate a second crash: the micro-batch is written but missing from the commit log, so Spark will replay it.
    for commit_file in (tmp_path / "state" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    job = catch_up(name, **get_batch(2))
    assert_matches_sql(
        job.read(), statement, write_tables(tmp_path / "whole", **tables)
    )


def test_backfill_resumes_after_interruption_and_processes_newer_rows(spark, tmp_path):
    monthly_messages = [
        make_message(1, CUSTOMER, run_date=date(2024, month, 1)) for month in (2, 3, 4)
    ]

    def run_backfill(messages):
        data_dir = write_tables(tmp_path / "data", chat_messages=messages)
        return couriers.stream_unanswered_alerts(
            spark, data_dir, str(tmp_path / "state")
        ).collect()

    with stopping(after_commits=3), pytest.raises(Stopped):
        run_backfill(monthly_messages[:2])
    assert run_backfill(monthly_messages[:2]) == [(1, NOON, 2)]
    assert (
        run_backfill(monthly_messages)
        == run_backfill(monthly_messages)
        == [(1, NOON, 3)]
    )
    with pytest.raises(DataQualityError, match="have changed"):
        run_backfill([*monthly_messages, make_message(2, CUSTOMER)])


def test_resumed_backfill_matches_orders_across_months(spark, tmp_path):
    march = date(2024, 3, 1)

    def run_backfill(messages, orders):
        data_dir = write_tables(
            tmp_path / "data", chat_messages=messages, delivery_orders=orders
        )
        return sorted(
            matching.stream_match_orders(
                spark, data_dir, str(tmp_path / "state")
            ).collect()
        )

    assert run_backfill([make_message(1, CUSTOMER)], [order(2)]) == [
        (1, NOON, RUN_DATE, None, None)
    ]
    matches = run_backfill(
        [make_message(1, CUSTOMER), make_message(2, CUSTOMER, run_date=march)],
        [order(2), order(1, "BBB", march)],
    )
    assert matches == [
        (1, NOON, RUN_DATE, march, "BBB"),
        (2, NOON, march, RUN_DATE, "AAA"),
    ]


@pytest.mark.parametrize(
    "name, before, after",
    [
        (
            "mart",
            [],
            [(1, "AAA", None, NOON, 0, 1, "customer", NOON, None, NOON, "PICKING_UP")],
        ),
        ("city-counts", [(None, NOON, 1, 0, 1)], [("AAA", NOON, 1, 0, 1)]),
    ],
)
def test_late_order_enriches_conversation_with_city(catch_up, name, before, after):
    assert (
        catch_up(name, chat_messages=[make_message(1, CUSTOMER)], delivery_orders=[])
        .read()
        .collect()
        == before
    )
    assert catch_up(name, delivery_orders=[order(1)]).read().collect() == after


def test_feed_quality_counts_files_arriving_days_late(catch_up):
    catch_up(
        "feed-quality",
        message_feed=[
            make_feed_line(1, 0, "{}"),
            make_feed_line(2, 5 * SECONDS_PER_DAY, "{}"),
        ],
    )
    windows_df = (
        catch_up("feed-quality", message_feed=[make_feed_line(3, 899, "{")])
        .read()
        .filter(f"window_start <= {NOON}")
    )
    assert sorted_rows(windows_df) == [
        (NOON - 900 * slides_back, 2, 1, 1, 1.0) for slides_back in (3, 2, 1, 0)
    ]


def test_every_line_is_stored_or_quarantined_exactly_once(catch_up, tmp_path):
    valid_json = to_json_text([make_message(1, CUSTOMER)]).strip("[]")
    catch_up(
        "feed-ingest",
        message_feed=[
            make_feed_line(1, 0, valid_json),
            make_feed_line(2, 0, valid_json[:-3]),
        ],
    )
    for commit_file in (tmp_path / "state" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    job = catch_up(
        "feed-ingest",
        message_feed=[
            make_feed_line(3, 0, valid_json),
            make_feed_line(4, 0, "{}"),
            make_feed_line(5, 0, None),
        ],
    )
    assert sorted_rows(job.read().select("line_id", "to_id", "year", "month")) == [
        (1, 2, 2024, 1),
        (3, 2, 2024, 1),
    ]
    assert sorted(job.quarantine().drop("received_at").collect()) == [
        (2, valid_json[:-3], "corrupt"),
        (4, "{}", "missing_order_id"),
        (5, None, "corrupt"),
    ]


def test_duplicates_extend_dedupe_window_and_expired_state_is_evicted(catch_up):
    catch_up(
        "feed-dedupe",
        message_feed=[
            make_feed_line(1, 0, "a"),
            make_feed_line(2, 0, "b"),
            make_feed_line(3, SECONDS_PER_DAY, "a"),
        ],
    )
    job = catch_up(
        "feed-dedupe",
        message_feed=[
            make_feed_line(4, 2 * SECONDS_PER_DAY, "a"),
            make_feed_line(5, 3 * SECONDS_PER_DAY + 1, "a"),
        ],
    )
    assert sorted_rows(job.read()) == [(1, "a"), (2, "b"), (5, "a")]
    assert job.memory.read().select("digest").collect() == [
        (hashlib.sha256(b"a").digest(),)
    ]


def test_late_arriving_reply_retracts_alert_if_sent_within_timeout(catch_up):
    customer_messages = [
        make_message(order_id, CUSTOMER, PERIOD_BOUNDARY_OFFSET - 1)
        for order_id in (1, 2)
    ]
    assert catch_up("unanswered", chat_messages=customer_messages).read().count() == 2
    replies = [
        make_message(1, COURIER, PERIOD_BOUNDARY_OFFSET + 299),
        make_message(2, COURIER, PERIOD_BOUNDARY_OFFSET + 300),
    ]
    assert catch_up("unanswered", chat_messages=replies).read().collect() == [
        (2, NOON + PERIOD_BOUNDARY_OFFSET - 1, 1)
    ]


def test_late_message_merges_sessions_across_period_boundary(catch_up):
    initial_messages = [
        make_message(1, COURIER, PERIOD_BOUNDARY_OFFSET - 1800),
        make_message(2, COURIER, PERIOD_BOUNDARY_OFFSET + 1800),
    ]
    assert (
        catch_up("courier-sessions", chat_messages=initial_messages).read().count() == 2
    )
    catch_up(
        "courier-sessions",
        chat_messages=[make_message(3, COURIER, PERIOD_BOUNDARY_OFFSET)],
    )
    job = catch_up(
        "courier-sessions",
        chat_messages=[make_message(4, COURIER, PERIOD_BOUNDARY_OFFSET + 3600)],
    )
    assert job.read().collect() == [
        (
            COURIER,
            NOON + PERIOD_BOUNDARY_OFFSET - 1800,
            NOON + PERIOD_BOUNDARY_OFFSET + 3600,
            4,
        )
    ]


def test_running_job_ingests_new_files_and_compacts_table(spark, tmp_path):
    append_table_file(tmp_path, "chat_messages", [])
    job, streams = build_live_job(
        spark, "courier-sessions", str(tmp_path), str(tmp_path / "state")
    )
    job.sessions.max_versions = 2
    query = job.start(*streams, every="100 milliseconds")
    try:
        for minute in range(4):
            append_table_file(
                tmp_path, "chat_messages", [make_message(1, COURIER, 60 * minute)]
            )
            # The first call may return after a directory listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.read().collect() == [
                (COURIER, NOON, NOON + 60 * minute, minute + 1)
            ]
    finally:
        query.stop()
    assert len(job.sessions.versions.folders()) <= 2


def test_existing_tables_reject_changed_parameters(spark, tmp_path):
    couriers.CourierSessions(spark, str(tmp_path), gap=600)
    with pytest.raises(ValueError, match="was built with"):
        couriers.CourierSessions(spark, str(tmp_path), gap=900)


def test_unmatched_rows_expire_when_other_stream_advances(catch_up):
    later_run_date = date(2024, 6, 1)
    job = catch_up(
        "match-orders",
        chat_messages=[make_message(1, CUSTOMER)],
        delivery_orders=[order(2)],
    )
    assert job.read().collect() == [(1, NOON, RUN_DATE, None, None)]
    late_message = make_message(2, CUSTOMER, run_date=later_run_date)
    late_order = order(1, run_date=later_run_date)
    job = catch_up(
        "match-orders", chat_messages=[late_message], delivery_orders=[late_order]
    )
    assert job.given_up.read().collect() == [(1, NOON, RUN_DATE, None, None)]
    assert sorted(job.read().collect()) == [
        (1, NOON, RUN_DATE, None, None),
        (2, NOON, later_run_date, None, None),
    ]
    pending_run_dates_df = job.waiting.read().selectExpr(
        "coalesce(message_run_date, order_run_date)"
    )
    assert pending_run_dates_df.collect() == [(later_run_date,)] * 2


def test_folder_ingest_processes_each_file_exactly_once(spark, tmp_path):
    def ingest_files(files):
        write_files(tmp_path / "input" / str(RUN_DATE) / "messages", files)
        job = FolderIngest(spark, str(tmp_path / "state"), str(tmp_path / "input"))
        job.watch()
        return job

    valid_json = to_json_text([make_message(1, CUSTOMER), make_message(1, None)])
    with stopping(after_commits=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        ingest_files({"first.json": valid_json, "cut.json": valid_json[:-1]})
    ingest_files({"again.json": valid_json})
    job = ingest_files({"empty.json": ""})
    assert job.summary().collect() == [(RUN_DATE, 4, 2, 2, 2, 1)]
    malformed_df = (
        job.files().filter("outcome = 'malformed'").select("file_name", "unread_text")
    )
    assert sorted_rows(malformed_df) == [
        ("cut.json", valid_json[:-1]),
        ("empty.json", ""),
    ]


def test_folder_ingest_handles_files_larger_than_chunk_size(spark, tmp_path):
    valid_json = to_json_text(
        [make_message(order_id, CUSTOMER) for order_id in range(20)]
    )
    files = {
        "long [1].json": valid_json,
        "cut.json": valid_json[:-1],
        "short.json": to_json_text([make_message(1, None)]),
    }
    write_files(tmp_path / "input" / str(RUN_DATE) / "messages", files)
    job = FolderIngest(
        spark, str(tmp_path / "state"), str(tmp_path / "input"), piece_bytes=1000
    )
    job.watch()
    assert job.summary().collect() == [(RUN_DATE, 3, 1, 20, 1, 20)]


def test_folder_ingest_tracks_files_in_tasks_and_batches_by_size(spark, tmp_path):
    files = {
        f"arrival-{order_id}.json": to_json_text([make_message(order_id, CUSTOMER)])
        for order_id in range(100, 140)
    }
    write_files(
        tmp_path / "input" / str(RUN_DATE) / "messages",
        files | {".hidden.json": "[", "a.json._COPYING_": "["},
    )
    job = FolderIngest(spark, str(tmp_path / "state"), str(tmp_path / "input"))
    job.watch(batch_bytes=sum(map(len, files.values())) // 2)
    assert job.summary().collect() == [(RUN_DATE, 40, 0, 40, 0, 40)]
    assert job.messages.version == 2 and not snapshot_mtimes(
        tmp_path / "state" / "notices"
    )
    checkpoint_files = [
        file
        for file in (tmp_path / "state" / "checkpoint").rglob("*")
        if file.is_file()
    ]
    assert checkpoint_files and not any(
        b"arrival-" in file.read_bytes() for file in checkpoint_files
    )


def test_folder_ingest_polls_at_configured_interval(spark, tmp_path):
    def fake_sleep(seconds):
        assert seconds == 120
        if job.messages.version:
            raise KeyboardInterrupt
        write_files(
            tmp_path / "input" / str(RUN_DATE) / "messages",
            {"late.json": to_json_text([make_message(1, CUSTOMER)])},
        )

    (tmp_path / "input").mkdir()
    job = FolderIngest(spark, str(tmp_path / "state"), str(tmp_path / "input"))
    with mock.patch(
        "chatlake.streaming.input_folder.time", sleep=fake_sleep
    ), pytest.raises(KeyboardInterrupt):
        job.watch(every="2 minutes")
    assert job.summary().collect() == [(RUN_DATE, 1, 0, 1, 0, 1)]
