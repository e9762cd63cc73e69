"""Test that streaming results are independent of micro-batch boundaries, restarts and redelivery."""

from datetime import datetime

import pytest

from doorstep.operators.events import deduplicate_within_batches
from doorstep.operators.sessions import LOG_COLUMNS, build_session_log
from doorstep.plans import streams
from doorstep.plans.catalog import load_sql_definition
from doorstep.sources import hadoop
from doorstep.sources.tables import EVENTS, ORDERS, PROFILES, REQUESTS, RETURN_REASONS
from doorstep.streaming.ingest import TelemetryIngest
from doorstep.streaming.job import STATE_DEFAULTS
from doorstep.streaming.monitors import AbandonmentStop, LatencyWatch
from doorstep.streaming.outcomes import DecisionOutcomes
from doorstep.streaming.refusers import RefusalReviewQueueJob
from doorstep.streaming.scoring import CheckoutScoringJob
from doorstep.streaming.session_log import LiveSessionLog
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    append_data_file,
    assert_same_rows,
    collect_by_key,
    create_df,
    pairwise_auc,
    get_physical_plan,
    collect_rows,
    query_duckdb_rows,
)

TABLES = generate_edge_case_tables()

JOBS = {
    "telemetry_ingest_stream": TelemetryIngest,
    "session_log_upsert_stream": LiveSessionLog,
    "decision_outcome_stream": DecisionOutcomes,
    "abandonment_stop_stream": AbandonmentStop,
    "repeat_refuser_stream": lambda spark, job_dir: RefusalReviewQueueJob(
        spark, job_dir, create_df(spark, RETURN_REASONS, TABLES[RETURN_REASONS])
    ),
}


def remove_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_sql_after_each_delivery_and_restart(
    spark, tmp_path, name
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    events = TABLES[EVENTS]
    append_data_file(data_dir, RETURN_REASONS, TABLES[RETURN_REASONS])
    # All events in the last delivery occur long after their checkouts, so the job needs data from earlier batches.
    early_events = [
        event for event in events if event["event_time"] < datetime(2025, 10, 4)
    ]
    late_events = [
        event for event in events if event["event_time"] >= datetime(2025, 10, 4)
    ]
    for batches in (
        [early_events[::3], []],
        [early_events[1::3], early_events[2::3] + early_events[:200] + late_events[:5]],
        [late_events],
    ):
        for rows in batches:
            append_data_file(data_dir, EVENTS, rows)
        result_df = JOBS[name](spark, job_dir).catch_up(
            EVENTS.stream(spark, data_dir, files_per_batch=1)
        )
        if name == "session_log_upsert_stream":
            expected_df = build_session_log(EVENTS.read(spark, data_dir))
            assert collect_by_key(result_df, "order_session_id") == collect_by_key(
                expected_df, "order_session_id"
            )
            result_df = result_df.select(*LOG_COLUMNS)
        assert_same_rows(
            collect_rows(result_df),
            query_duckdb_rows(load_sql_definition(name), data_dir),
        )
        remove_last_commit(job_dir)


def test_each_event_is_accepted_or_quarantined_exactly_once(
    spark, awkward_shop, tmp_path
):
    job = TelemetryIngest(spark, tmp_path)
    accepted = collect_by_key(
        job.catch_up(EVENTS.stream(spark, awkward_shop, files_per_batch=1)), "event_id"
    )
    rejected = collect_by_key(job.quarantine(), "event_id")
    source_events = {event["event_id"]: event for event in TABLES[EVENTS]}
    assert sorted([*accepted, *rejected]) == sorted(source_events)
    assert {row.pop("reject_reason") for row in rejected.values()} == {
        "unknown_event_name",
        "missing_session",
        "missing_user",
        "bad_payload",
    }
    assert all(row == source_events[event_id] for event_id, row in rejected.items())


def test_corrected_outcome_removes_user_from_review_queue(spark, tmp_path):
    def make_outcome(day, session_id, outcome, user_id="U1"):
        return {
            "event_id": day,
            "event_name": "order_delivery_outcome",
            "event_time": datetime(2025, 9, day),
            "order_session_id": session_id,
            "user_id": user_id,
            "payload": f'{{"outcome": "{outcome}", "rto_reason_code": "DOOR"}}',
        }

    def update_queue(*events):
        append_data_file(tmp_path, EVENTS, events)
        queue_df = JOBS["repeat_refuser_stream"](spark, tmp_path / "job").catch_up(
            EVENTS.stream(spark, tmp_path)
        )
        return [
            (row["refusals"], row["third_refusal_at"].day)
            for row in collect_rows(queue_df)
        ]

    assert update_queue(
        make_outcome(5, "a", "RTO"),
        make_outcome(6, "b", "RTO"),
        make_outcome(7, "c", "RTO"),
    ) == [(3, 7)]
    assert update_queue(
        make_outcome(4, "a", "Delivered"), make_outcome(7, "c", "RTO")
    ) == [(3, 7)]
    assert update_queue(make_outcome(8, "a", "Delivered")) == []
    other_user_events = [
        make_outcome(day, f"other {day}", "RTO", "U2") for day in (20, 21, 22, 23)
    ]
    assert sorted(update_queue(make_outcome(9, "a", "RTO"), *other_user_events)) == [
        (3, 9),
        (4, 22),
    ]
    assert update_queue(make_outcome(10, "b", "RTO", "U3")) == [(4, 22)]
    latest_version_df = spark.read.parquet(
        str(max((tmp_path / "job" / "queue").iterdir()))
    )
    assert set(collect_by_key(latest_version_df, "user_id")) == {"U1", "U3"}


@pytest.mark.parametrize(
    "job", [TelemetryIngest, DecisionOutcomes, AbandonmentStop, LatencyWatch]
)
def test_micro_batch_does_not_read_previous_output_files(
    spark, tmp_path, job, monkeypatch
):
    streaming_job = job(spark, tmp_path / "job")
    append_data_file(tmp_path, EVENTS, TABLES[EVENTS][::2])
    streaming_job.catch_up(EVENTS.stream(spark, tmp_path))
    # Corrupt the existing output files so the next batch fails if it reads any of them.
    for path in tmp_path.rglob("part-*.parquet"):
        path.write_bytes(b"corrupted")
    append_data_file(tmp_path, EVENTS, TABLES[EVENTS])
    monkeypatch.setattr(hadoop, "find", lambda *args: pytest.fail(f"listed {args}"))
    streaming_job.start(EVENTS.stream(spark, tmp_path)).awaitTermination()


def test_deduplicates_within_batches_without_shuffle(spark):
    skewed_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "if(id % 1000 = 0, id, -1) as event_id"
    )
    deduped_df = deduplicate_within_batches(skewed_df, "event_id")
    assert (
        deduped_df.distinct().count() == 61
        and deduped_df.count() == 66
        and "Exchange" not in get_physical_plan(deduped_df)
    )


def test_scoring_filters_profiles_with_broadcast_semi_join(
    spark, shop, tmp_path, tiny_tasks
):
    job = CheckoutScoringJob(spark, tmp_path, PROFILES.read(spark, shop))
    plan = get_physical_plan(
        job.profiles_of(create_df(spark, REQUESTS, TABLES[REQUESTS][:50]))
    )
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan


def test_latency_counts_are_unaffected_by_duplicates_and_restarts(
    spark, awkward_shop, tmp_path
):
    for rows in (TABLES[EVENTS][::2], TABLES[EVENTS]):
        append_data_file(tmp_path, EVENTS, rows)
        resumed_df = LatencyWatch(spark, tmp_path / "job").catch_up(
            EVENTS.stream(spark, tmp_path)
        )
        remove_last_commit(tmp_path / "job")
    assert_same_rows(
        collect_rows(resumed_df),
        collect_rows(streams.scoring_latency_stream(spark, awkward_shop)),
    )


def test_backfill_runs_in_multiple_batches_and_restores_spark_conf(
    spark, small_shop, tmp_path
):
    query = LiveSessionLog(spark, tmp_path / "job").start(
        EVENTS.backlog(spark, small_shop)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert all(spark.conf.get(conf_key, None) is None for conf_key in STATE_DEFAULTS)


def test_checkout_scores_meet_auc_threshold(spark, shop):
    scores = collect_by_key(
        streams.checkout_scoring_stream(spark, shop), "order_session_id"
    )
    assert len(scores) == REQUESTS.read(spark, shop).count()
    labeled_scores = [
        (row["outcome"] == "RTO", scores[row["order_session_id"]]["rto_probability"])
        for row in query_duckdb_rows(load_sql_definition("checkout_session_log"), shop)
        if row["outcome"] in ("RTO", "Delivered") and row["order_session_id"] in scores
    ]
    assert pairwise_auc(*zip(*labeled_scores)) >= 0.72


def test_restart_preserves_model_and_scores(spark, awkward_shop, tmp_path):
    orders_df = ORDERS.read(spark, awkward_shop)
    profiles_df = PROFILES.read(spark, awkward_shop)
    for training_df, requests in (
        (orders_df, TABLES[REQUESTS][:100]),
        (orders_df.filter("pincode = 1"), TABLES[REQUESTS][100:]),
    ):
        append_data_file(tmp_path, REQUESTS, requests)
        job = CheckoutScoringJob(spark, tmp_path / "job", profiles_df)
        job.train_once(training_df, before=streams.SCORING_START)
        scored_rows = collect_rows(job.catch_up(REQUESTS.stream(spark, tmp_path)))
        remove_last_commit(tmp_path / "job")
    assert len(scored_rows) == len(TABLES[REQUESTS]) and all(
        0 <= row["rto_probability"] <= 1 for row in scored_rows
    )
    assert_same_rows(
        scored_rows, collect_rows(streams.checkout_scoring_stream(spark, awkward_shop))
    )
