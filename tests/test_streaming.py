"""Test that streaming jobs match batch results in any arrival order and recover after a restart."""

from datetime import date, datetime
from random import Random

import pytest

from dealmill.analytics.kpis import monthly_revenue, run_monthly_revenue
from dealmill.schema import CHANGES, CLIENTS, DEALS, EXTRACT_LINES, TARGETS
from dealmill.sources.extracts import HEADER
from dealmill.sources.store import Store
from dealmill.streaming.activity import (
    DailyActivity,
    LeadConversion,
    StageMoves,
    run_stream_daily_activity,
)
from dealmill.streaming.deals import StalledDeals, run_stream_deal_upsert
from dealmill.streaming.extracts import ExtractIngest, run_stream_csv_ingest
from dealmill.streaming.feeds import stream_changes, stream_extracts
from dealmill.streaming.kpis import MonthlyKpis, RegionFunnel
from tests.helpers import (
    assert_same_rows,
    rows_scanned_per_stage,
    rows_scanned_by,
    make_table_df,
    collect_tuples,
    write_source_tables,
    write_rows,
)

JOBS = [
    "stream_daily_activity",
    "stream_deal_upsert",
    "stream_lead_conversion",
    "stream_monthly_kpis",
    "stream_region_funnel",
    "stream_stage_moves",
    "stream_stalled_deals",
]


def force_last_batch_replay(output_dir):
    """Make Spark replay its last micro-batch, simulating a crash just after the store commits."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that runs a job on one batch of (change_id, deal_id, January day, stage)."""

    def run_batch(job_cls, *changes, delay_days=0):
        rows = [
            {
                "change_id": change_id,
                "deal_id": deal_id,
                "op": "update",
                "stage": stage,
                "changed_at": datetime(2025, 1, day),
                "received_at": datetime(2025, 1, day + delay_days),
            }
            for change_id, deal_id, day, stage in changes
        ]
        write_rows(tmp_path / "landing" / f"{changes[0][0]}.parquet", CHANGES, rows)
        stream_df = stream_changes(spark, str(tmp_path / "landing"))
        return job_cls(Store(spark, tmp_path / "out")).drain(stream_df)

    return run_batch


def test_stalled_alert_is_raised_after_inactivity_and_cleared_by_update(
    spark, tmp_path, feed
):
    assert (
        collect_tuples(feed(StalledDeals, (1, 1, 1, "Lead"), (2, 2, 15, "Lead"))) == []
    )
    assert collect_tuples(feed(StalledDeals, (3, 2, 16, "Lead"))) == [
        (1, 1, None, "Lead", None, 15)
    ]
    assert collect_tuples(
        Store(spark, tmp_path / "out").read("alerts").select("deal_id")
    ) == [(1,)]
    assert collect_tuples(feed(StalledDeals, (4, 1, 10, "Proposal"))) == []
    assert Store(spark, tmp_path / "out").read("alerts").isEmpty()


def test_upserted_deal_table_is_readable_as_batch_source(spark, awkward_book, tmp_path):
    current_deals_df = run_stream_deal_upsert(spark, awkward_book, tmp_path)
    assert_same_rows(
        run_monthly_revenue(spark, tmp_path), monthly_revenue(current_deals_df, 2024)
    )


@pytest.mark.parametrize(
    "job",
    [
        DailyActivity,
        LeadConversion,
        MonthlyKpis,
        RegionFunnel,
        StageMoves,
        StalledDeals,
    ],
)
def test_single_deal_batch_skips_most_stored_state(spark, tmp_path, job):
    session, num_deals = spark.newSession(), 30_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    session.conf.set("parquet.page.row.count.limit", "200")

    def make_changes_df(start, end):
        return session.range(start, end).selectExpr(
            "id AS change_id",
            f"id % {num_deals} AS deal_id",
            f"if(id < {num_deals}, 'insert', 'update') AS op",
            "timestamp_ntz'2025-01-01' + id * INTERVAL 1 MINUTE AS changed_at",
            "changed_at AS received_at",
            *[f"deal_id AS {name}" for name in ("client_id", "rep_id")],
            "1L AS program_id",
            "CAST(id AS DECIMAL(12, 2)) AS deal_value",
            f"array('Lead', 'Closed Won', 'Proposal')[int(id / {num_deals})] AS stage",
            *[f"date'2025-01-01' AS {name}" for name in ("close_date", "created_at")],
            "'' AS notes",
        )

    input_tables = {MonthlyKpis: (DEALS, TARGETS), RegionFunnel: (CLIENTS,)}.get(
        job, ()
    )
    input_dfs = [make_table_df(session, table, []) for table in input_tables]
    streaming_job = job(
        Store(session, tmp_path), *input_dfs, *[2025] * (job is RegionFunnel)
    )
    with streaming_job.store.commit(batch=-1) as txn:
        streaming_job.open(txn)
    streaming_job.commit_batch(
        streaming_job.prepare(make_changes_df(0, 2 * num_deals)), 0
    )
    last_stage_id = max(rows_scanned_per_stage(session))
    streaming_job.commit_batch(
        streaming_job.prepare(make_changes_df(2 * num_deals + 5, 2 * num_deals + 6)), 1
    )
    rows_scanned = sum(
        count
        for stage_id, count in rows_scanned_per_stage(session).items()
        if stage_id > last_stage_id
    )
    assert 0 < rows_scanned < num_deals / 5


def test_csv_ingest_handles_long_file_names(spark, tmp_path):
    file_name = "ü/" * 200 + ".csv"
    lines = [{"line_id": 1, "file_name": file_name, "line_text": "1,,,,,,5,,,"}]
    result_df = run_stream_csv_ingest(
        spark, write_source_tables(tmp_path, {EXTRACT_LINES: lines})
    )
    assert collect_tuples(result_df) == [(file_name, 1, 0, 5)]


def test_late_change_splits_stored_transition(feed):
    assert collect_tuples(feed(StageMoves, (1, 1, 1, "A"), (2, 1, 4, "C"))) == [
        ("A", "C", 1, 1, 72.0)
    ]
    assert_same_rows(
        feed(StageMoves, (3, 1, 2, "B")),
        [("A", "B", 1, 1, 24.0), ("B", "C", 1, 1, 48.0)],
    )


def test_stage_transitions_handle_duplicates_nulls_and_empty_batch(either, tmp_path):
    job = StageMoves(Store(either, tmp_path))

    def run_batch(*changes):
        rows = [
            {
                "change_id": change_id,
                "deal_id": deal_id,
                "changed_at": day and datetime(2025, 1, day),
                "op": op,
                "stage": stage,
            }
            for change_id, deal_id, day, op, stage in changes
        ]
        with job.store.commit() as txn:
            job.apply(job.prepare(make_table_df(either, CHANGES, rows)), txn)
        return job.result()

    alternating_stages = [
        (day, 1, 2 * day, "update", "BA"[day % 2]) for day in range(1, 7)
    ]
    null_time_or_op = [(10, 2, None, "insert", "A"), (11, 2, 1, None, "B")]
    null_deal_id = [(12, None, 1, "update", "A"), (13, None, 2, "update", "B")]
    ignored = [(14, 1, 5, "delete", "C"), (15, 1, 7, "update", None)]
    expected = [("A", "B", 4, 2, 36.0), ("B", "A", 2, 1, 48.0)]
    assert_same_rows(
        run_batch(*alternating_stages * 2, *null_time_or_op, *null_deal_id, *ignored),
        expected,
    )
    assert_same_rows(run_batch(), expected)
    assert_same_rows(
        run_batch(
            *alternating_stages, (16, 1, 3, "update", ""), (9, 2, 1, "update", "")
        ),
        [
            ("A", "B", 2, 1, 48.0),
            expected[1],
            ("A", "", 2, 2, 12.0),
            ("", "B", 2, 2, 12.0),
        ],
    )
    assert job.store.read("deal_moves").columns == [
        "deal_id",
        *job.PAIR,
        "seconds",
        "moves",
    ]


def test_large_stage_transition_batch_is_not_recomputed(spark, tmp_path):
    session, num_deals = spark.newSession(), 2_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = StageMoves(Store(session, tmp_path))

    def run_batch(batch_id):
        batch_df = session.range(
            batch_id * num_deals, (batch_id + 1) * num_deals
        ).selectExpr(
            f"id % {num_deals} AS deal_id",
            "timestamp_ntz'2025-01-01' + id * INTERVAL 9 SECONDS AS changed_at",
            "id AS change_id",
            "'update' AS op",
            f"'{'AB'[batch_id]}' AS stage",
        )
        with job.store.commit() as txn:
            job.apply(batch_df, txn)

    run_batch(0)
    assert rows_scanned_by(session, lambda: run_batch(1)) <= 11 * num_deals
    assert collect_tuples(job.result()) == [("A", "B", num_deals, num_deals, 5.0)]


def test_late_changes_are_quarantined_without_duplicates(spark, tmp_path, feed):
    feed(DailyActivity, (1, 1, 1, "A"), delay_days=2)
    feed(DailyActivity, (2, 1, 1, "A"), (1, 1, 1, "A"), delay_days=2)
    late_changes_df = Store(spark, tmp_path / "out").read("late_changes")
    assert late_changes_df.columns == CHANGES.columns
    assert_same_rows(late_changes_df.select("change_id"), [(1,), (2,)])


def test_running_job_picks_up_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = ExtractIngest(Store(spark, tmp_path / "out"))
    query = job.start(
        stream_extracts(spark, str(tmp_path / "landing")), "200 milliseconds"
    )
    try:
        (tmp_path / "upload").write_text("1,,,,,,5,,,\n")
        (tmp_path / "upload").rename(tmp_path / "landing" / "a.csv")
        # The first call may return based on a directory listing taken before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("a.csv", 1, 0, 5)]
    finally:
        query.stop()


def test_replay_is_idempotent_and_rejects_different_archive(
    spark, awkward_book, small_book, tmp_path
):
    first_run_df = run_stream_daily_activity(spark, awkward_book, tmp_path)
    assert_same_rows(
        run_stream_daily_activity(spark, awkward_book, tmp_path), first_run_df
    )
    with pytest.raises(ValueError, match="different archive"):
        run_stream_daily_activity(spark, small_book, tmp_path)


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path, feed):
    with Store(spark, tmp_path / "out").commit(batch=4):
        pass
    with pytest.raises(RuntimeError, match="checkpoint"):
        feed(StageMoves, (1, 1, 1, "A"))


def test_extract_lines_are_ingested_exactly_once(spark, tmp_path, stop_at_commit):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def run_ingest():
        return ExtractIngest(Store(spark, output_dir)).drain(
            stream_extracts(spark, str(landing_dir))
        )

    assert collect_tuples(run_ingest()) == []
    (landing_dir / "a.csv").write_text(
        f"{HEADER}\n1,,,,,,5,,,\n1,,,,,,5,,,\n\ncut short\n"
    )
    with stop_at_commit():
        run_ingest()
    run_ingest()
    force_last_batch_replay(output_dir)
    (landing_dir / "b.csv").write_text(f"{HEADER}\n2,,,,,,,,,\n")
    assert_same_rows(run_ingest(), [("a.csv", 2, 1, 10), ("b.csv", 1, 0, 0)])
    assert Store(spark, output_dir).read("deal_extract").count() == 3
    assert collect_tuples(Store(spark, output_dir).read("quarantine")) == [
        ("a.csv", "cut short", "fields")
    ]
