"""Tests for streaming jobs: intermediate results between micro-batches, late data and restarts."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from probewatch import StagingTable
from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.schema import TEMP
from probewatch.streaming.dashboards import FarmWindowCounts, ProbeStatus
from probewatch.streaming.feed import read_readings_stream
from probewatch.streaming.frozen import FrozenAlerts
from probewatch.streaming.ingest import start_csv_ingest
from probewatch.streaming.rows import Deduplicator, RowFlags
from probewatch.streaming.sessions import DropoutSessions, SilenceAlerts
from tests.support.cost import generate_daily_readings, reading_at_most
from tests.support.faults import stopped_after_writing
from tests.support.rows import (
    create_arrow_table,
    at,
    create_df,
    assign_reading_ids,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
    write_logger_file,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that writes a source batch, runs a job on all pending input and returns its sorted rows."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def send_batch(job, telemetry):
        if telemetry:
            batch_index = len(list(source_dir.iterdir()))
            rows = assign_reading_ids(telemetry, first_id=100 * batch_index + 1)
            pq.write_table(
                create_arrow_table("readings", rows),
                source_dir / f"{batch_index}.parquet",
            )
        job.start(read_readings_stream(spark, str(source_dir))).awaitTermination()
        return sorted(collect_tuples(job.read()))

    return send_batch


def remove_last_checkpoint_commit(checkpoint_dir):
    """Simulate a crash after a batch is written to the sink but before it is committed to the checkpoint."""
    last_commit = max(Path(checkpoint_dir).glob("commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def dropout(minutes, volts=2.5, probe=1):
    return probe, at(minutes), None, None, volts


def test_frozen_alerts_are_emitted_updated_and_retracted(spark, out, send):
    job = FrozenAlerts(spark, out)
    assert send(job, build_temperature_telemetry([5] * 11)) == []
    assert send(job, build_temperature_telemetry([5] * 3, start=5000)) == [
        (101, 1, 5, at(0), at(5000))
    ]
    assert send(job, build_temperature_telemetry([5], start=-9000)) == [
        (11, 1, 5, at(-9000), at(100))
    ]
    assert send(job, build_temperature_telemetry([6], start=55)) == []


def test_late_dropout_merges_two_sessions(spark, out, send):
    job = DropoutSessions(spark, out)
    assert (
        len(
            send(
                job,
                [dropout(0), *build_temperature_telemetry([5], start=30), dropout(60)],
            )
        )
        == 2
    )
    assert send(job, [dropout(30, volts=2)]) == [(1, at(0), at(60), 3, 2)]


def test_silence_alerts_use_global_event_time_and_update_on_late_data(spark, out, send):
    job = SilenceAlerts(spark, out)
    assert send(job, [dropout(0), dropout(120, probe=2)]) == []
    assert send(job, [dropout(121, probe=2)]) == [(1, at(0), at(120), None)]
    assert send(job, [dropout(200), dropout(10)]) == [(1, at(10), at(130), at(200))]
    assert send(job, [dropout(100)]) == []


def test_status_counts_replayed_batch_once_and_keeps_latest_reading(spark, out, send):
    job = ProbeStatus(spark, out)
    send(job, [dropout(10)])
    remove_last_checkpoint_commit(f"{out}/_checkpoint")
    late_reading = (1, at(0), 999, 5, 4)
    assert send(job, [late_reading]) == [
        (1, at(10), None, None, Decimal("2.5"), 2, 1, 1)
    ]


def test_window_counts_recover_from_failures_before_and_after_commit(spark, out, send):
    job = FarmWindowCounts(spark, out, create_df(spark, "probes", [(1, 7)]))
    with stopped_after_writing("farm_windows"):
        send(job, [dropout(0)])
    send(job, [])
    remove_last_checkpoint_commit(f"{out}/_checkpoint")
    assert send(job, [dropout(29)]) == [
        (7, at(start), at(start + 120), 2, 0, 2, 2) for start in (-90, -60, -30, 0)
    ]


def test_readings_and_alerts_are_committed_atomically(spark, out, send):
    job = RowFlags(spark, out, create_df(spark, "probes", []))
    with stopped_after_writing("readings"):
        send(job, [dropout(0), *build_temperature_telemetry([5])])
    assert [row[0] for row in send(job, [(1, at(5), -1, 5, 4)])] == [1, 2, 101]
    assert sorted(row[0] for row in collect_tuples(job.alerts())) == [1, 101]


def test_micro_batches_enable_aqe_for_skew_joins(spark, out, send):
    class ConfigRecordingDeduplicator(Deduplicator):
        def absorb(self, batch_df, commit):
            commit.state["adaptive"] = batch_df.sparkSession.conf.get(
                "spark.sql.adaptive.enabled"
            )
            super().absorb(batch_df, commit)

    job = ConfigRecordingDeduplicator(spark, out)
    send(job, [dropout(0)])
    assert job.store.snapshot().state["adaptive"] == "true"


def test_duplicates_are_dropped_regardless_of_lateness(spark, out, send):
    send(Deduplicator(spark, out), [dropout(0), dropout(0), dropout(1_000_000)])
    deduplicated_rows = send(
        Deduplicator(spark, out), [dropout(0), dropout(0, volts=2)]
    )
    assert [row[0] for row in deduplicated_rows] == [1, 3, 102]


def test_files_load_exactly_once_across_restarts(spark, out, tmp_path):
    staging = StagingTable(spark, out)
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    line = "1,2026-06-01 00:00:00,1,2,3"
    write_logger_file(landing_dir / "5.csv", [line, line])
    write_logger_file(landing_dir / "6.csv", [line, "cut off"])
    for file_name, overflow_value in (
        ("3.csv", "1e2147483647"),
        ("4.csv", "12e2147483646"),
    ):
        write_logger_file(
            landing_dir / file_name,
            [line, f"1,2026-06-01 00:00:00,{overflow_value},2,3"],
        )
    start_csv_ingest(staging, str(landing_dir), str(checkpoint_dir)).awaitTermination()
    remove_last_checkpoint_commit(checkpoint_dir)
    write_logger_file(landing_dir / "1.csv", [line])
    start_csv_ingest(staging, str(landing_dir), str(checkpoint_dir)).awaitTermination()

    staged_df = staging.scan(["ingestion_id", "file_id", "row_no"])
    assert sorted(collect_tuples(staged_df)) == [(1, 5, 1), (2, 5, 2), (3, 1, 1)]
    ledger_df = staging.ledger().select("file_id", "status")
    assert sorted(collect_tuples(ledger_df)) == [
        (1, "loaded"),
        (3, "refused"),
        (4, "refused"),
        (5, "loaded"),
        (6, "refused"),
    ]


@pytest.mark.parametrize("kind", [Deduplicator, FrozenAlerts, SilenceAlerts])
def test_small_batch_avoids_full_history_scan(spark, out, kind):
    job = kind(spark, out)

    def process_batch(batch_df):
        with job.store.commit() as commit:
            job.absorb(job.prepare(batch_df), commit)

    process_batch(generate_daily_readings(spark, probes=2000))
    with reading_at_most(spark, 288_000 // 6):
        process_batch(
            create_readings_df(
                spark, build_temperature_telemetry([5], probe=700), first_id=10**7
            )
        )


def test_frozen_alerts_avoid_redundant_batch_scans(spark, out):
    job = FrozenAlerts(spark, out)
    rows_per_day = 144 * 400
    for day in range(2):
        batch_df = generate_daily_readings(spark, probes=400, day=day).withColumn(
            TEMP, lit(day)
        )
        with reading_at_most(
            spark, (3.2 + day) * rows_per_day
        ), job.store.commit() as commit:
            job.absorb(job.prepare(batch_df), commit)
    assert job.read().count() == 2 * 400


@pytest.mark.parametrize("slice_rows", ["7", "1000"])
def test_frozen_alerts_handle_empty_batches_nulls_and_duplicate_ids(
    spark, out, slice_rows
):
    spark.conf.set(SLICE_ROWS_SETTING, slice_rows)
    job = FrozenAlerts(spark, out)
    null_probe_run = assign_reading_ids(
        build_temperature_telemetry([5] * 40, probe=None)
    )
    open_run = assign_reading_ids(
        build_temperature_telemetry([None] * 12 + [6] * 11, probe=3), first_id=51
    )
    duplicate_id_run = (
        assign_reading_ids(build_temperature_telemetry([7] * 6), first_id=101) * 2
    )
    null_timestamp_run = assign_reading_ids(
        [(2, None, 30, 8, 4), *build_temperature_telemetry([8] * 11, probe=2)],
        first_id=201,
    )
    next_batch = assign_reading_ids(
        build_temperature_telemetry([6], probe=3, start=5000), first_id=301
    )
    for rows in (
        [],
        null_probe_run + open_run + duplicate_id_run + null_timestamp_run,
        next_batch,
    ):
        with job.store.commit() as commit:
            job.absorb(job.prepare(create_df(spark, "readings", rows)), commit)
    assert sorted(collect_tuples(job.read())) == [
        (12, None, 5, at(0), at(110)),
        (106, 1, 7, at(0), at(50)),
        (212, 2, 8, None, at(100)),
        (301, 3, 6, at(120), at(5000)),
    ]
