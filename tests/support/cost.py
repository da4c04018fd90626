"""Assertions on the number of rows that Spark jobs read or shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, struct, timestamp_seconds

from probewatch.schema import READING_SCHEMA
from tests.support.rows import START


@contextmanager
def reading_at_most(spark: SparkSession, max_rows: int) -> Iterator[None]:
    """Assert that the Spark jobs in the block read at most `max_rows` rows in total."""
    with finished_stages(spark) as stages:
        yield
    assert sum(stage.inputRecords() for stage in stages) <= max_rows


@contextmanager
def shuffling_at_most(spark: SparkSession, max_rows: float) -> Iterator[None]:
    """Assert that the Spark jobs in the block shuffle at most `max_rows` rows in total."""
    with finished_stages(spark) as stages:
        yield
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= max_rows


@contextmanager
def receiving_at_most(spark: SparkSession, max_rows: float) -> Iterator[None]:
    """Assert that each stage in the block averages at most `max_rows` shuffle-read rows per task."""
    with finished_stages(spark) as stages:
        yield
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= max_rows
    )


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stage_metrics = []
    sc.setJobGroup(job_group, "")
    yield stage_metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stage_metrics.extend(map(status_store.lastStageAttempt, stage_ids))


def generate_daily_readings(
    spark: SparkSession, probes: int, day: int = 0
) -> DataFrame:
    """Generate one day of healthy readings at ten-minute intervals for the given number of probes."""
    step = col("id") % 144 + 144 * day
    timestamp = timestamp_seconds(START.timestamp() + 600 * step)
    columns = (
        col("id") + 10**6 * day,
        floor(col("id") / 144),
        timestamp,
        lit(30),
        step % 90,
    )
    df = spark.range(144 * probes).select(*columns, lit(4))
    return df.select(struct("*").cast(f"struct<{READING_SCHEMA}>").alias("r")).select(
        "r.*"
    )
