"""A streaming file source for readings, and helpers to replay a stored table through it."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from probewatch.schema import INGESTION_ID, READING_SCHEMA
from probewatch.storage.formats import write_parquet
from probewatch.storage.scratch import create_scratch_folder
from probewatch.streaming.base import StreamingJob


def read_readings_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream readings from Parquet files that arrive in `folder` or its subfolders."""
    reader = spark.readStream.schema(READING_SCHEMA).options(**options)
    return reader.parquet(folder, recursiveFileLookup=True)


def split_into_range_batches(
    df: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` batches of roughly equal size, by ranges of `column`."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(percentile_approx(column, quantiles, 100)).first()[0]
    if bounds is None:
        return [df]
    within_bound = [
        lit(False),
        *(col(column) <= bound for bound in bounds[:-1]),
        lit(True),
    ]
    return [
        df.filter(current & ~previous) for previous, current in pairwise(within_bound)
    ]


def replay(readings: DataFrame, job: StreamingJob, num_batches: int = 3) -> DataFrame:
    """Replay stored readings through a new job in ingestion order, and return its final result.

    The job is stopped after each batch and restarted from its checkpoint for the next.
    """
    spark = readings.sparkSession
    source_dir = create_scratch_folder(spark)
    for i, batch in enumerate(
        split_into_range_batches(readings, INGESTION_ID, num_batches)
    ):
        write_parquet(batch, f"{source_dir}/{i}")
        job.start(read_readings_stream(spark, source_dir)).awaitTermination()
    return job.read()
