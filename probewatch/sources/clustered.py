"""Readings clustered by probe, newest first, as a substitute for an index on probe and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, regexp_extract

from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import Series, running_sum
from probewatch.schema import INGESTION_ID, SERIES_KEYS, TIMESTAMP
from probewatch.storage.formats import write_parquet
from probewatch.storage.scratch import materialize


def clustered_write(
    readings: DataFrame,
    folder: str,
    keys: Sequence[str] = SERIES_KEYS,
    sort_desc_by: Sequence[str] = (TIMESTAMP, INGESTION_ID),
) -> DataFrame:
    """Write a new table as sorted files with non-overlapping ranges, and read it back.

    Filters on probe and time can then skip row groups using Parquet statistics. Rows are
    range-partitioned on the full sort key, so a probe with many readings spans several files.
    """
    sort_order = [*map(asc, keys), *map(desc, sort_desc_by)]
    write_parquet(
        readings.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order),
        folder,
    )
    return readings.sparkSession.read.schema(readings.schema).parquet(folder)


def with_sort_position(clustered_df: DataFrame) -> DataFrame:
    """Add a 1-based `sort_position` column to a clustered table without re-sorting it.

    Spark numbers output files by partition and then by sequence within the partition, so a row's
    position is its index in its file plus the row count of all preceding files.
    """
    indexed_df = clustered_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    file_stats = materialize(
        indexed_df.groupBy("_file")
        .agg(count("*").alias("rows"))
        .withColumn("partition", regexp_extract("_file", r"^part-(\d+)", 1).cast("int"))
        .withColumn("sequence", regexp_extract("_file", r"[-.]c(\d+)\.", 1).cast("int"))
    )
    series = Series.of(file_stats, keys=(), order=("partition", "sequence"))
    offsets = series.accumulate(
        series.split(file_stats), through=running_sum(col("rows"))
    ).select("_file", (col("through") - col("rows")).alias("_rows_before"))
    position = col("_rows_before") + col("_row") + 1
    return skew_safe_join(indexed_df, offsets, ["_file"]).select(
        *clustered_df.columns, position.alias("sort_position")
    )
