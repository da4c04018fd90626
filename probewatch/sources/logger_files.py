"""Read logger CSV files from landing folders as numbered lines.

A logger file is identified by its path relative to the landing folder. A `file_id=<n>` folder is
treated as one logical file made of numbered part files, so a file of any size can be written in
parallel. Files named `<n>.csv` or `file_id=<n>` get `file_id` n and load in id order. Other files
have a null `file_id` and load first, in name order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from probewatch.operators.joins import skew_safe_join
from probewatch.operators.lines import IS_HEADER
from probewatch.schema import TELEMETRY_COLUMNS
from probewatch.storage.filesystem import qualified_uri
from probewatch.storage.formats import write_csv
from probewatch.storage.scratch import materialize

STANDARD_HEADER = ",".join(TELEMETRY_COLUMNS)

_PARTITION_PREFIX = "file_id="
_FILE_ID_PATTERN = r"^(?:file_id=)?(-?\d+)(?:\.csv)?$"
_BLOCK_KEYS = ("_part", "_block_start")


def export_csv(readings: DataFrame, folder: str) -> None:
    """Export readings without ingestion ids to a new landing folder that round-trips losslessly."""
    write_csv(readings.select(*TELEMETRY_COLUMNS), folder)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, inferring the schema without rounding values.

    Intended for exploration: values are not validated. A mismatched header raises an error.
    """
    options = {
        "header": True,
        "inferSchema": True,
        "enforceSchema": False,
        "timeZone": "UTC",
    }
    return spark.read.options(**options).csv(path)


def write_landing_files(lines: DataFrame, folder: str) -> None:
    """Append lines (file_id, line_no, line_text) to a landing folder, partitioned by `file_id`."""
    (
        lines.repartitionByRange("file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line_text")
        .write.mode("append")
        .partitionBy("file_id")
        .text(folder)
    )


def landing_file_name() -> Column:
    """Return the `file_name` that `write_landing_files` produces for a `file_id`."""
    return concat(lit(_PARTITION_PREFIX), col("file_id"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_id` and `file_name` of each non-empty file without reading its contents."""
    part_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    part_paths = part_files.select(_relative_path(spark, folder).alias("_part"))
    return part_paths.select(
        *_file_identity(), _escaped_name().alias("escaped_name")
    ).distinct()


def scan_text(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read a landing folder's lines with the path and block offset that `number_lines` needs."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(folder, recursiveFileLookup=True).select(
        _relative_path(spark, folder).alias("_part"),
        col("_metadata.file_block_start").alias("_block_start"),
        col("value").alias("line_text"),
    )


def prune_to_files(raw_lines: DataFrame, files: Sequence[Row]) -> DataFrame:
    """Filter `scan_text` output to the given `list_files` rows without opening other files."""
    return raw_lines.filter(_escaped_name().isin([file.escaped_name for file in files]))


def join_to_files(raw_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Filter `scan_text` output to any number of `list_files` rows using a semi join."""
    keyed_lines = raw_lines.withColumn("escaped_name", _escaped_name())
    file_keys = materialize(files.select("escaped_name"))
    return skew_safe_join(keyed_lines, file_keys, ["escaped_name"], "left_semi").drop(
        "escaped_name"
    )


def get_lines_and_headers(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all `scan_text` lines and each file's header line, both as (`file`, `line_text`)."""
    sort_key = struct(length("_part"), *_BLOCK_KEYS, monotonically_increasing_id())
    first_blocks = raw_lines.filter(col("_block_start") == 0).withColumn(
        "_place", sort_key
    )
    file_key = _escaped_name().alias("file")
    headers = first_blocks.groupBy(file_key).agg(
        min_by("line_text", "_place").alias("line_text")
    )
    return raw_lines.select(file_key, "line_text"), headers


def number_lines(
    raw_lines: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Add `file_id`, `file_name`, a 1-based `line_no` and `is_header` to `scan_text` output.

    A task reads a block's lines in order, so a line's number is its position in the block plus the
    line count of the file's preceding blocks. This avoids sorting the lines. Positions are
    materialized once, because another scan might split the blocks differently. `preprocess` runs
    before materialization, so that parsed values can be stored instead of text.
    """
    indexed_lines = materialize(
        preprocess(raw_lines.withColumn("_place", monotonically_increasing_id()))
    )
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy(length("_part"), *_BLOCK_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = coalesce(F.sum("lines").over(preceding_blocks), lit(0))
    block_offsets = (
        indexed_lines.groupBy(*_BLOCK_KEYS)
        .agg(count("*").alias("lines"), F.min("_place").alias("first_place"))
        .select("*", *_file_identity())
        .withColumn("_shift", preceding_line_count + 1 - col("first_place"))
        .drop("lines", "first_place")
    )
    return (
        skew_safe_join(indexed_lines, materialize(block_offsets), _BLOCK_KEYS)
        .withColumn("line_no", col("_place") + col("_shift"))
        .withColumn(IS_HEADER, col("line_no") == 1)
        .drop(*_BLOCK_KEYS, "_place", "_shift")
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the file's URI-escaped path relative to `folder`, or its name if it is `folder`."""
    prefix_length = len(qualified_uri(spark, folder).rstrip("/")) + 1
    path = substr(col("_metadata.file_path"), lit(prefix_length + 1))
    return when(path == "", col("_metadata.file_name")).otherwise(path)


def _escaped_name() -> Column:
    path = col("_part")
    return when(
        path.startswith(_PARTITION_PREFIX), substring_index(path, "/", 1)
    ).otherwise(path)


def _file_identity() -> tuple[Column, Column]:
    file_id = regexp_extract(_escaped_name(), _FILE_ID_PATTERN, 1).try_cast("bigint")
    # Escape literal plus signs, which URL decoding would otherwise turn into spaces.
    file_name = url_decode(replace(_escaped_name(), lit("+"), lit("%2B")))
    return file_id.alias("file_id"), file_name.alias("file_name")
