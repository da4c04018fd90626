"""Idempotent loading of logger files into staging, in file order."""

import logging
from enum import Enum
from itertools import count, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from probewatch.errors import RejectedFileError
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.lines import (
    is_data_line,
    is_valid_line,
    mark_headers,
    parse_lines,
)
from probewatch.operators.series import Series, number_rows, rows_per_task, running_sum
from probewatch.schema import INGESTION_ID
from probewatch.sources.logger_files import (
    landing_file_name,
    join_to_files,
    list_files,
    number_lines,
    prune_to_files,
    scan_text,
)
from probewatch.sources.staging import StagingTable
from probewatch.storage.scratch import materialize, scratch_scope

_LOG = logging.getLogger(__name__)

_FILE_ORDER = ("file_id", "file_name")

# Maximum number of pending files to filter by name, which lets the scan skip all other files.
MAX_NAMED_FILES = 5_000


class OnBadLine(Enum):
    """Policy for handling lines that fail to parse."""

    REFUSE_FILE = "refuse"
    QUARANTINE_LINE = "quarantine"
    FAIL = "fail"


def csv_load(
    staging: StagingTable,
    folder: str,
    on_bad_line: OnBadLine = OnBadLine.REFUSE_FILE,
    files_per_commit: int | None = None,
    max_commits: int | None = None,
) -> None:
    """Load the files in a landing folder that are not yet in the ledger.

    Rows and ledger entries are committed atomically, in one commit or in batches of
    `files_per_commit` files. Rerun to resume a load that crashed or stopped after `max_commits`.
    """
    files = list_files(staging.spark, folder)
    text = scan_text(staging.spark, folder)
    if not files_per_commit and not staging.exists():
        return load_text(staging, text, on_bad_line)
    batch_size = files_per_commit or MAX_NAMED_FILES
    for _ in islice(count(), max_commits):
        pending_files = files.join(staging.ledger(), "file_name", "left_anti")
        next_files = pending_files.orderBy(*_FILE_ORDER).take(batch_size + 1)
        if len(next_files) > batch_size and not files_per_commit:
            return load_text(staging, join_to_files(text, pending_files), on_bad_line)
        if next_files:
            load_text(
                staging, prune_to_files(text, next_files[:batch_size]), on_bad_line
            )
        if len(next_files) <= batch_size:
            return


@scratch_scope()
def load_text(
    staging: StagingTable,
    text: DataFrame,
    on_bad_line: OnBadLine = OnBadLine.REFUSE_FILE,
) -> None:
    """Load whole files from `scan_text` output, skipping files already in the ledger."""
    _load_parsed(staging, number_lines(text, _parse), on_bad_line)


@scratch_scope()
def load_line_table(
    staging: StagingTable,
    lines: DataFrame,
    on_bad_line: OnBadLine = OnBadLine.REFUSE_FILE,
) -> None:
    """Load whole files from a table of lines, skipping files already in the ledger."""
    with_file_name = mark_headers(lines).withColumn("file_name", landing_file_name())
    _load_parsed(staging, materialize(_parse(with_file_name)), on_bad_line)


def _parse(lines: DataFrame) -> DataFrame:
    """Parse lines, keeping the raw text only for invalid ones."""
    text = when(~is_valid_line(), col("line_text"))
    return (
        parse_lines(lines)
        .withColumn("line_text", text)
        .drop("field_count", "failed_fields")
    )


def _load_parsed(
    staging: StagingTable, parsed: DataFrame, on_bad_line: OnBadLine
) -> None:
    files = materialize(
        _validate_files(parsed, on_bad_line).join(
            staging.ledger(), "file_name", "left_anti"
        )
    )
    is_rejected = col("status") == "refused"
    needs_renumbering = ~is_rejected & col("unbroken_from").isNull()
    file_count, rejected_count, first_rejected, renumber_count = files.agg(
        F.count("*"),
        count_if(is_rejected),
        F.min(when(is_rejected, struct(*_FILE_ORDER, "first_bad_line"))),
        F.sum(when(needs_renumbering, col("data_lines") - col("bad_lines"))),
    ).first()
    if rejected_count:
        _report_rejected_files(rejected_count, first_rejected, on_bad_line)
    ledger = materialize(_reserve_ids(files, file_count, staging.next_id()))

    loaded = ledger.filter("status = 'loaded'").select(
        "file_name", "first_id", "unbroken_from"
    )
    lines = skew_safe_join(parsed.filter(is_data_line()), loaded, ["file_name"])
    rows = _number_within_files(
        lines.filter(is_valid_line()), renumber_count or 0
    ).withColumn(INGESTION_ID, col("first_id") + col("row_no") - 1)
    should_quarantine = on_bad_line is OnBadLine.QUARANTINE_LINE
    staging.append(
        rows, ledger, lines.filter(~is_valid_line()) if should_quarantine else None
    )


def _validate_files(parsed: DataFrame, on_bad_line: OnBadLine) -> DataFrame:
    """Return line counts and a load status for each file.

    `unbroken_from` is the first valid line number if the valid lines are contiguous, else null.
    """
    is_invalid = is_data_line() & ~is_valid_line()
    valid_line_no = when(is_data_line() & is_valid_line(), col("line_no"))
    is_contiguous = F.max(valid_line_no) - F.count(valid_line_no) + 1 == F.min(
        valid_line_no
    )
    is_accepted = (col("bad_lines") == 0) | lit(
        on_bad_line is OnBadLine.QUARANTINE_LINE
    )
    return (
        parsed.groupBy(*_FILE_ORDER)
        .agg(
            count_if(is_data_line()).alias("data_lines"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            when(is_contiguous, F.min(valid_line_no)).alias("unbroken_from"),
        )
        .withColumn("status", when(is_accepted, "loaded").otherwise("refused"))
    )


def _report_rejected_files(file_count: int, first: Row, on_bad_line: OnBadLine) -> None:
    message = f"{file_count} file(s) have bad lines, first {first.file_name}:{first.first_bad_line}"
    if on_bad_line is OnBadLine.FAIL:
        raise RejectedFileError(message)
    _LOG.warning("%s; the ledger lists each refused file", message)


def _reserve_ids(files: DataFrame, file_count: int, start_id: int) -> DataFrame:
    """Assign a block of consecutive ids to each file with rows to load, in file order."""
    row_count = when(col("status") == "loaded", col("data_lines") - col("bad_lines"))
    last_id = when(row_count > 0, col("rows_so_far") + (start_id - 1))
    series = Series(keys=(), order=_FILE_ORDER)
    if file_count > rows_per_task(files.sparkSession, file_count):
        series = Series.of(files, keys=(), order=_FILE_ORDER)
    return series.accumulate(
        series.split(files), rows_so_far=running_sum(row_count)
    ).withColumns({"first_id": last_id - row_count + 1, "last_id": last_id})


def _number_within_files(valid: DataFrame, renumber_count: int) -> DataFrame:
    """Add `row_no`, the position of each valid line within its file.

    Only the `renumber_count` lines from files with non-contiguous valid lines need a shuffle.
    """
    start = col("unbroken_from")
    contiguous = valid.filter(start.isNotNull()).withColumn(
        "row_no", col("line_no") - start + 1
    )
    if not renumber_count:
        return contiguous
    renumbered = number_rows(
        valid.filter(start.isNull()),
        "row_no",
        ["line_no"],
        ["file_name"],
        count=renumber_count,
    )
    return contiguous.unionByName(renumbered)
