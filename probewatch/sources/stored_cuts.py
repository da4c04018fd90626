"""Split points for long probe histories, stored in the staging manifest to avoid sampling on read.

Split points stay valid as rows are appended. New rows are sampled once, when their count exceeds
the target rows per task, and only add split points.
"""

import json

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from probewatch.operators.series import MAX_SLICES, SplitPoints, Series, rows_per_task
from probewatch.schema import INGESTION_ID, PROBE_ID, TIMESTAMP
from probewatch.storage.store import Commit, Snapshot

# Stored split points support window frames of up to this many rows on either side.
MAX_CONTEXT_ROWS = 35

_POSITION_SCHEMA = f"{PROBE_ID} bigint, {TIMESTAMP} timestamp, {INGESTION_ID} bigint"
_EMPTY_SPLIT_POINTS = {"marks": [], "rows": 0, "last_id": None}


def load_stored_series(snapshot: Snapshot) -> Series:
    """Build a `Series` from stored split points, valid for any set of complete probe histories."""
    boundaries = snapshot.state.get("cuts", _EMPTY_SPLIT_POINTS)["marks"]
    if not boundaries:
        return Series()
    probe_ids = sorted({_parse_position(boundary)[0] for boundary in boundaries})
    return Series(
        cuts=SplitPoints(
            boundaries,
            StructType.fromDDL(_POSITION_SCHEMA),
            col(PROBE_ID).isin(probe_ids),
        )
    )


def has_sufficient_split_points(snapshot: Snapshot, task_rows: int) -> bool:
    """Return whether the split points cover all staged rows and target at most `task_rows` rows."""
    split_state = snapshot.state.get("cuts", _EMPTY_SPLIT_POINTS)
    return (
        split_state["rows"] == snapshot.state.get("rows")
        and _get_max_task_rows(split_state) <= task_rows
    )


def extend_split_points(commit: Commit, table: str) -> None:
    """Update the split points if enough rows have been appended since the last sample."""
    split_state = commit.state.get("cuts", _EMPTY_SPLIT_POINTS)
    total_rows = commit.state["rows"]
    task_rows = rows_per_task(commit.spark, total_rows)
    if total_rows - split_state["rows"] <= task_rows:
        return
    if total_rows >= 2 * split_state["rows"] or len(split_state["marks"]) > MAX_SLICES:
        # Recompute all split points when the table doubles, so that slice size grows with it.
        split_state = _EMPTY_SPLIT_POINTS
    is_unsampled = (
        split_state["last_id"] is None or col(INGESTION_ID) > split_state["last_id"]
    )
    unsampled_df = commit.read(table, is_unsampled)
    row_count = total_rows - split_state["rows"]
    new_splits = Series.of(
        unsampled_df, reach=MAX_CONTEXT_ROWS, table_rows=total_rows, count=row_count
    ).cuts
    commit.state["cuts"] = {
        "marks": _merge_split_points(
            [*split_state["marks"], *(new_splits.marks if new_splits else ())]
        ),
        "rows": total_rows,
        "last_id": commit.state["last_id"],
        "task_rows": max(task_rows, _get_max_task_rows(split_state)),
    }


def _get_max_task_rows(split_state: dict) -> int:
    """Return the largest task size the split points target, defaulting to the rows they cover."""
    return split_state.get("task_rows", split_state["rows"])


def _merge_split_points(boundaries: list[str]) -> list[str]:
    """Sort split points (three boundaries each), dropping any that overlap the previous one."""
    merged = []
    for split in sorted(
        zip(boundaries[::3], boundaries[1::3], boundaries[2::3]),
        key=lambda s: _parse_position(s[0]),
    ):
        if not merged or _parse_position(merged[-1]) <= _parse_position(split[0]):
            merged += split
    return merged


def _parse_position(boundary: str) -> tuple:
    return tuple(json.loads(boundary).values())
