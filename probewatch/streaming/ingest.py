"""Streaming ingestion of logger files from a landing folder."""

from typing import Any

from pyspark.sql.streaming import StreamingQuery

from probewatch.plans.load import OnBadLine, load_text
from probewatch.sources.logger_files import scan_text
from probewatch.sources.staging import StagingTable


def start_csv_ingest(
    staging: StagingTable,
    landing_dir: str,
    checkpoint_dir: str,
    on_bad_line: OnBadLine = OnBadLine.REFUSE_FILE,
    **trigger: Any,
) -> StreamingQuery:
    """Start or resume ingesting `landing_dir`. Without a `trigger`, load available files and stop.

    Files must appear atomically, for example by being moved into the folder. The ledger is
    committed with the rows, so a replayed micro-batch skips its already recorded files.
    """
    return (
        scan_text(staging.spark, landing_dir, streaming=True)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda batch, batch_id: load_text(staging, batch, on_bad_line))
        .start()
    )
