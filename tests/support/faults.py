"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from probewatch.storage.formats import write_parquet


@contextmanager
def stopped_after_writing(table: str, skip: int = 0) -> Iterator[None]:
    """Inject and expect a failure right after a write to `table`, skipping its first `skip` writes."""
    written_tables = []

    def write_then_fail(df, path, *write_args):
        write_parquet(df, path, *write_args)
        written_tables.append(Path(path).parent.name)
        if written_tables.count(table) > skip:
            raise RuntimeError("stopped by the test")

    with patch("probewatch.storage.store.write_parquet", write_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
