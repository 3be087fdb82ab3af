"""Fault injection: simulate a job crashing during a specific write."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_before(table: str, n_earlier: int = 0):
    """Crash a write to `table` after `n_earlier` successful ones, leaving its files without a `_SUCCESS` marker."""
    original_save = DataFrameWriter.save
    write_counter = count()

    def failing_save(writer: DataFrameWriter, path: str) -> None:
        original_save(writer, path)
        if Path(path).parent.name == table and next(write_counter) == n_earlier:
            (Path(path) / "_SUCCESS").unlink()
            raise SimulatedCrash(path)

    with patch.object(DataFrameWriter, "save", failing_save):
        yield
