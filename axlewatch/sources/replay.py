"""Replay recorded data in batches to simulate scheduled incremental loads."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.functions.clock import utc_date
from axlewatch.storage.scratch import create_scratch_folder


class DailyReplay:
    """Replays ``rows`` into ``stream`` one UTC date of ``timestamp_col`` at a time. The input is read only once."""

    def __init__(self, rows: DataFrame, timestamp_col: str):
        scratch_dir = create_scratch_folder(rows.sparkSession, "replay")
        scratch_dir.remove_at_exit()
        self._waiting = scratch_dir / "waiting"
        self._arrived = scratch_dir / "arrived"
        self._arrived.make_folder()
        rows.withColumn("day", utc_date(timestamp_col)).write.partitionBy(
            "day"
        ).parquet(str(self._waiting))
        reader = rows.sparkSession.readStream.schema(rows.schema)
        self.stream = reader.parquet(str(self._arrived), recursiveFileLookup=True)

    def days(self) -> Iterator[date]:
        """Move each daily partition into the stream's source directory, oldest first, and yield its date."""
        for name in self._waiting.names():
            if name.startswith("day="):
                day = name.removeprefix("day=")
                (self._waiting / name).move_to(self._arrived / day)
                yield date.fromisoformat(day)


def split_into_loads(
    rows: DataFrame, timestamp_col: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split ``rows`` into batches by ``timestamp_col`` at ``cutoffs``. Rows at a cutoff go to the later batch."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch_df = rows if start is None else rows.filter(F.col(timestamp_col) >= start)
        yield batch_df if end is None else batch_df.filter(F.col(timestamp_col) < end)
