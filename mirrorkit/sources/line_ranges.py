"""One huge text file, read by many tasks at once, with the number of every line.

The file is divided into ranges of bytes. A line belongs to the range that holds its first
byte, so every line is read once and whole wherever the borders fall. Line numbers need the
lines of all earlier tasks: a first pass counts them, without decoding any text, and the running sum
has one row per task. Only a newline ends a line. A task reads neighbouring small ranges one after
another, so that starting tasks does not cost more than reading.

The file is opened through pyarrow, so ``path`` may be a plain path that all executors see or
a URI such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_RANGE_BYTES = 64 << 20
# Bytes read at once behind a range, to finish its last line.
TAIL_BYTES = 1 << 16
# Bytes of small ranges that one task reads at most.
TASK_BYTES = 16 << 20


@dataclass
class TaskRanges(InputPartition):
    """What task ``number`` reads: the ranges from byte ``start`` up to but without ``end``."""

    number: int
    start: int
    end: int


def _opened(path: str):
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


class LineRangeReader(DataSourceReader):
    """Lines of one file by byte range, or only their count, shared by ``least_tasks`` tasks or more.

    Fewer tasks are made only where the file has fewer ranges.
    """

    def __init__(self, path: str, range_bytes: int, counting: bool, least_tasks: int = 2):
        self.path, self.range_bytes, self.counting, self.least_tasks = path, range_bytes, counting, least_tasks

    def partitions(self) -> list[TaskRanges]:
        with _opened(self.path) as f:
            size = f.size()
        ranges = -(-size // self.range_bytes)
        step = max(1, min(ranges // self.least_tasks, TASK_BYTES // self.range_bytes)) * self.range_bytes
        return [TaskRanges(i, start, min(start + step, size)) for i, start in enumerate(range(0, max(size, 1), step))]

    def read(self, part: TaskRanges) -> Iterator[pa.RecordBatch]:
        earlier = 0
        with _opened(self.path) as f:
            for start in range(part.start, part.end, self.range_bytes):
                end = min(start + self.range_bytes, part.end)
                if self.counting:
                    earlier += self._count(f, start, end)
                elif lines := self._lines(f, start, end):
                    yield pa.RecordBatch.from_pydict({
                        "task_no": pa.array([part.number] * len(lines), pa.int32()),
                        "line_in_task": pa.array(range(earlier + 1, earlier + len(lines) + 1), pa.int64()),
                        "line": pa.array(lines, pa.binary()).cast(pa.string())})
                    earlier += len(lines)
        if self.counting:
            yield pa.RecordBatch.from_pydict({"task_no": pa.array([part.number], pa.int32()),
                                              "lines": pa.array([earlier], pa.int64())})

    @staticmethod
    def _block(f: pa.NativeFile, start: int, end: int) -> tuple[bytes, int | None]:
        """The bytes of a range, with the one before it, and where its first line begins, if any does."""
        # The byte before the range tells whether a line begins with the range.
        before = max(start - 1, 0)
        f.seek(before)
        block = f.read(end - before)
        first = 0 if start == 0 else block.find(b"\n", 0, len(block) - 1) + 1
        return block, first if start == 0 or first > 0 else None

    def _count(self, f: pa.NativeFile, start: int, end: int) -> int:
        block, first = self._block(f, start, end)
        return 0 if first is None else block.count(b"\n", first, len(block) - 1) + 1

    def _lines(self, f: pa.NativeFile, start: int, end: int) -> list[bytes]:
        block, first = self._block(f, start, end)
        if first is None:
            return []
        parts = [block[first:]]
        while not parts[-1].endswith(b"\n"):
            more = f.read(TAIL_BYTES)
            if not more:
                break
            parts.append(more[:more.find(b"\n") + 1] or more)
        return b"".join(parts).removesuffix(b"\n").split(b"\n")


class LineRanges(DataSource):
    """Data source ``line_ranges`` with options ``path``, ``range_bytes``, ``least_tasks`` and ``counting``."""

    @classmethod
    def name(cls) -> str:
        return "line_ranges"

    def _counting(self) -> bool:
        return self.options.get("counting", "false") == "true"

    def schema(self) -> str:
        return "task_no int, lines long" if self._counting() else "task_no int, line_in_task long, line string"

    def reader(self, schema) -> LineRangeReader:
        size = int(self.options.get("range_bytes", DEFAULT_RANGE_BYTES))
        if size < 1:
            raise ValueError("range_bytes must be positive")
        return LineRangeReader(self.options["path"], size, self._counting(), int(self.options.get("least_tasks", 2)))


def read_numbered_lines(spark: SparkSession, path: str, range_bytes: int = DEFAULT_RANGE_BYTES) -> DataFrame:
    """``line_no, line`` for every line of the file ``path``, numbered from 1.

    Lines and numbers are the same for any ``range_bytes``. A newline at the very end of the file
    begins no further line. The text must be UTF-8.
    """
    spark.dataSource.register(LineRanges)
    source = (spark.read.format("line_ranges").option("path", path).option("range_bytes", range_bytes)
              .option("least_tasks", max(2, spark.sparkContext.defaultParallelism)))
    before = Window.orderBy("task_no").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task, however long the lines are.
    offsets = source.option("counting", "true").load().select(
        "task_no", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier"))
    lines = source.option("counting", "false").load()
    return lines.join(F.broadcast(offsets), "task_no").select(
        (F.col("earlier") + F.col("line_in_task")).alias("line_no"), "line")
