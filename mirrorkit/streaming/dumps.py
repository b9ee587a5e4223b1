"""Dump files as a stream: each file arriving in a folder is loaded exactly once.

The file source records which files it has taken in the stream's checkpoint, and every
micro-batch writes its rows and its rejected statements into folders named by the batch
id, so a restart neither loses nor repeats a file. A file is read whole to number its
lines; each holds one chunk of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorkit.sources.dumps import accepted_lines, decode_rows, quarantine
from mirrorkit.streaming.sinks import BatchLog, run_available

# Files that one micro-batch loads at most: each batch has a fixed cost, however small its files are.
FILES_PER_BATCH = 1_000

QUARANTINE_SCHEMA = "dump_file string, line_no int, reason string"


def _lines(files: DataFrame) -> DataFrame:
    text = F.regexp_replace("value", r"\r?\n\z", "")
    exploded = files.select("dump_file", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    return exploded.select("dump_file", (F.col("pos") + 1).cast("int").alias("line_no"),
                           F.regexp_replace("line", "\r$", "").alias("line"))


def ingest_dump_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                       rows: BatchLog, rejected: BatchLog, checkpoint: str,
                       files_per_batch: int = FILES_PER_BATCH) -> None:
    """Load every dump file in ``folder`` not loaded before; cut-off statements go aside."""
    files = (spark.readStream.option("wholetext", True).option("maxFilesPerTrigger", files_per_batch)
             .text(folder).select(F.col("_metadata.file_path").alias("dump_file"), "value"))

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = _lines(batch).persist()
        good = accepted_lines(lines, schema, table)
        rows.write(decode_rows(good, schema, table, strict=False), batch_id)
        rejected.write(quarantine(lines, schema, table), batch_id)
        lines.unpersist()

    run_available(files.writeStream.foreachBatch(each), checkpoint)
