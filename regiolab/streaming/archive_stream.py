"""Watch a folder for register release archives and scan each as it lands.

The stream lists ``*.zip`` files with the ``binaryFile`` source, selecting
only the path, so file contents are never read by the source.  Each
micro-batch hands the new archive paths to ``member_record_counts``, which
lists members from the ZIP index and counts records per member in parallel.
Results go to one folder per micro-batch; a replayed batch overwrites its
own folder, so a restart from the checkpoint neither loses nor doubles
members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import checkpoint_dir
from regiolab.sources.archives import member_record_counts
from regiolab.sources.store import TableStore

MEMBERS = "archive_stream/members"
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def archive_stream(spark: SparkSession, watch_dir: str, checkpoint: str | None = None,
                   store: TableStore | None = None, pattern: str = "*.zip", files_per_trigger: int = 100):
    """A ready-to-start stream of archive member counts from ``watch_dir``."""
    store = store or TableStore(spark)
    checkpoint = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/archive_stream"
    out = f"{store.root}/{MEMBERS}"
    arrivals = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
                .option("maxFilesPerTrigger", files_per_trigger).load(watch_dir)
                .select(F.col("path").alias("archive_path"),
                        F.element_at(F.split(F.col("path"), "/"), -1).alias("archive_name")))

    def scan(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        member_record_counts(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    return (arrivals.writeStream.foreachBatch(scan).option("checkpointLocation", checkpoint)
            .queryName("archive_stream"))


def run_available(spark: SparkSession, watch_dir: str, checkpoint: str | None = None,
                  store: TableStore | None = None) -> None:
    """Scan every archive landed so far, then stop."""
    query = archive_stream(spark, watch_dir, checkpoint, store).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scanned_members(spark: SparkSession, store: TableStore | None = None) -> DataFrame:
    """Every scanned member, without the batch column."""
    store = store or TableStore(spark)
    return spark.read.parquet(f"{store.root}/{MEMBERS}").drop("batch")
