"""Versioned Parquet tables in the store folder.

Every write creates a new version folder ``<store>/<table>/v<millis>-<id>``;
a version becomes visible when Spark's commit writes its ``_SUCCESS``
marker, and readers take the newest visible version.  So an overwrite is a
new snapshot followed by a switch: a job may read the current version of a
table while writing the next one, and readers never see half a write.
Older versions are kept; nothing here deletes files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from regiolab.config import run_id, store_dir


class TableStore:
    """Named tables under the session's store folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def versions(self, name: str) -> list[str]:
        """Committed version folders of ``name``, oldest first."""
        fs, base = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v"):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
                if fs.exists(marker):
                    out.append(p.toString())
        return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])

    def current(self, name: str) -> str | None:
        """Folder of the newest committed version, or ``None``."""
        found = self.versions(name)
        return found[-1] if found else None

    def read(self, name: str) -> DataFrame | None:
        """The newest version of ``name``, or ``None`` when never written."""
        path = self.current(name)
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back."""
        path = f"{self.root}/{name}/v{int(time.time() * 1000):015d}-{run_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add the rows of ``df`` to the current version of ``name``; the first append creates it.

        Raises ``ValueError`` when columns or types differ from the stored ones.
        """
        path = self.current(name)
        if path is None:
            return self.write(df, name)
        stored = self.spark.read.parquet(path).dtypes
        if df.dtypes != stored:
            raise ValueError(f"cannot append {df.dtypes} to {name}, which holds {stored}")
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def write_if_empty(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` only when ``name`` is absent or has no rows.

        ``mode("ignore")`` is not enough: it would skip an existing but
        empty table.
        """
        existing = self.read(name)
        if existing is not None and not existing.isEmpty():
            return existing
        return self.write(df, name)
