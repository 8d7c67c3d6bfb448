"""Session-level settings: where inputs live, where tables are stored.

Inputs are Parquet tables named ``<name>.parquet`` inside a data folder that
the caller passes in.  Tables the jobs write (``app_row``, ``sors``, ``debt``,
``okato``, ``app_cbr`` and their quarantine and snapshot companions) go to a
store folder.  The store folder comes from the Spark setting
``spark.regiolab.store.dir``; when that is unset it is a ``regiolab`` folder inside
``spark.sql.warehouse.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_KEY = "spark.regiolab.store.dir"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store_dir(spark: SparkSession) -> str:
    """Root folder of the tables that jobs write."""
    configured = spark.conf.get(STORE_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/regiolab"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the store only when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used
    as is; a session without one (a test, a laptop) gets a folder inside the
    store so that lineage can still be cut.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its plan.

    Used where a driver loop would otherwise grow one plan per pass.  A
    reliable checkpoint survives the loss of executors, unlike a cache.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_id() -> str:
    """A fresh name for one run's output folder."""
    return uuid.uuid4().hex[:12]
