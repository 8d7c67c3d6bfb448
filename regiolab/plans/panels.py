"""Panel jobs: the region panel, its labels, training sets and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.operators.labels import Binning, quantile_label
from regiolab.operators.panel import direction_label
from regiolab.operators.splits import stratified_split as stratified_split_op
from regiolab.operators.splits import train_val_test_split as train_val_test_split_op
from regiolab.config import cut_lineage, run_id, store_dir
from regiolab.plans import inputs
from regiolab.sources.export import read_csv, write_csv

DATASET_COLUMNS = ["date_reg", "region", "typeface", "credits_mass", "debt_mass", "estimated"]
FEATURES = ["region", "credits_mass", "debt_mass", "typeface"]


def region_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly region-by-type panel of headcount, lending and debt."""
    return inputs.panel(spark, data_dir)


def headcount_fall_panel(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """The panel with ``estimated`` = 1 when headcount did not rise."""
    return direction_label(inputs.panel(spark, data_dir) if panel is None else panel)


def binary_dataset(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Binary training set: features and the headcount-fall label."""
    return headcount_fall_panel(spark, data_dir, panel).select(*DATASET_COLUMNS).na.drop()


def multiclass_with_binning(spark: SparkSession, data_dir: str, classes: int = 8, exact: bool = True,
                            merge_duplicates: bool = True, panel: DataFrame | None = None) -> tuple[DataFrame, Binning]:
    """The 8-class training set and its fitted edges and labels, from ``panel`` where it is already built.

    Heavily tied headcounts (many months with one or two entries) repeat
    quantile edges.  These are merged into fewer, still right-closed classes;
    without ``merge_duplicates`` a repeated exact edge raises instead.
    """
    panel = cut_lineage(inputs.panel(spark, data_dir)) if panel is None else panel
    labelled, binning = quantile_label(panel, "sworkers", classes, exact=exact, merge_duplicates=merge_duplicates)
    return labelled.select(*DATASET_COLUMNS), binning


def multiclass_dataset(spark: SparkSession, data_dir: str, classes: int = 8, strict: bool = False) -> DataFrame:
    """Equal-frequency headcount classes over the pooled panel; ``strict`` stops on a repeated edge."""
    return multiclass_with_binning(spark, data_dir, classes, merge_duplicates=not strict)[0]


def quantile_label_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``multiclass_dataset`` with approximate, merged edges."""
    return multiclass_with_binning(spark, data_dir, exact=False)[0]


def debt_ratio_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary set with lending and debt replaced by ``debt / lending``."""
    ds = binary_dataset(spark, data_dir)
    ratio = F.try_divide(F.col("debt_mass"), F.col("credits_mass"))
    return ds.withColumn("dead_credits", ratio).filter(
        F.col("dead_credits").isNotNull() & (F.col("credits_mass") != 0)
    ).select("date_reg", "region", "typeface", "dead_credits", "estimated")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of the 8-class set, stratified by label."""
    ds, _ = multiclass_with_binning(spark, data_dir)
    return stratified_split_op(ds).select("date_reg", "region", "typeface", "estimated", "part")


def train_val_test_split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The debt-ratio set with its seeded 65/20/15 ``part``."""
    return train_val_test_split_op(cut_lineage(debt_ratio_dataset(spark, data_dir)))


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 65/20/15 shuffle-and-cut split of the debt-ratio set."""
    return train_val_test_split_frame(spark, data_dir).select("date_reg", "region", "typeface", "estimated", "part")


PANEL_SCHEMA = "date_reg DATE, region INT, typeface INT, sworkers DOUBLE, credits_mass DOUBLE, debt_mass DOUBLE"


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as CSV with a header to a fresh export folder; read it back."""
    path = f"{store_dir(spark)}/exports/region_panel/{run_id()}"
    write_csv(inputs.panel(spark, data_dir), path)
    return read_csv(spark, path, PANEL_SCHEMA)


def split_multiclass(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> tuple[DataFrame, Binning]:
    """The training 8-class set with its stratified ``part``, and its binning."""
    ds, binning = multiclass_with_binning(spark, data_dir, panel=panel)
    return stratified_split_op(cut_lineage(ds)), binning


def split_binary(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """The binary set with its stratified ``part``."""
    return stratified_split_op(cut_lineage(binary_dataset(spark, data_dir, panel)))
