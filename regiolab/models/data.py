"""Training frames: the labelled panel, its split, CV folds and scaling.

The training set is small compared with the register (one row per month,
region and type), so it is built once per job, scaled, and checkpointed to
the session's checkpoint folder; every fit of a search then reads those
rows through a short plan instead of re-planning and recomputing the panel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolab.config import cut_lineage
from regiolab.operators import scalers
from regiolab.operators.labels import Binning
from regiolab.operators.splits import global_rank, key_text, seeded_hash
from regiolab.plans.panels import FEATURES, split_binary, split_multiclass

FOLDS = 5
SEED = 42
ROW_KEYS = ["date_reg", "region", "typeface"]
#: Rows in a partition of a training frame.  A fit is many short jobs, so small frames stay in one partition.
PARTITION_ROWS = 50_000


@dataclass
class TrainingFrame:
    """A scaled, split, fold-assigned training set and how it was made."""

    data: DataFrame
    feature_cols: list[str]
    task: str
    scaler: scalers.FeatureScalerModel | None
    binning: Binning | None = None
    labels: list[int] = field(default_factory=list)

    def train(self) -> DataFrame:
        return self.data.filter(F.col("part") == "train")

    def test(self) -> DataFrame:
        return self.data.filter(F.col("part") == "test")


def assign_folds(df: DataFrame, label: str | None, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` (0..folds-1) and the sampling order ``_order`` to train rows.

    Folds are dealt round-robin in hash order within each label (stratified)
    or over all rows; ``_order`` ranks rows by a second seeded hash and
    defines the nested samples of successive halving.
    """
    keyed = df.withColumn("_key", key_text()).withColumn("_h", seeded_hash(seed + 1, F.col("_key")))
    groups = ["part"] + ([label] if label else [])
    ranked = global_rank(keyed, groups).withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int"))
    ranked = ranked.drop("_rank", "_n").withColumn("_h2", seeded_hash(seed + 2, F.col("_key")))
    ordered = global_rank(ranked, ["part"], h="_h2", tie="_key")
    return ordered.withColumnRenamed("_rank", "_order").drop("_n", "_key", "_h", "_h2")


def assembler(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def in_fixed_order(df: DataFrame) -> DataFrame:
    """``df`` dealt by key and sorted there, however it was partitioned before.

    The number of partitions follows from the number of rows alone, because
    samples and online updates follow row order.
    """
    df = cut_lineage(df)
    return df.repartition(1 + df.count() // PARTITION_ROWS, *ROW_KEYS).sortWithinPartitions(*ROW_KEYS)


def training_frame(spark: SparkSession, data_dir: str, task: str, scaler: str | None = "standard",
                   base: DataFrame | None = None, binning: Binning | None = None) -> TrainingFrame:
    """Build, scale (fitted on train rows only) and cache a training frame.

    ``task`` is ``classification`` (binary headcount-fall set) or
    ``regression`` (8-class set, class number as target).
    """
    if base is None:
        if task == "classification":
            base, binning = split_binary(spark, data_dir), None
        else:
            base, binning = split_multiclass(spark, data_dir)
    label_col = "estimated"
    data = base.withColumn("label", F.col(label_col).cast("double"))
    data = cut_lineage(assign_folds(data, "estimated" if task == "classification" else None))
    scaler_model = None
    cols = list(FEATURES)
    if scaler:
        scaler_model = scalers.FeatureScaler(inputCols=FEATURES, method=scaler).fit(data.filter(F.col("part") == "train"))
        data = scaler_model.transform(data)
        cols = scaler_model.outputCols()
    data = in_fixed_order(assembler(cols).transform(data))
    data = cut_lineage(data)
    labels = sorted(r[0] for r in data.select("estimated").distinct().collect())
    return TrainingFrame(data=data, feature_cols=cols, task=task, scaler=scaler_model, binning=binning, labels=labels)
