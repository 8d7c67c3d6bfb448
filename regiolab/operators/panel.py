"""The monthly region-by-entity-type panel.

Steps, in order (the order matters: outlier statistics are taken before the
lending join drops rows, and labels after it):

1. ``monthly_headcount``  sum of workers per entry month, region and type;
2. ``known_regions``      keep regions that appear in the lending table;
3. ``replace_outliers``   per series, values beyond mean +/- 3 sample
                          standard deviations become the series mean;
4. ``positive_measure``   per lending row and type: the type's measure,
                          kept when positive and inside the register's dates;
5. ``enrich_panel``       inner joins adding ``credits_mass`` and
                          ``debt_mass``.

All grouping is on ``(region, typeface)`` or finer; aggregation is partial
before every shuffle, so a region holding a large share of the register
only makes its pre-aggregated rows larger, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTITY_TYPES = (0, 1)
SERIES_KEYS = ["region", "typeface"]
PANEL_KEYS = ["date_reg", "region", "typeface"]
PANEL_COLUMNS = ["date_reg", "region", "typeface", "sworkers", "credits_mass", "debt_mass"]

# Type 1 (legal entities) is measured by the small-business share, type 0
# (sole proprietors) by the sole-proprietor share.
MEASURE_BY_TYPE = {1: "msp_total", 0: "il_total"}


def monthly_headcount(register: DataFrame, types: tuple[int, ...] | None = None) -> DataFrame:
    """``date_reg, region, typeface, sworkers BIGINT, n_records BIGINT``."""
    rows = register if types is None else register.filter(F.col("typeface").isin(*types))
    return rows.groupBy(*PANEL_KEYS).agg(
        F.sum(F.col("workers").cast("bigint")).alias("sworkers"),
        F.count(F.lit(1)).alias("n_records"),
    )


def date_bounds(headcount: DataFrame):
    """Min and max ``date_reg`` as scalar-subquery columns (one small job)."""
    return (
        headcount.select(F.min("date_reg")).scalar(),
        headcount.select(F.max("date_reg")).scalar(),
    )


def known_regions(headcount: DataFrame, lending: DataFrame) -> DataFrame:
    """Rows whose region occurs as a resolved code of lending rows."""
    codes = lending.select(F.col("okato").alias("region")).distinct()
    return headcount.join(codes, "region", "left_semi")


def replace_outliers(df: DataFrame, value: str = "sworkers", keys: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """Replace values strictly outside mean +/- k sample std by the group mean.

    The statistics include the value itself; a single-row group (no sample
    standard deviation) is unchanged.  The column becomes ``DOUBLE``.
    """
    w = Window.partitionBy(*(keys or SERIES_KEYS))
    x = F.col(value).cast("double")
    mean = F.avg(x).over(w)
    sd = F.stddev_samp(x).over(w)
    outside = (x > mean + F.lit(k) * sd) | (x < mean - F.lit(k) * sd)
    return df.withColumn(value, F.when(sd.isNotNull() & outside, mean).otherwise(x))


def positive_measure(lending: DataFrame, bounds=None) -> DataFrame:
    """Per lending row and type: ``(topic, date_rep, okato, typeface, value)``.

    The value is the type's measure, kept when above 0 (``NULL`` and NaN are
    dropped) and when ``date_rep`` lies within the register's dates.  One
    row per ``(topic, date_rep, okato, typeface)``: archive rows win over
    monthly rows, then the largest value.
    """
    per_type = None
    for t, measure in MEASURE_BY_TYPE.items():
        part = lending.select(
            "topic", "date_rep", "okato", "is_archive",
            F.lit(t).alias("typeface"), F.col(measure).alias("value"),
        )
        per_type = part if per_type is None else per_type.unionByName(part)
    kept = per_type.filter(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") > 0)
    )
    in_range = kept
    if bounds is not None:
        lo, hi = bounds
        in_range = kept.filter((F.col("date_rep") >= lo) & (F.col("date_rep") <= hi))
    return in_range.groupBy("topic", "date_rep", "okato", "typeface").agg(
        F.max_by("value", F.struct(F.col("is_archive").cast("int"), F.col("value"))).alias("value")
    )


def enrich_panel(headcount: DataFrame, measures: DataFrame) -> DataFrame:
    """Inner-join lending (``credits_mass``) and debt (``debt_mass``) values."""
    def topic(name: str, alias: str) -> DataFrame:
        return measures.filter(F.col("topic") == name).select(
            F.col("date_rep").alias("date_reg"),
            F.col("okato").alias("region"),
            "typeface",
            F.col("value").alias(alias),
        )

    return (
        headcount.join(topic("sors", "credits_mass"), PANEL_KEYS, "inner")
        .join(topic("debt", "debt_mass"), PANEL_KEYS, "inner")
        .select(*PANEL_COLUMNS)
    )


def build_panel(register: DataFrame, lending: DataFrame) -> DataFrame:
    """Register rows and resolved lending rows to the panel (``PANEL_COLUMNS``)."""
    # Lending values are limited to the register's date range by the inner
    # join on date_reg = date_rep itself: the range filter only drops whole
    # date_rep groups, and every joined month is a register month.  Not
    # applying the filter separately keeps the register parsed once.
    headcount = monthly_headcount(register, ENTITY_TYPES).drop("n_records")
    sors = lending.filter(F.col("topic") == "sors")
    cleaned = replace_outliers(known_regions(headcount, sors))
    return enrich_panel(cleaned, positive_measure(lending))


def direction_label(panel: DataFrame, value: str = "sworkers", label: str = "estimated", invert: bool = False) -> DataFrame:
    """1 when the value is <= the previous row of its series, else 0.

    "Previous" is the previous row present, not the previous month; the
    first row of a series gets 0.  ``invert`` swaps the two labels of rows
    that have a predecessor.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date_reg")
    prev = F.lag(value).over(w)
    hit = F.when(prev.isNotNull() & (F.col(value) <= prev), 1).otherwise(0)
    if invert:
        hit = F.when(prev.isNull(), 0).otherwise(1 - hit)
    return panel.withColumn(label, hit.cast("int"))


def inner_limits(headcount: DataFrame) -> DataFrame:
    """Second-smallest and second-largest distinct legal-entity headcount.

    Type 0 gets fixed limits 0 and 1.  Both values come from aggregates
    (the extremes, then the extremes of what lies strictly inside them), so
    nothing is sorted; they are ``NULL`` when there are fewer than two
    distinct values.
    """
    legal = headcount.filter(F.col("typeface") == 1).select(F.col("sworkers").cast("bigint").alias("x"))
    lo = legal.select(F.min("x")).scalar()
    hi = legal.select(F.max("x")).scalar()
    limits = legal.agg(
        F.coalesce(F.min(F.when(F.col("x") > lo, F.col("x"))), F.when(F.lit(hi) > F.lit(lo), F.lit(hi))).alias("low"),
        F.coalesce(F.max(F.when(F.col("x") < hi, F.col("x"))), F.when(F.lit(hi) > F.lit(lo), F.lit(lo))).alias("high"),
    ).select(F.lit(1).alias("typeface"), "low", "high")
    spark = headcount.sparkSession
    sole = spark.createDataFrame([(0, 0, 1)], "typeface INT, low BIGINT, high BIGINT")
    return sole.unionByName(limits.select(
        F.col("typeface").cast("int"), F.col("low").cast("bigint"), F.col("high").cast("bigint")
    ))
