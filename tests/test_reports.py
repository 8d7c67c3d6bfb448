"""Headcount reports against the jobs they must agree with and plain-Python sums."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiolab.models.data import in_fixed_order
from regiolab.plans import loads, panels, reports
from regiolab.sources.store import TableStore

KEYS = ("date_reg", "region", "typeface")


def keyed(rows):
    return {tuple(r[k] for k in KEYS): r for r in rows}


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_activity_headcount(spark, folder):
    workers, records = defaultdict(int), defaultdict(int)
    for r in loads.activity_explode(spark, folder).collect():
        workers[r.date_reg, r.region, r.typeface, r.okved] += r.workers
        records[r.date_reg, r.region, r.typeface, r.okved] += 1
    totals = {k: r.sworkers for k, r in keyed(loads.monthly_headcount(spark, folder).collect()).items()}
    found = reports.activity_headcount(spark, folder).collect()
    assert len(found) == len(workers) > 0
    for r in found:
        key = (r.date_reg, r.region, r.typeface, r.okved)
        total = totals[key[:3]]
        assert (r.sworkers, r.n_records) == (workers[key], records[key])
        assert r.share == (pytest.approx(workers[key] / total) if total else None)


def test_panel_loss_report(spark, folder):
    found = reports.panel_loss_report(spark, folder).collect()
    kept = {k for k, r in keyed(found).items() if r.status == "kept"}
    assert kept == set(keyed(panels.region_panel_build(spark, folder).collect()))
    register = [r for r in loads.monthly_headcount(spark, folder).collect() if r.typeface in (0, 1)]
    assert sorted((*(r[k] for k in KEYS), r.sworkers) for r in found) == sorted((*(r[k] for k in KEYS), r.sworkers) for r in register)


def test_release_history_grows_once(spark, folder):
    first = sorted(reports.release_headcount_history(spark, folder).collect())
    assert sorted(reports.release_headcount_history(spark, folder).collect()) == first
    newest = max(r.release_date for r in first)
    register = loads.monthly_headcount(spark, folder).agg(F.sum("sworkers")).first()[0]
    assert sum(r.sworkers for r in first if r.release_date == newest) == register


def test_append_refuses_other_columns(spark):
    store = TableStore(spark)
    store.append(spark.range(2), "append_test")
    assert sorted(r.id for r in store.append(spark.range(2, 4), "append_test").collect()) == [0, 1, 2, 3]
    with pytest.raises(ValueError, match="cannot append"):
        store.append(spark.range(2).select(F.col("id").cast("int")), "append_test")


def test_month_rates(spark):
    rates = spark.sql("""select cast(d as date) date_, cast(r as double) keyrate from values
        ('2020-01-01', 1), ('2020-01-15', 2), ('2020-01-31', 3), ('2020-04-20', 4), ('2020-05-01', 5) as t(d, r)""")
    found = {str(r.month)[:7]: r.rate for r in reports.month_rates(rates).collect()}
    assert [found[f"2020-0{m}"] for m in range(1, 7)] == [1, 3, 3, 3, 5, 5]


def test_key_rate_effect(spark, small):
    found = {(r.measure, r.lag): r for r in reports.key_rate_effect(spark, small).collect()}
    assert len(found) == 39
    rates = {r.month: r.rate for r in reports.month_rates(loads.key_rate_load(spark, small)).collect()}
    totals = defaultdict(int)
    for r in loads.monthly_headcount(spark, small).collect():
        totals[r.date_reg] += r.sworkers
    for lag in (0, 5):
        pairs = []
        for month, value in totals.items():
            at = month.year * 12 + month.month - 1 - lag
            rate = rates.get(month.replace(year=at // 12, month=at % 12 + 1))
            if rate is not None:
                pairs.append((rate, value))
        assert found["headcount", lag].n_months == len(pairs)
        assert found["headcount", lag].pearson_r == pytest.approx(np.corrcoef(np.array(pairs, float).T)[0, 1])


def test_training_rows_keep_their_order(spark):
    rows = spark.range(600).selectExpr("date'2020-01-01' date_reg", "cast(id as int) region", "0 typeface")
    two, five = (in_fixed_order(rows.repartition(n)).withColumn("at", F.monotonically_increasing_id()) for n in (2, 5))
    assert sorted(two.collect()) == sorted(five.collect())
