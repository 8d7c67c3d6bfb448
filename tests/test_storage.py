"""Declared tables, views and ordered reads."""

from __future__ import annotations

import datetime

import pytest

from regiolab.plans import inputs, storage
from regiolab.sources.catalog import TABLES, VIEWS, Catalog, UndeclaredDataError
from regiolab.sources.ordered import read_span, write_ordered


def test_refresh_reports_every_table_and_view_twice_alike(spark, small):
    first = {r.name: r for r in storage.store_refresh(spark, small).collect()}
    register = inputs.register_rows(spark, small)
    assert set(first) == set(TABLES) | set(VIEWS) and len(first) == 10
    assert first["app_row"].n_rows == register.count() and first["regions"].n_rows == register.select("region").distinct().count()
    assert first["regions"].first_date is None and first["app_row"].first_date == register.agg({"date_reg": "min"}).first()[0]
    # The views are readable by name.
    months = spark.sql("SELECT sum(workers) FROM serv_app_rows_reduced").first()[0]
    assert months == register.agg({"workers": "sum"}).first()[0]
    assert {r.name: r for r in storage.store_refresh(spark, small).collect()} == first


def test_data_that_does_not_fit_is_refused(spark):
    catalog = Catalog(spark, {"declared": "a INT NOT NULL, b STRING"}, {"letters": "SELECT DISTINCT b FROM declared"})
    catalog.attach()
    assert {(r.name, r.n_rows) for r in catalog.report().collect()} == {("declared", 0), ("letters", 0)}
    catalog.load(spark.createDataFrame([("x", 1), ("x", 2)], "b string, a int"), "declared")
    for schema in ("a int", "a long, b string", "a int, b string, c int"):
        with pytest.raises(UndeclaredDataError):
            catalog.load(spark.createDataFrame([], schema), "declared")
    with pytest.raises(Exception, match="must not be NULL"):
        catalog.load(spark.createDataFrame([(None, "y")], "a int, b string"), "declared")
    catalog.attach()
    assert [tuple(r) for r in spark.table("declared").orderBy("a").collect()] == [(1, "x"), (2, "x")]


def test_spans_are_read_in_order_from_their_own_files(spark):
    months = [datetime.date(2020, m, 1) for m in (1, 2, 3, 5)]
    rows = [(months[(i * 7) % 10 % 4], i % 3, i) for i in range(500)]
    write_ordered(spark.createDataFrame(rows, "month date, region int, doc_id long").repartition(6), "ordered_rows", "month", ["region", "doc_id"])
    for first, last in ((None, None), (months[1], months[2]), (months[3], None), (datetime.date(2020, 4, 1), datetime.date(2020, 4, 9))):
        span = read_span(spark, "ordered_rows", "month", first, last)
        expected = sorted(r for r in rows if (first or r[0]) <= r[0] <= (last or r[0]))
        assert [(r.pos, r.month, r.region, r.doc_id) for r in span.orderBy("pos").collect()] == [(k, *r) for k, r in enumerate(expected, 1)]
    files = set(read_span(spark, "ordered_rows", "month", months[1], months[1]).inputFiles())
    plan = read_span(spark, "ordered_rows", "month", months[1], months[1])._jdf.queryExecution().executedPlan().toString()
    assert files and "PartitionFilters: [isnotnull(month" in plan


def test_register_span(spark, small):
    rows = storage.ordered_scan(spark, small).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.date_reg, r.region, r.doc_id) for r in rows] == sorted((r.date_reg, r.region, r.doc_id) for r in rows)
    month = rows[len(rows) // 2].date_reg
    alone = storage.register_span(spark, month, month).collect()
    assert [r[1:] for r in alone] == [r[1:] for r in rows if r.date_reg == month]
