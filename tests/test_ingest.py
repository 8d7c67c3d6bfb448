"""Ingestion and panel jobs against plain-Python versions of the same rules.

Each case runs on the small scale and on the odd copy of the tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import math

import pandas as pd
import pytest

import brute
from regiolab.operators.labels import Binning, DuplicateEdgeError, quantile_label
from regiolab.plans import inputs, loads, panels


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _pd_rows(pdf, cols):
    return sorted(tuple(getattr(r, c) for c in cols) for r in pdf[cols].itertuples(index=False))


def _close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or a != a) and (b is None or b != b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _docs(folder):
    return pd.read_parquet(f"{folder}/register_docs.parquet")


def test_register_rows_match_plain_parser(spark, folder):
    acc, rej = brute.parse_register(_docs(folder))
    cols = ["doc_id", "date_reg", "workers", "region", "typeface", "credits_mass"]
    _same(_rows(inputs.register_rows(spark, folder), cols), _pd_rows(acc, cols))
    rcols = ["doc_id", "member_name", "rec_no", "reason"]
    assert _rows(loads.register_rejects(spark, folder), rcols) == _pd_rows(rej, rcols)


def test_activity_codes_are_distinct_top_level_sections(spark, folder):
    acc, _ = brute.parse_register(_docs(folder))
    want = sorted((r.doc_id, c) for r in acc.itertuples() for c in r.okved)
    got = _rows(loads.activity_explode(spark, folder), ["doc_id", "okved"])
    assert got == want


def test_monthly_headcount_sums_accepted_rows(spark, folder):
    acc, _ = brute.parse_register(_docs(folder))
    want = acc.groupby(["date_reg", "region", "typeface"], as_index=False)["workers"].sum()
    got = loads.monthly_headcount(spark, folder)
    value = [c for c in got.columns if c not in ("date_reg", "region", "typeface")][0]
    _same(_rows(got, ["date_reg", "region", "typeface", value]),
          _pd_rows(want, ["date_reg", "region", "typeface", "workers"]))


def test_classifier_keeps_top_level_regions(spark, folder):
    want = brute.classifier(pd.read_parquet(f"{folder}/okato_lines.parquet"))
    cols = ["line_no", "okato_code", "regname"]
    assert _rows(inputs.classifier(spark, folder), cols) == _pd_rows(want, cols)


def test_lending_rows_resolve_like_plain_rules(spark, folder):
    regions = brute.classifier(pd.read_parquet(f"{folder}/okato_lines.parquet"))
    want = brute.lending(pd.read_parquet(f"{folder}/lending_cells.parquet"), regions)
    cols = ["topic", "file_name", "sheet_no", "row_no", "region", "total", "msp_total", "il_total",
            "date_rep", "okato", "match_kind"]
    _same(_rows(inputs.lending_rows(spark, folder), cols), _pd_rows(want, cols))


def _plain_panel(folder):
    acc, _ = brute.parse_register(_docs(folder))
    regions = brute.classifier(pd.read_parquet(f"{folder}/okato_lines.parquet"))
    lend = brute.lending(pd.read_parquet(f"{folder}/lending_cells.parquet"), regions)
    return brute.panel(acc, lend)


PANEL = ["date_reg", "region", "typeface", "sworkers", "credits_mass", "debt_mass"]


def test_panel_matches_plain_build(spark, folder):
    _same(_rows(panels.region_panel_build(spark, folder), PANEL), _pd_rows(_plain_panel(folder), PANEL))


def test_headcount_fall_label(spark, folder):
    want = brute.direction(_plain_panel(folder))
    cols = ["date_reg", "region", "typeface", "estimated"]
    assert _rows(panels.headcount_fall_panel(spark, folder), cols) == _pd_rows(want, cols)


def test_multiclass_edges_are_linear_quantiles(spark, small):
    ds, binning = panels.multiclass_with_binning(spark, small, merge_duplicates=True)
    values = [r.sworkers for r in inputs.panel(spark, small).select("sworkers").collect()]
    want = brute.quantile_edges(values, 8)
    merged = [want[0]] + [e for i, e in enumerate(want[1:], 1) if e != want[i - 1]]
    assert [round(e, 9) for e in binning.edges] == [round(e, 9) for e in merged]
    labels = {r.estimated for r in ds.select("estimated").distinct().collect()}
    assert labels <= set(range(8))


def test_distinct_lending_regions_are_resolved_sors_codes(spark, folder):
    regions = brute.classifier(pd.read_parquet(f"{folder}/okato_lines.parquet"))
    lend = brute.lending(pd.read_parquet(f"{folder}/lending_cells.parquet"), regions)
    want = sorted(set(lend[lend.topic == "sors"].okato))
    got = sorted(r.okato for r in loads.distinct_lending_regions(spark, folder).collect())
    assert got == want


def test_repeated_quantile_edges_are_merged(spark):
    def classes(*values, **options):
        df = spark.createDataFrame([(float(v),) for v in values], "sworkers DOUBLE")
        labelled, binning = quantile_label(df, classes=4, **options)
        return [r.estimated for r in labelled.orderBy("sworkers").collect()], binning

    assert classes(*range(1, 10)) == ([0, 0, 0, 1, 1, 2, 2, 3, 3], Binning([1, 3, 5, 7, 9], [0, 1, 2, 3]))
    assert classes(1, 1, 1, 2, 5) == ([0, 0, 0, 0, 1], Binning([1, 2, 5], [0, 1], merged=2))
    assert classes(7, 7) == ([0, 0], Binning([7], [0], merged=4))
    with pytest.raises(DuplicateEdgeError, match="1.0"):
        classes(1, 1, 1, 2, 5, merge_duplicates=False)


def test_multiclass_dataset_merges_repeated_edges(spark, small):
    ds, binning = panels.multiclass_with_binning(spark, small)
    assert binning.merged == 8 - len(binning.labels) > 0
    assert panels.multiclass_dataset(spark, small).exceptAll(ds).isEmpty()
    with pytest.raises(DuplicateEdgeError):
        panels.multiclass_dataset(spark, small, strict=True)
