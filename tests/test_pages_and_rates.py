"""Link, key-rate and limit jobs against plain-Python parsers of the same pages."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

import pandas as pd
import pytest

import brute
from regiolab.plans import loads


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


class _Anchors(HTMLParser):
    """Anchors in document order with class, href, text and first-table membership."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors, self._open, self._tables, self._first_done, self._in_first = [], None, 0, False, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self._tables += 1
            if not self._first_done and self._tables == 1:
                self._in_first = True
        elif tag == "a":
            self._open = {"class": a.get("class") or "", "href": a.get("href") or "", "text": "",
                          "first_table": self._in_first}

    def handle_endtag(self, tag):
        if tag == "table":
            self._tables -= 1
            if self._in_first and self._tables == 0:
                self._in_first, self._first_done = False, True
        elif tag == "a" and self._open is not None:
            self.anchors.append(self._open)
            self._open = None

    def handle_data(self, data):
        if self._open is not None:
            self._open["text"] += data


def _anchors(html):
    p = _Anchors()
    p.feed(html)
    return p.anchors


def _ddmmyyyy(s):
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.date(int(s[4:]), int(s[2:4]), int(s[:2]))
    except ValueError:
        return None


def test_release_link_pick(spark, folder):
    pages = pd.read_parquet(f"{folder}/site_pages.parquet")
    want = []
    for r in pages.itertuples():
        best = None
        for a in _anchors(r.html):
            if not a["first_table"] or "zip" not in a["text"]:
                continue
            text = a["text"].strip()
            parts = text.split("-")
            d = _ddmmyyyy(parts[2]) if len(parts) == 5 else None
            if d is not None and (best is None or d > best[1]):
                best = (text, d)
        if best:
            want.append((r.page_id, best[0], best[1]))
    got = sorted((r.page_id, r.link_text, r.release_date) for r in loads.release_link_pick(spark, folder).collect())
    assert got == sorted(want)


def test_download_links(spark, folder):
    host = loads.LENDER_HOST
    pages = pd.read_parquet(f"{folder}/site_pages.parquet")
    want = []
    for r in pages.itertuples():
        for pos, a in enumerate(_anchors(r.html), start=1):
            classes, href = a["class"].split(), a["href"]
            if "btn-sm" in classes and "data-" in href:
                kind, url = "classifier", href
            elif "versions_item" in classes and "loans_sme_branches" in href:
                kind, url = "loans", host + href
            elif "versions_item" in classes and "Debt_sme_divisions" in href:
                kind, url = "debt", host + href
            else:
                continue
            want.append((r.page_id, pos, kind, url, url.rsplit("/", 1)[-1]))
    got = sorted(tuple(r) for r in loads.download_links(spark, folder).select(
        "page_id", "pos", "kind", "url", "file_name").collect())
    assert got == sorted(want)


def test_key_rates(spark, folder):
    replies = pd.read_parquet(f"{folder}/rate_replies.parquet").sort_values("received_at")
    rates = {}
    for r in replies.itertuples():
        body = re.sub(r"<(/?)[A-Za-z]+:", r"<\1", r.body)
        body = re.sub(r"\s[A-Za-z]+:[A-Za-z]+=", " a=", body)
        for kr in ET.fromstring(body).iter("KR"):
            d = dt.date.fromisoformat(kr.findtext("DT").split("T")[0])
            if d >= dt.date(2010, 1, 1):
                rates[d] = float(kr.findtext("Rate"))
    got = {r.date_: r.keyrate for r in loads.key_rate_load(spark, folder).collect()}
    assert got == rates


def test_inner_limits(spark, folder):
    acc, _ = brute.parse_register(pd.read_parquet(f"{folder}/register_docs.parquet"))
    hc = acc.groupby(["date_reg", "region", "typeface"])["workers"].sum().reset_index()
    values = sorted(set(hc[hc.typeface == 1].workers))
    want = {0: (0, 1), 1: (values[1], values[-2]) if len(values) >= 2 else (None, None)}
    got = {r.typeface: (r.low, r.high) for r in loads.inner_limits(spark, folder).collect()}
    assert got == want
