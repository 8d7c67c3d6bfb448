"""Plain-Python versions of the ingestion and panel rules, for tests.

They read whole tables with pandas and loop in Python, which is only
workable on small inputs; their value is that they share no code with the
Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import xml.etree.ElementTree as ET

import pandas as pd


def _int_text(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _dmy(s):
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def release(name):
    parts = name.split("-")
    if len(parts) < 3 or not re.fullmatch(r"[0-9]{8}", parts[2]):
        return None
    p = parts[2]
    try:
        return dt.date(int(p[4:]), int(p[2:4]), int(p[:2]))
    except ValueError:
        return None


def parse_register(docs: pd.DataFrame):
    """Return (accepted rows, rejected rows) of the newest release."""
    docs = docs.copy()
    docs["rel"] = docs["archive_name"].map(release)
    newest = docs["rel"].dropna().max()
    docs = docs[docs["rel"] == newest].drop_duplicates("doc_id")
    ok, bad = [], []
    for r in docs.itertuples():
        reason = None
        try:
            root = ET.fromstring(r.xml)
        except ET.ParseError:
            reason = "malformed"
        if reason is None:
            kids = list(root)
            date = _dmy(root.get("ДатаВклМСП"))
            hc = root.get("ССЧР")
            workers = 1 if hc is None else _int_text(hc.strip())
            region = _int_text(kids[1].get("КодРегион")) if len(kids) > 1 else None
            if date is None:
                reason = "bad_date"
            elif workers is None:
                reason = "bad_headcount"
            elif region is None:
                reason = "bad_region"
        if reason:
            bad.append((r.doc_id, r.member_name, r.rec_no, reason))
        else:
            tf = 1 if kids and kids[0].get("ИННЮЛ") is not None else 0
            codes = [c.get("КодОКВЭД") for c in kids[2]] if len(kids) > 2 else []
            ok.append((r.doc_id, date.replace(day=1), workers, region, tf, 0.0,
                       sorted({c.split(".")[0] for c in codes if c is not None})))
    acc = pd.DataFrame(ok, columns=["doc_id", "date_reg", "workers", "region", "typeface", "credits_mass", "okved"])
    rej = pd.DataFrame(bad, columns=["doc_id", "member_name", "rec_no", "reason"])
    return acc, rej


def _split_csv(line: str):
    out, cur, i, quoted = [], [], 0, False
    field_started_quoted = False
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            quoted = True
            field_started_quoted = True
        elif ch == ";":
            out.append("".join(cur))
            cur, field_started_quoted = [], False
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def classifier(lines: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in lines.itertuples():
        if r.line_no == 1:
            continue
        text = bytes(r.line).decode("cp1251", errors="replace")
        if not text:
            continue
        f = _split_csv(text)
        if len(f) != 12:
            continue
        if _int_text(f[1]) == 0 and _int_text(f[4]) == 1 and _int_text(f[0]) is not None:
            rows.append((r.line_no, _int_text(f[0]), f[5]))
    return pd.DataFrame(rows, columns=["line_no", "okato_code", "regname"])


def _num(s):
    if s is None or not re.fullmatch(r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*", s):
        return None
    return float(s)


def token(name):
    toks = [t.strip() for t in name.split(" ")]
    toks = [t for t in toks if len(t) > 2]
    if not toks:
        return None
    return toks[-1] if len(toks) > 3 else toks[0]


def lending(cells: pd.DataFrame, regions: pd.DataFrame, resolve=True) -> pd.DataFrame:
    exact = {}
    for r in regions.sort_values("line_no").itertuples():
        exact[r.regname] = r.okato_code
    rows = []
    for r in cells.drop_duplicates(["file_name", "sheet_no", "row_no"]).itertuples():
        fn = r.file_name
        if fn in ("sors_arc.xlsx", "debt_arc.xlsx"):
            topic = "sors" if fn.startswith("sors") else "debt"
            arch = True
            if r.row_no < 9:
                continue
            date = _dmy(r.sheet_name.split()[-1]) if r.sheet_name.split() else None
        elif fn.startswith("loans_sme_branches_") or fn.startswith("Debt_sme_divisions_"):
            topic = "sors" if fn.startswith("loans") else "debt"
            arch = False
            if r.sheet_no != 1 or r.row_no < 7:
                continue
            stem = fn.rsplit("_", 1)[-1].split(".")[0]
            try:
                date = dt.datetime.strptime(stem, "%Y%m%d").date() if re.fullmatch(r"[0-9]{8}", stem) else None
            except ValueError:
                date = None
        else:
            continue
        cells_ = list(r.cells) + [None] * 4
        name = cells_[0]
        if name is None or name.startswith(" ") or "ОКРУГ" in name:
            continue
        if (not arch and "ФЕДЕРАЦИЯ" in name) or (arch and "округ" in name):
            continue
        total, msp, il = _num(cells_[1]), _num(cells_[2]), _num(cells_[3])
        msp = None if msp is None or il is None else msp - il
        okato, kind = None, None
        if name in exact:
            okato, kind = exact[name], "exact"
        else:
            t = token(name)
            if t is not None:
                cands = [c for c, n in zip(regions.okato_code, regions.regname) if t in n]
                if cands:
                    okato, kind = min(cands), "token"
        if resolve and okato is None:
            continue
        rows.append((topic, fn, r.sheet_no, r.row_no, name, total, msp, il, date, okato, kind, arch))
    return pd.DataFrame(rows, columns=["topic", "file_name", "sheet_no", "row_no", "region", "total",
                                       "msp_total", "il_total", "date_rep", "okato", "match_kind", "is_archive"])


def panel(acc: pd.DataFrame, lend: pd.DataFrame) -> pd.DataFrame:
    hc = acc[acc.typeface.isin([0, 1])].groupby(["date_reg", "region", "typeface"], as_index=False)["workers"].sum()
    hc = hc.rename(columns={"workers": "sworkers"})
    lo, hi = hc.date_reg.min(), hc.date_reg.max()
    sors_codes = set(lend[lend.topic == "sors"].okato)
    hc = hc[hc.region.isin(sors_codes)].copy()
    hc["sworkers"] = hc["sworkers"].astype(float)
    out = []
    for _, g in hc.groupby(["region", "typeface"]):
        g = g.copy()
        if len(g) > 1:
            m, s = g.sworkers.mean(), g.sworkers.std(ddof=1)
            g.loc[(g.sworkers > m + 3 * s) | (g.sworkers < m - 3 * s), "sworkers"] = m
        out.append(g)
    hc = pd.concat(out)
    meas = []
    for t, col in ((1, "msp_total"), (0, "il_total")):
        p = lend[["topic", "date_rep", "okato", "is_archive", col]].rename(columns={col: "value"}).copy()
        p["typeface"] = t
        meas.append(p)
    meas = pd.concat(meas)
    meas = meas[meas.value.notna() & (meas.value > 0) & (meas.date_rep >= lo) & (meas.date_rep <= hi)]
    meas = meas.sort_values(["is_archive", "value"]).groupby(["topic", "date_rep", "okato", "typeface"], as_index=False).last()
    def side(topic, name):
        s = meas[meas.topic == topic][["date_rep", "okato", "typeface", "value"]]
        return s.rename(columns={"date_rep": "date_reg", "okato": "region", "value": name})
    res = hc.merge(side("sors", "credits_mass"), on=["date_reg", "region", "typeface"])
    res = res.merge(side("debt", "debt_mass"), on=["date_reg", "region", "typeface"])
    return res[["date_reg", "region", "typeface", "sworkers", "credits_mass", "debt_mass"]]


def direction(panel_df: pd.DataFrame) -> pd.DataFrame:
    p = panel_df.sort_values(["region", "typeface", "date_reg"]).copy()
    prev = p.groupby(["region", "typeface"]).sworkers.shift(1)
    p["estimated"] = ((prev.notna()) & (p.sworkers <= prev)).astype(int)
    return p


def quantile_edges(values, k):
    v = sorted(values)
    n = len(v)
    edges = []
    for j in range(k + 1):
        pos = j * (n - 1) / k
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        edges.append(v[lo] + (v[hi] - v[lo]) * (pos - lo))
    return edges
