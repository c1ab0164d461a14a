"""Plain-Python versions of the file parsers, used as brute-force checks on small inputs."""

from __future__ import annotations

import datetime
import json
import re
from decimal import Decimal, InvalidOperation

FIELDS = ["Id", "ActivityDate", "TotalSteps", "TotalDistance", "TrackerDistance", "LoggedActivitiesDistance",
          "VeryActiveMinutes", "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes", "Calories", "Note"]
WHOLE = {"Id", "TotalSteps", "VeryActiveMinutes", "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes",
         "Calories"}
REAL = {"TotalDistance", "TrackerDistance", "LoggedActivitiesDistance"}
MDY = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


def parse_mdy(text):
    if text is None or not MDY.fullmatch(text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def whole(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    try:
        d = Decimal(str(v).strip(" "))
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**63) <= i < 2**63 else None


def real(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(str(v).strip(" ")) if isinstance(v, str) else float(v)
    except ValueError:
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def load_doc(content: bytes, lossy: bool):
    """(elements or None, invalid_bytes)."""
    try:
        s = content.decode("utf-8")
        invalid = False
    except UnicodeDecodeError:
        invalid = True
        if not lossy:
            return None, True
        s = content.decode("utf-8", errors="ignore")
    try:
        doc = json.loads(s)
    except ValueError:
        return None, invalid
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return None, invalid
    return doc, invalid


def typed(path, e):
    out = [path]
    for f in FIELDS:
        v = e.get(f)
        out.append(whole(v) if f in WHOLE else real(v) if f in REAL else text(v))
    return tuple(out)


def has_bad_date(doc):
    return any(e.get("ActivityDate") is not None and parse_mdy(text(e.get("ActivityDate"))) is None for e in doc)


# --- changes within series ---------------------------------------------------------------------


def _nulls_first(v):
    return (0, 0) if v is None else (1, v)


def deltas(rows, key=lambda r: (r[0] if r[0] is not None else 0,)):
    """rows: (Id, dateFor, steps, distance, calories, *rest) -> Id0, date, filled metrics, changes, per series key."""
    series = {}
    for r in rows:
        series.setdefault(key(r), []).append(r)
    out = []
    for k, rs in series.items():
        rs.sort(key=lambda r: (r[1], _nulls_first(r[2]), _nulls_first(r[3]), _nulls_first(r[4])))
        prev = None
        for r in rs:
            ch = []
            for i in (2, 3, 4):
                if prev is None or r[i] is None or prev[i] is None:
                    ch.append(0 if i != 3 else 0.0)
                else:
                    ch.append(r[i] - prev[i])
            filled = [r[2] if r[2] is not None else 0, r[3] if r[3] is not None else 0.0, r[4] if r[4] is not None else 0]
            out.append((k, r[0] if r[0] is not None else 0, r[1], *filled, *ch, r))
            prev = r
    return out


def target_row(d):
    """A deltas() row as a warehouse target row."""
    _, i, day, s, dist, c, ds, dd, dc, _ = d
    return (str(i), day, s, float(dist), c, ds, float(dd), dc)


def export_records(files, prefix="exports/activity/"):
    """Records of accepted exports (lossy, readable, no bad date): (path, Id, date text, steps, distance, calories)."""
    out = []
    for path, content in files:
        if not (path.startswith(prefix) and path.endswith(".json")):
            continue
        doc, _ = load_doc(content, lossy=True)
        if doc is None or has_bad_date(doc):
            continue
        for e in doc:
            t = typed(path, e)
            out.append(t)
    return out


def dated(records):
    """(Id, date, steps, distance, calories, path) of records with a valid date."""
    out = []
    for t in records:
        day = parse_mdy(t[2])
        if day is not None:
            out.append((t[1], day, t[3], t[4], t[11], t[0]))
    return out


def incremental(rows, watermark):
    batch = [r for r in rows if r[1] >= watermark]
    return [target_row(d) for d in deltas(batch) if d[2] > watermark]


def catchup(rows, watermark):
    appended = []
    w = watermark
    while True:
        later = sorted({r[1] for r in rows if r[1] > w})
        if not later:
            return appended
        d = later[0]
        batch = [r for r in rows if r[1] in (w, d)]
        appended += [target_row(x) for x in deltas(batch) if x[2] == d]
        w = d


ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INT = re.compile(r"[+-]?[0-9]+")


def positional_archive(content: bytes):
    """Rows of an archived result file by position, or None when any field does not fit its type."""
    lines = [ln for ln in content.decode("utf-8").splitlines()[1:] if ln.strip() != ""]
    out = []
    for ln in lines:
        parts = [p.strip() for p in ln.split(",")]
        if len(parts) != 8:
            return None
        row = []
        for i, p in enumerate(parts):
            if p == "":
                row.append(None)
            elif i == 0:
                row.append(p)
            elif i == 1:
                if not ISO.fullmatch(p):
                    return None
                try:
                    row.append(datetime.date.fromisoformat(p))
                except ValueError:
                    return None
            elif i in (3, 6):
                try:
                    row.append(float(p))
                except ValueError:
                    return None
            else:
                if not INT.fullmatch(p) or not -(2**31) <= int(p) < 2**31:
                    return None
                row.append(int(p))
        out.append(tuple(row))
    return out


def staged_csv(content: bytes):
    """Rows of a staged CSV batch as dicts of trimmed text (empty -> None), matched by header name."""
    import csv
    import io

    reader = csv.reader(io.StringIO(content.decode("utf-8")))
    rows = [r for r in reader]
    header = [h.strip() for h in rows[0]]
    out = []
    for r in rows[1:]:
        if not r or all(f.strip() == "" for f in r) and len(r) <= 1:
            continue
        vals = [f.strip() or None for f in r]
        out.append({h: (vals[i] if i < len(vals) else None) for i, h in enumerate(header)})
    return out
