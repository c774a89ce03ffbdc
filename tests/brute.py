"""Plain-Python versions of some jobs, used as independent references in tests."""

from __future__ import annotations

from collections import defaultdict


def parse_record(text: str):
    """Split a CSV record: (fields, well_formed).  Unquoted empty is None, quoted empty is
    ''; quotes may open and close anywhere in a field, a doubled one inside stands for one."""
    fields, value, quoted, inside, i = [], "", False, False, 0
    while i < len(text):
        if text[i] == '"':
            if inside and text[i:i + 2] == '""':
                value += '"'
                i += 1
            else:
                inside, quoted = not inside, True
        elif text[i] == "," and not inside:
            fields.append(value if value or quoted else None)
            value, quoted = "", False
        else:
            value += text[i]
        i += 1
    fields.append(value if value or quoted else None)
    return fields, not inside


def delivery_status(files, records):
    """files: list of dicts; records: list of (delivery_id, record_no, record)."""
    data = defaultdict(dict)
    for d, no, rec in records:
        if no > 0 and rec != "":
            data[d][no] = rec
    latest = {}
    for f in files:
        key = (f["arrived_at"], f["delivery_id"])
        if f["file_name"] not in latest or latest[f["file_name"]] < key:
            latest[f["file_name"]] = key
    out = {}
    for f in files:
        d = f["delivery_id"]
        recs = data.get(d, {})
        n = len(recs)
        bad = any((not ok) or len(fl) != 50 for fl, ok in (parse_record(r) for r in recs.values()))
        if latest[f["file_name"]][1] != d:
            status = "superseded"
        elif f["declared_records"] is not None and n < f["declared_records"]:
            status = "truncated"
        elif bad:
            status = "malformed"
        else:
            status = "accepted"
        out[d] = (n, status)
    return out, data


def components(edges, nodes):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}
