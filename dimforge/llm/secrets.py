"""Secrets in texts: fixed patterns, and credentials linked from parts.

Three patterns report on their own: assignments to names such as ``password``, access key
identifiers and long hexadecimal strings.  Beyond them there are parts that mean little
alone: user or client names, random-looking strings and service addresses.  Such a weak part
is reported only if a complementary part lies in the same scope: a secret needs an identifier
or an address, and either of these needs a secret.  Spans of the fixed patterns count as parts
too.  Parts must be separate: a random-looking piece of an address is a piece of that address.
An address with a name and a password before its host holds all parts by itself.

A scope is a paragraph, which ends at a blank line, so parts never have to be joined across
texts: the spans of a text are joined by the number of their paragraph where the text is.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.frames import text_of

KINDS = ("assign", "access", "hex", "identifier", "secret", "address")
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "identifier": "identifier", "secret": "secret", "address": "address"}
SPANS = "array<struct<kind:string,start:int,end:int>>"
RESULT = f"struct<base:{SPANS},linked:{SPANS}>"

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

_PARTS = {
    "identifier": re.compile(
        r"""\b(?i:user(?:name)?|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.ASCII),
    "address": re.compile(r"""\b[a-z][a-z0-9+:]{1,30}://[^\s"'<>]+"""),
}

# Keys in base64, also in its form for addresses; forty characters of mixed kind always count.
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_FORTY = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
_LOGIN = re.compile(r"[^:]+://[^/:@]+:[^/@]+@")
_BLANK_LINE = re.compile(r"(?:\r\n?+|\n)[^\S\r\n]*(?=[\r\n])")
_CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed patterns, by start, then kind."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def random_spans(text: str) -> list[tuple[int, int]]:
    """Strings that look random: capitals, small letters and digits take turns at a quarter of
    all places or more, which names and words joined together do not reach."""
    found = []
    for match in _KEY.finditer(text):
        if 4 * len(_CHANGE.findall(match[0])) >= len(match[0].rstrip("=")):
            found.append(match.span())
        else:
            found += [m.span() for m in _FORTY.finditer(text, *match.span())]
    return found


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts with a complementary part in their paragraph, none overlapping a span of ``base``."""
    taken = _merged(base)
    named = [(*m.span(), kind) for kind, pattern in _PARTS.items() for m in pattern.finditer(text)]
    named = [w for w in sorted(named) if not _overlaps(taken, w)]
    taken = _merged(sorted(base + named))
    weak = named + [(*s, "secret") for s in random_spans(text) if not _overlaps(taken, (*s, "secret"))]
    if not weak:
        return []
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]
    present = {(ROLES[kind], bisect_left(breaks, start)) for start, _, kind in base + weak}
    out = []
    for part in weak:
        role = ROLES[part[2]]
        partners = ("identifier", "address") if role == "secret" else ("secret",)
        if any((p, bisect_left(breaks, part[0])) in present for p in partners) or _LOGIN.match(text, *part[:2]):
            out.append(part)
    return sorted(out, key=_order)


def _merged(spans: list[Span]) -> list[list[int]]:
    """Disjoint intervals covering what ``spans``, sorted by start, cover."""
    out: list[list[int]] = []
    for start, end, _ in spans:
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _overlaps(taken: list[list[int]], part: Span) -> bool:
    before = bisect_left(taken, part[1], key=lambda t: t[0])
    return before > 0 and taken[before - 1][1] > part[0]


def scan_texts(texts: pa.Array) -> pa.Array:
    base, linked = [], []
    for text in texts.to_pylist():
        found = base_spans(text)
        base.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
        linked.append([{"kind": k, "start": a, "end": b} for a, b, k in linked_spans(text, found)])
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(base, span), pa.array(linked, span)], names=["base", "linked"])


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``secrets``: ``base``, the spans of the fixed patterns, and
    ``linked``, the weak parts reported because of complementary ones in their paragraph.  Positions count
    characters, ends are exclusive.  A column of that name is replaced; NULL and empty texts
    hold no secrets."""
    return docs.withColumn("secrets", F.arrow_udf(scan_texts, RESULT)(text_of(docs, text)))


def joined(spans) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(order), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
