"""Benchmark passages in training texts.

Benchmark items are cut into windows of thirteen words (shorter items are one window).  The
hashes of the windows are broadcast; each text is scanned for windows whose words all occur
in the benchmark, hits are verified word by word, and the positions they cover are marked.

The benchmark is read in blocks of at most ``BLOCK_BYTES`` of text, normally one.  Each block
is broadcast and scanned against all texts, so a task never holds more than one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import stored, text_of

WINDOW = 13
BLOCK_BYTES = 32 << 20
MARKS = "struct<n_words:long,spans:array<struct<first:int,last:int>>,items:array<string>>"

_WORDS = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])


class BenchmarkIndex:
    """The distinct windows of benchmark items by hash, and the items that hold each."""

    def __init__(self, ids: Iterable[str | None], texts: pa.Array):
        self.ids = list(ids)
        bounds, self.words, distinct = ta.numbered_words(texts)
        self.vocabulary = {w: i for i, w in enumerate(distinct)}
        sizes = np.diff(bounds)
        self.windows = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
            items = np.flatnonzero(sizes >= WINDOW if length == WINDOW else sizes == length)
            count = sizes[items] - length + 1
            at = ta.gather(np.arange(len(self.words)), bounds[items], count)
            same = self.words[at]
            for k in range(1, length):
                same = ta.combined(same, self.words[at + k])
            _, first, window = np.unique(same, return_index=True, return_inverse=True)
            held, item = np.divmod(np.unique(window * len(self.ids) + np.repeat(items, count)), len(self.ids))
            hashes = ta.window_hashes(self.words, at[first], length)
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = (hashes[order], at[first][order], order,
                                    np.searchsorted(held, np.arange(len(first) + 1)), item)

    def hits(self, bounds: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence of a window of ``length`` in texts of known
        words; ``words`` holds vocabulary numbers, -1 for other words."""
        hashes, at, window, _, _ = self.windows[length]
        known = np.concatenate(([0], np.cumsum(words >= 0)))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        first = np.flatnonzero(known[length:] - known[:-length] == length)
        first = first[text[first] == text[first + length - 1]]
        wanted = ta.window_hashes(words, first, length)
        low, high = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
        entry = ta.gather(np.arange(len(hashes)), low, high - low)
        first = np.repeat(first, high - low)
        same = np.ones(len(first), bool)
        for k in range(length):
            same &= words[first + k] == self.words[at[entry] + k]
        return first[same], window[entry[same]]

    def items_with(self, length: int, windows: np.ndarray) -> set[str]:
        """Ids of the items that hold any of the given windows."""
        _, _, _, bounds, items = self.windows[length]
        own = np.unique(windows)
        found = np.unique(ta.gather(items, bounds[own], bounds[own + 1] - bounds[own]))
        return {self.ids[i] for i in found.tolist()} - {None}


def mark_texts(texts: pa.Array, before: pa.Array, index: BenchmarkIndex) -> pa.Array:
    """``before`` with the hits of one block added: spans of covered words and item ids."""
    out, earlier = [], before.to_pylist()
    for piece in ta.chunks(texts):
        bounds, number, distinct = ta.numbered_words(piece)
        known = np.array([index.vocabulary.get(w, -1) for w in distinct], np.int64)
        words = known[number] if len(number) else number
        found = []
        for length in index.windows:
            first, window = index.hits(bounds, words, length)
            found.append((length, first, window, np.searchsorted(first, bounds)))
        for t in range(len(piece)):
            marks = earlier[len(out)]
            spans, items = [(s["first"], s["last"]) for s in marks["spans"]], set(marks["items"])
            for length, first, window, edges in found:
                own = slice(edges[t], edges[t + 1])
                if edges[t] < edges[t + 1]:
                    start = np.unique(first[own] - bounds[t])
                    spans += zip(start.tolist(), (start + length - 1).tolist())
                    items |= index.items_with(length, window[own])
            merged: list[list[int]] = []
            for a, b in sorted(spans):
                if merged and a <= merged[-1][1] + 1:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            out.append({"n_words": int(bounds[t + 1] - bounds[t]), "items": sorted(items),
                        "spans": [{"first": a, "last": b} for a, b in merged]})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)),
                                    ("items", pa.list_(pa.string()))]))


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", marks: str = "benchmark") -> DataFrame:
    """``docs`` with a struct column ``marks``: ``n_words``, ``spans`` (first and last word of
    every covered stretch) and ``items``, the ids of the items found, as sorted strings.

    A column of that name is replaced.  NULL texts have no words and items without words match
    nothing; an item without an id marks words but is not listed."""
    spark = docs.sparkSession
    items = benchmark.select(benchmark[item_id].cast("string").alias("id"), text_of(benchmark, item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<first:int,last:int>>").alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    marked = docs.withColumn(marks, nothing)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(table["id"].to_pylist(), pa.array(table["text"].to_pylist(), pa.string())))
        scan = F.arrow_udf(lambda t, b, index=index: mark_texts(t, b, index.value), MARKS)
        marked = marked.withColumn(marks, scan(text_of(marked, text), marks))
        if block < blocks - 1:
            marked = stored(marked, "benchmark-marks")
    return marked


def hit_words(marks: str = "benchmark"):
    """How many words of a text are covered."""
    return F.aggregate(f"{marks}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(marks: str = "benchmark", one_in: int = 20):
    """Whether at least one word in ``one_in`` of a text is covered."""
    return (hit_words(marks) > 0) & (one_in * hit_words(marks) >= F.col(f"{marks}.n_words"))


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the marked stretches."""
    out = []
    for text, marked in zip(texts.to_pylist(), spans.to_pylist()):
        if marked:
            words = [m.span() for m in _WORDS.finditer(text.lower() if text.isascii() else text.translate(_FOLD))]
            kept, at = [], 0
            for s in marked:
                kept.append(text[at:words[s["first"]][0]])
                at = words[s["last"]][1]
            text = "".join(kept) + text[at:]
        out.append(text)
    return pa.array(out, pa.string())


_FOLD = {c: c + 32 for c in range(65, 91)}


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        spans_only: bool = False) -> DataFrame:
    """``docs`` without its contaminated documents or, with ``spans_only``, with all documents
    but without the benchmark passages in their texts."""
    marks = "_benchmark_marks"
    marked = mark_benchmark_passages(docs, benchmark, text, marks=marks)
    if not spans_only:
        return marked.where(~is_contaminated(marks)).drop(marks)
    cut = F.arrow_udf(cut_spans, "string")
    return marked.withColumn(text, cut(text, f"{marks}.spans")).drop(marks)
