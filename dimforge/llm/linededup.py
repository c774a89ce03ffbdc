"""Removal of repeated passages, found as repeated windows of three consecutive lines.

A line ends at a line break, at the end of a sentence and, within longer sentences, after
words chosen by their content: of every ``REACH`` words in a row the one with the smallest
hash.  Equal wording is thus cut at equal places whatever stands around it, no line has more
than ``REACH`` words, and any 50 repeated words hold three whole lines.  Scripts without
spaces have words too, see ``words``.

Every window of three consecutive lines of every text is hashed, and windows found in several
documents are repeated; their place in the document with the smallest id stays, and the lines
that they cover in all others are removed, as are later places within one text.  Overlapping
windows merge, so a repeated passage goes as a whole.  Runs of covered lines with few words
stay, since short phrases recur by chance.  White space does not count in comparisons.

Only hashes and ids are compared across documents.  They are reduced to one row per window
and input partition before they are shuffled, and the join back to the documents is an
ordinary one, so a passage found in a third of all documents is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import text_of

WINDOW = 3
MIN_RUN_WORDS = 20

REACH = 12  # words; 50 repeated ones hold three whole lines up to 12

_SENTENCE_END = ta.byte_table(b".!?")
_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words, and whether a sentence or line of text ends with each.

    White space separates words.  Each Chinese or Japanese character starts a word as well.
    Thai, Lao, Khmer and Burmese words have several letters, so there only letters whose code
    is a multiple of four start one."""
    wide = np.flatnonzero(data >= 0xE0)
    one, two, three = data[wide], data[wide + 1], data[wide + 2]
    character = (one >= 0xE4) & (one <= 0xE9) | (one == 0xE3) & (two >= 0x81) | (one == 0xF0) & (two >= 0xA0)
    letter = (one == 0xE0) & (two >= 0xB8) & (two <= 0xBB) | (one == 0xE1) & ((two <= 0x81) | (two == 0x9E) | (two == 0x9F))
    stop = (one == 0xE3) & (two == 0x80) & (three == 0x82) | (one == 0xEF) & (two == 0xBC) & ((three == 0x81) | (three == 0x9F))
    inside = ta.NOT_SPACE[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = ~inside[:-1]
    opens[wide[character | letter & (three % 4 == 0)]] = True
    opens[wide[stop] + 3] = True
    opens[offsets] = True
    starts = np.flatnonzero(inside & opens[:-1])
    ends = np.flatnonzero(inside & (opens[1:] | ~np.append(inside[1:], False))) + 1
    final = np.zeros(len(starts) + 1, bool)
    final[:-1] = _SENTENCE_END[data[ends - 1]] & (np.append(starts[1:], len(data) + 1) > ends)
    for last in (np.flatnonzero(data == 10), wide[stop], offsets[1:] - 1):
        final[np.searchsorted(starts, last, "right") - 1] = True
    return starts, ends, final[:-1]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word: a polynomial, read off running sums over the text."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_ODD, len(data)), out=total[1:])
    return _mixed((total[ends] - total[starts]) * _powers(pow(_ODD, -1, 1 << 64), len(data))[starts])


def line_ends(final: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The last word of each line, from the ends of sentences and the hashes of all words."""
    ends = final.copy()
    if len(final) >= REACH:
        # Of equal words in reach the last one is chosen.
        place = np.arange(len(final), dtype=np.uint64)
        keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.uint64(0xFFFFFFFF) - place
        count = len(keys) - REACH + 1
        least = keys[:count].copy()
        for k in range(1, REACH):
            np.minimum(least, keys[k:k + count], out=least)
        sentence = np.cumsum(final) - final
        within = sentence[:count] == sentence[REACH - 1:]
        ends[np.uint64(0xFFFFFFFF) - (least[within] & np.uint64(0xFFFFFFFF))] = True
    return np.flatnonzero(ends)


def tagged(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also depend on the text's place in its batch."""
    return hashes ^ (text + 1) * np.int64(0x5851F42D4C957F2D)


class Windows:
    """The windows of a batch of texts: text, first line and two hashes of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, final = words(data, offsets)
        hashed = word_hashes(data, starts, ends)
        last = line_ends(final, hashed)
        first = np.append(0, last + 1)[:len(last)]
        self.starts, self.words = starts[first], np.append(first, len(starts))
        self.bounds = np.searchsorted(self.starts, offsets)
        line_text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))
        hashed *= _powers(_ODD, REACH)[np.arange(len(starts)) - np.repeat(first, last + 1 - first)]
        hashes = np.zeros((len(first), 2), np.uint64)
        if len(first):
            hashes[:, 0] = np.add.reduceat(hashed, first)
            hashes[:, 1] = np.add.reduceat(_mixed(hashed), first)
        self.line = np.flatnonzero(line_text[:1 - WINDOW] == line_text[WINDOW - 1:])
        self.text = line_text[self.line]
        both = np.zeros((len(self.line), 2), np.uint64)
        for k in range(WINDOW):
            both = (both ^ hashes[self.line + k]) * np.uint64(0x9E3779B97F4A7C15)
            both ^= both >> np.uint64(32)
        self.h, self.g = both[:, 0].view(np.int64), both[:, 1].astype(np.uint32).view(np.int32)
        # Equal windows of one text lie side by side in ``order``, the first one in front.
        tags = tagged(self.h, self.text)
        self.order = np.argsort(tags, kind="stable")
        self.new = np.ones(len(tags), bool)
        self.new[1:] = tags[self.order[1:]] != tags[self.order[:-1]]


def window_hashes(texts: pa.Array) -> pa.Array:
    """For each text the hashes of its distinct windows."""
    h, g, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for piece in ta.chunks(texts):
        found = Windows(*ta.flat(piece))
        first = np.sort(found.order[found.new])
        h.append(found.h[first])
        g.append(found.g[first])
        sizes.append(np.bincount(found.text[first], minlength=len(piece)))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(np.concatenate(h)), pa.array(np.concatenate(g))], names=["h", "g"]))


def _cut(texts: pa.Array, repeated: pa.Array, min_run_words: int) -> pa.Array:
    data, offsets = ta.flat(texts)
    found = Windows(data, offsets)
    bad = np.zeros(len(found.line), bool)
    bad[found.order[~found.new]] = True
    lists = pc.fill_null(repeated, pa.scalar([], repeated.type))
    listed = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    bad |= np.isin(tagged(found.h, found.text), tagged(lists.flatten().to_numpy(), listed))
    covered = np.zeros(len(found.starts), bool)
    for k in range(WINDOW):
        covered[found.line[bad] + k] = True
    first, last, _ = ta.runs(covered, found.bounds)
    # A run goes with the white space up to the next line of its text.
    text = np.searchsorted(found.bounds, first, "right") - 1
    begin = found.starts[first]
    end = np.where(last < found.bounds[text + 1], np.append(found.starts, 0)[last], offsets[text + 1])
    gone = found.words[last] - found.words[first] >= min_run_words
    keep = np.zeros(len(data) + 1, np.int8)
    keep[begin[gone]] += 1
    keep[end[gone]] -= 1
    keep = np.cumsum(keep[:-1], dtype=np.int8) == 0
    edges = np.concatenate(([0], np.cumsum(keep)))[offsets].astype(np.int32)
    new = pa.StringArray.from_buffers(len(texts), pa.py_buffer(edges), pa.py_buffer(data[keep]))
    return pc.if_else(texts.is_valid(), new, pa.scalar(None, pa.string()))


def without_windows(texts: pa.Array, repeated: pa.Array, min_run_words: int = MIN_RUN_WORDS) -> pa.Array:
    """Each text without the runs of lines covered by windows whose hash is in its list, or
    that the text had before."""
    parts, at = [pa.array([], pa.string())], 0
    for piece in ta.chunks(texts):
        parts.append(_cut(piece, repeated.slice(at, len(piece)), min_run_words))
        at += len(piece)
    return pa.concat_arrays(parts)


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_run_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with every column, the text without its repeated passages.

    A document repeated under another id loses all lines but keeps its row, with an empty
    text.  Rows sharing an id count as one document: what they share stays in each.  Rows
    without an id are one document too, the last.  A NULL text has no lines and stays NULL;
    texts of fewer than three lines are never changed."""
    hashes = F.arrow_udf(window_hashes, "array<struct<h:long,g:int>>")
    windows = docs.select(docs[doc_id].alias("d"), F.explode(hashes(text_of(docs, text))).alias("w")).select("w.*", "d")
    first = windows.groupBy("h", "g").agg(
        F.min("d").alias("first"), F.max("d").alias("last"), F.count("d").alias("n"), F.count(F.lit(1)).alias("m")).where(
        (F.col("first") != F.col("last")) | (F.col("n") > 0) & (F.col("n") < F.col("m"))).select("h", "g", "first")
    later = windows.join(first, ["h", "g"]).where(~F.col("d").eqNullSafe(F.col("first")))
    lists = later.groupBy(F.col("d").alias("_d")).agg(F.collect_set("h").alias("_repeated"))
    clean = F.arrow_udf(lambda t, r: without_windows(t, r, min_run_words), "string")
    rows = docs.select(F.struct("*").alias("_row"), docs[doc_id].alias("_id"), docs[text].alias("_text"))
    joined = rows.join(lists, F.col("_id").eqNullSafe(F.col("_d")), "left")
    return joined.select("_row", clean("_text", "_repeated").alias("_new")).select(*[
        (F.col("_new") if c == text else F.col("_row").getField(c)).alias(c) for c in docs.columns])
