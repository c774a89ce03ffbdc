"""Licence notices in texts, retrieved by MinHash and verified exactly.

Texts are cut into shingles of five words.  At every word position a window of shingles is
summarised by MinHash values, grouped into bands; a window sharing a band with a window of a
notice makes that notice a candidate there.  There are as many bands as needed for two
windows that agree as required to meet in at least one band with a given probability.
Candidates are then verified: the share of the notice's own shingles found at the place must
reach ``CONTAINMENT``.

Notices of different length need windows of different length; each notice is indexed under
the longest of ``WINDOWS`` it fills; of a whole licence some ``INDEXED`` windows, evenly spread,
are enough to be met.  Licences share wording, so of overlapping matches the one with the most
shingles found, less those missing, wins.  The index holds a few hundred numbers per notice and
travels with the task; documents are scanned in place, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import text_of

SHINGLE = 5
CONTAINMENT = 0.8
WINDOWS = (1, 4, 16)  # shingles per window; powers of two
ROWS = 2  # MinHash values per band
INDEXED = 256
COLLISION = 0.999  # wanted probability that an agreeing window shares a band

MATCH = "array<struct<licence:string,start:int,end:int,containment:double>>"

_WORD = ta.byte_table(bytes(range(128, 256)) + b"0123456789abcdefghijklmnopqrstuvwxyz")
_WORDS = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def bands(rows: int = ROWS, containment: float = CONTAINMENT, collision: float = COLLISION) -> int:
    """Bands needed for two equally long windows sharing ``containment`` of their shingles."""
    similarity = containment / (2 - containment)
    return math.ceil(math.log(1 - collision) / math.log(1 - similarity ** rows))


def _shingle_hashes(words: np.ndarray) -> np.ndarray:
    total = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint32)
    for k in range(SHINGLE):
        total = total * np.uint32(0x9E3779B1) + words[k:k + len(total)]
    return total ^ (total >> np.uint32(15))


def _band_keys(shingles: np.ndarray):
    """(window size, band, keys of all windows of that size) for all sizes and bands.

    Windows of one shingle agree fully or not at all, so one band serves them."""
    odd = np.random.default_rng(7).integers(1, 1 << 32, bands() * ROWS, dtype=np.uint32) | np.uint32(1)
    for band in range(bands()):
        keys = {}
        for row in range(ROWS):
            low, width = shingles * odd[band * ROWS + row], 1
            while width <= min(WINDOWS[-1], len(shingles)):
                if width in WINDOWS and (width > 1 or band == 0):
                    keys[width] = keys.get(width, np.uint32(0)) * np.uint32(0x85EBCA6B) + low
                if width < len(low):
                    low = np.minimum(low[:-width], low[width:])
                elif width < WINDOWS[-1]:
                    break
                width *= 2
        for size, key in keys.items():
            yield size, band, key


class NoticeIndex:
    """Band keys of all windows of all notices."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.notices = [(name, _WORDS.findall(text.translate(_ASCII_LOWER))) for name, text in notices]
        self.notices = [(name, words) for name, words in self.notices if len(words) >= SHINGLE]
        rows: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for n, (_, words) in enumerate(self.notices):
            shingles = _shingle_hashes(_hashes(words))
            longest = max(w for w in WINDOWS if w <= len(shingles))
            for size, band, keys in _band_keys(shingles):
                if size == longest:
                    rows.setdefault((size, band), []).extend(
                        (int(keys[at]), n, at) for at in range(0, len(keys), max(len(keys) // INDEXED, 1)))
        self.tables = {}
        for where, entries in rows.items():
            keys, notice, at = np.array(sorted(entries), np.int64).T
            quick = np.zeros(1 << 16, bool)
            quick[keys & 0xFFFF] = True
            self.tables[where] = keys.astype(np.uint32), notice, at, quick

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(notice, word where it would start) for every window sharing a band."""
        found = set()
        for size, band, window in _band_keys(shingles):
            if (size, band) not in self.tables:
                continue
            keys, notice, at, quick = self.tables[size, band]
            hits = np.flatnonzero(quick[window.astype(np.uint16)])
            low = np.searchsorted(keys, window[hits], "left")
            high = np.searchsorted(keys, window[hits], "right")
            for hit, a, b in zip(hits[high > low], low[high > low], high[high > low]):
                found.update((int(notice[k]), int(hit) - int(at[k])) for k in range(a, b))
        return found


_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def _hashes(words: Sequence[str | bytes]) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(w) for w in words], np.uint32)


def _shingle_set(words: Sequence) -> set[tuple]:
    return {tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def find_notices(texts: pa.Array, index: NoticeIndex) -> pa.Array:
    """The notices found in each text, without overlaps, in order."""
    wanted = [(name, _shingle_set([w.encode() for w in words]), len(words)) for name, words in index.notices]
    hashed = [np.unique(_shingle_hashes(_hashes(words))) for _, words in index.notices]
    out: list[list[dict]] = []
    for piece in ta.chunks(texts):
        data, offsets = ta.flat(piece)
        lower = _LOWER[data]
        starts, ends, bounds = ta.runs(_WORD[lower], offsets)
        number, distinct = ta.codes(ta.spans_as_array(lower, starts, ends))
        vocabulary = distinct.to_pylist()
        hashes = _hashes(vocabulary)[number] if vocabulary else np.zeros(0, np.uint32)
        hashes = _shingle_hashes(hashes)
        found: list[list] = [[] for _ in range(len(piece))]
        seen: dict[int, tuple[int, int, int]] = {}
        for notice, start in sorted(index.candidates(hashes)):
            name, shingles, length = wanted[notice]
            text = int(np.searchsorted(bounds, max(start, 0) + length // 2, "right")) - 1
            if text >= len(piece):
                continue
            slack = length // 8
            a, b = max(start - slack, bounds[text]), min(start + length + slack, bounds[text + 1])
            # Hashes rule most places out; they can only miss shingles that share one.
            missing = len(hashed[notice]) - np.isin(hashed[notice], hashes[a:max(b - SHINGLE + 1, a)]).sum()
            if missing > (1 - CONTAINMENT) * len(shingles) + 1e-9:
                continue
            # Places a few words apart hold the same match; only one with more of the notice counts.
            if notice in seen and a <= seen[notice][0] and seen[notice][1] <= b and missing >= seen[notice][2]:
                continue
            there = [vocabulary[w] for w in number[a:b]]
            share = len(shingles & _shingle_set(there)) / len(shingles)
            if share >= CONTAINMENT:
                inside = [i for i in range(len(there) - SHINGLE + 1) if tuple(there[i:i + SHINGLE]) in shingles]
                seen[notice] = a + inside[0], a + inside[-1] + SHINGLE, missing
                found[text].append((a + inside[0], a + inside[-1] + SHINGLE, share, (2 * share - 1) * len(shingles), name))
        before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        for text, matches in enumerate(found):
            taken: list[tuple] = []
            for a, b, share, _, name in sorted(matches, key=lambda m: (-m[3], -m[2], m[0], m[4])):
                if all(b <= x or a >= y for x, y, *_ in taken):
                    taken.append((a, b, share, name))
            zero = before[offsets[text]]
            out.append([{"licence": name, "start": int(before[starts[a]] - zero),
                         "end": int(before[ends[b - 1]] - zero), "containment": share}
                        for a, b, share, name in sorted(taken)])
    return pa.array(out, pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()),
                                             ("end", pa.int32()), ("containment", pa.float64())])))


def scan_licences(docs: DataFrame, notices: Sequence[tuple[str, str]], text: str = "text") -> DataFrame:
    """``docs`` with a column ``licences``: name, first and end character and containment of
    every notice found.  A column of that name is replaced.

    NULL and empty texts hold no notices.  Where notices overlap, the best supported one wins.  Notices
    of fewer than five words cannot be searched for and are left out."""
    index = NoticeIndex(notices)
    return docs.withColumn("licences", F.arrow_udf(lambda t: find_notices(t, index), MATCH)(text_of(docs, text)))
