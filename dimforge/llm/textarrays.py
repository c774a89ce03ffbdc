"""Flat numpy views of Arrow text columns.

A batch of texts is one byte array plus the offset where each text starts, so words and
lines of all texts are found with a few array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20  # text handled at once; bounds the size of intermediate arrays


def byte_table(allowed: bytes) -> np.ndarray:
    """A boolean per byte value, true for the bytes in ``allowed``."""
    table = np.zeros(256, bool)
    table[list(allowed)] = True
    return table


# Words of printable text: everything but space and the control characters tab to
# carriage return.
NOT_SPACE = ~byte_table(b" \t\n\v\f\r")


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, start offset of each text and the end of the last)."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[starts[0]:starts[-1]], starts - starts[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of at most ``limit`` bytes of text, or of one longer text."""
    _, offsets = flat(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true values that do not cross a text's border: (start of each run,
    end of each run, for every text the index of its first run and the end of the last)."""
    padded = np.concatenate(([False], inside, [False]))
    opens = inside & ~padded[:-2]
    closes = inside & ~padded[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spans_as_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given disjoint, ascending spans as an Arrow binary array."""
    lengths = ends - starts
    keep = np.zeros(len(data) + 1, np.int8)
    keep[starts] += 1
    keep[ends] -= 1
    body = data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(body)])


_TERM = byte_table(bytes(range(128, 256)) + b"0123456789abcdefghijklmnopqrstuvwxyz")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def numbered_words(texts: pa.Array, inside: np.ndarray = _TERM) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words, capitals A to Z lowered: (index of each text's first word and the end of the last,
    number of each word, distinct words by number).  ``inside`` tells the bytes of words, by
    default those of letters and digits."""
    data, offsets = flat(texts)
    lower = _LOWER[data]
    starts, ends, bounds = runs(inside[lower], offsets)
    number, distinct = codes(spans_as_array(lower, starts, ends))
    return bounds, number, distinct.to_pylist()


def codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(a number per value, equal for equal values; the distinct values by number)."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def combined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A number per pair of numbers, equal for equal pairs."""
    width = int(low.max(initial=0)) + 1
    return codes(pa.array(high * width + low))[0]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, joined."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def window_hashes(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words that begin at each place ``at``."""
    total = np.full(len(at), length, np.uint64)
    for k in range(length):
        total = (total ^ words[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking a[i] with b[i]; root[x] is the smallest member of x's group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
