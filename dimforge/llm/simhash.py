"""Near-duplicate documents by SimHash fingerprints, found through pivot distance tables.

A fingerprint is a point in the space of 64-bit words under Hamming distance.  For a fixed
set of reference fingerprints (the pivots) the distances of every fingerprint are computed
once.  By the triangle inequality two fingerprints within ``max_bits`` of each other have
distances to each pivot that differ by at most ``max_bits``, so most pairs are discarded by
comparing table rows; the survivors are verified by their exact distance.

To compare only promising pairs, the pivots come in eight families.  Members of a family
differ in one byte only, so the differences of their distances depend on that byte alone and
tell all its values apart.  Fingerprints at most two bits apart agree in six families at
least.  Each fingerprint is therefore filed under the table rows of every choice of six
families, and pairs are sought within a file.  Two bytes are left open there, so a file
never holds more than 65,536 fingerprints, however many documents there are.

Equal fingerprints are one point, and a file hands on a spanning tree of its links instead of
all pairs, so large groups of copies stay linear.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.frames import look_up, stored, text_of
from dimforge.llm.textarrays import join_groups
from dimforge.operators.graph import component_stars

BYTES = 8
SEED = 42  # of the shingle hashes


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """SimHash of the shingles of ``shingle`` words of each text, as a signed 64-bit number.

    Letters A to Z are lowered, a text of fewer words is one shingle, and one without words
    has fingerprint zero."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts.to_pylist()):
        words = text.encode().lower().split()
        if not words:
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
        first = np.concatenate(([0], ends[:len(last) - 1]))
        count = np.zeros(64, np.int64)
        for at in range(0, len(last), 1 << 16):
            hashes = np.array([digest(line[a:b], SEED) for a, b in zip(
                first[at:at + (1 << 16)].tolist(), (last[at:at + (1 << 16)] - 1).tolist())], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            count += bits.sum(0, dtype=np.int64)
        majority = np.packbits(2 * count > len(last), bitorder="little")
        out[i] = majority.view("<u8")[0]
    return pa.array(out.view(np.int64))


# Byte patterns whose distances to a byte, less that of the first, tell all 256 values apart.
PATTERNS = (0, 59, 219, 157, 234, 90, 229)
PIVOTS = np.array([0] + [p << 8 * family for family in range(BYTES) for p in PATTERNS[1:]], np.uint64)
AGREEING = list(combinations(range(BYTES), BYTES - 2))


def pivot_table(points: np.ndarray) -> np.ndarray:
    """The distance of every fingerprint to every pivot, one row per fingerprint."""
    return np.bitwise_count(points[:, None] ^ PIVOTS).astype(np.int8)


def file_keys(prints: pa.Array) -> pa.Array:
    """For each fingerprint the keys of the files it belongs to."""
    table = pivot_table(prints.to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.uint64)
    relative = table[:, 1:] - table[:, :1]
    width = len(PATTERNS) - 1
    family = np.zeros((len(table), BYTES), np.uint64)
    for k in range(BYTES * width):
        family[:, k // width] = family[:, k // width] * np.uint64(31) + relative[:, k]
    keys = np.empty((len(table), len(AGREEING)), np.uint64)
    for c, members in enumerate(AGREEING):
        key = np.full(len(table), c + 1, np.uint64)
        for m in members:
            key = (key ^ family[:, m]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keys[:, c] = key
    offsets = np.arange(len(table) + 1, dtype=np.int32) * len(AGREEING)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))


def links_in_files(files: pa.Array, max_bits: int) -> pa.Array:
    """For each file of fingerprints, links that connect all members within ``max_bits``."""
    offsets = files.offsets.to_numpy().astype(np.int64)
    points = files.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(files)), np.diff(offsets))
    table = pivot_table(points)
    order = np.lexsort((points, table[:, 0], owner))
    points, owner, table = points[order], owner[order], table[order]
    root = np.arange(len(points))
    left, shift = root, 1
    while True:
        left = left[left + shift < len(points)]
        right = left + shift
        # Sorted by the first pivot: whoever is too far here is too far from all that follow.
        close = (owner[left] == owner[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left = left[close]
        if not len(left):
            break
        right = left + shift
        near = np.abs(table[left] - table[right]).max(1) <= max_bits
        near[near] = np.bitwise_count(points[left[near]] ^ points[right[near]]) <= max_bits
        root = join_groups(root, left[near], right[near])
        shift += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    sizes = np.concatenate(([0], np.cumsum(np.bincount(owner[linked], minlength=len(files))))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.StructArray.from_arrays(
        [pa.array(points[linked].view(np.int64)), pa.array(points[root[linked]].view(np.int64))],
        names=["src", "dst"]))


def near_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints of column ``fp`` (one row each) lying
    within ``max_bits`` (2 at most) of one another."""
    if not 0 <= max_bits <= 2:
        raise ValueError("files hold all pairs of up to two differing bits")
    files = points.select("fp", F.explode(F.arrow_udf(file_keys, "array<long>")("fp")).alias("key")).groupBy(
        "key").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    find = F.arrow_udf(lambda f: links_in_files(f, max_bits), "array<struct<src:long,dst:long>>")
    return files.select(F.explode(find("members")).alias("link")).select("link.*").distinct()


ROW = ["row_a", "row_b"]  # 128 bits that tell rows apart by id and text


def _row_key(doc_id: Column, text: Column) -> list[Column]:
    return [F.xxhash64(doc_id, text).alias(ROW[0]), F.xxhash64(text, doc_id, F.lit(1)).alias(ROW[1])]


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint: ``fp``, ``copies`` and of its whole group ``component_id``, the
    smallest id, and ``chosen``, the document to keep."""
    points = stored(prints.groupBy("fp").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("low"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW)).alias("best")), "points")
    stars = component_stars(near_links(points.select("fp"), max_bits))
    rooted = points.join(stars, F.col("fp") == F.col("src"), "left").withColumn("root", F.coalesce("dst", "fp"))
    groups = rooted.groupBy("root").agg(F.min("low").alias("component_id"), F.min("best").alias("chosen"))
    return rooted.join(groups, "root").select("fp", "copies", "component_id", "chosen", "root")


def _prints(docs: DataFrame, shingle: int, doc_id: str, text: str) -> DataFrame:
    return stored(docs.select(
        docs[doc_id].alias("doc_id"),
        F.arrow_udf(lambda t: fingerprints(t, shingle), "long")(text_of(docs, text)).alias("fp"),
        *_row_key(docs[doc_id], docs[text])), "fingerprints")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its 64-bit fingerprint ``fp`` and ``component_id``, the
    smallest id among the documents reachable over links of at most ``max_bits`` differing bits.

    NULL, empty and blank texts have fingerprint zero and link like any other; a group whose
    ids are all NULL has component NULL; repeated rows stay repeated."""
    prints = _prints(docs, shingle, doc_id, text)
    groups = _grouped(prints, max_bits).select("fp", "copies", "component_id")
    return look_up(prints.select("doc_id", "fp"), groups, "fp", "copies", prints.count())


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id
    (of several texts under one id, any one).  Of rows equal in id and text one stays."""
    chosen = _grouped(_prints(docs, shingle, doc_id, text), max_bits).select("root", "chosen.*").distinct()
    # Documents meet single rows here, not their groups, so large groups stay spread, and both
    # steps need the documents dealt in one way only.
    rows = docs.select(*_row_key(docs[doc_id], docs[text]), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(chosen.select(*ROW), ROW, "left_semi").dropDuplicates(ROW).select("row.*")
