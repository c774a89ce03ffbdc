"""Near-duplicate documents by the overlap of their word shingles, found with an LSH forest.

A document is the set of its shingles, and its signature is the smallest value of each of many
hash functions over that set: two sets agree in one value with a probability equal to their
overlap (intersection by union).  Each tree of the forest puts all documents in the order of
another part of their signatures, so similar ones stand near each other behind a common prefix.

* Documents with the same first ``PREFIX`` values of a tree are one region.  In a crowded region
  longer prefixes are asked for, until few enough share one; elsewhere all of a region are
  candidates, and everywhere the next neighbours in the order are.
* Candidates whose signatures agree well enough form families.  This step is generous: at an
  overlap of 0.85 about one pair in 100,000 is missed, and within a family nothing is.
* Families are then solved exactly, on the full shingle sets.  Large ones are cut into parts, and
  each pair of parts is a task of its own.

Documents with equal sets are one node from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import look_up, stored, text_of
from dimforge.operators.graph import component_stars

TREES = 12
PREFIX = 3  # values that all of a region share
DEEPER = 3  # further values by which a region is sorted
ALIKE = 45  # of the 72 signature values, for a pair to be of one family
CROWD = 2048  # a region with more documents asks for a longer prefix
NEIGHBOURS = 32  # next ones in the order, compared whatever their prefix
PART_SETS, PART_SHINGLES = 4096, 4_000_000  # most that a part of a family should hold
PIECE = 200_000  # rows of a sorted order looked at together

VALUES = TREES * (PREFIX + DEEPER)
_ODD = np.random.default_rng(7).integers(1 << 62, size=VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "struct<size:long,digest:binary,values:binary,places:array<struct<region:long,rest:long>>>"


def shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(a hash per shingle, index of each text's first shingle and the end of the last).  A text of
    fewer words is one shingle, one without words has none."""
    bounds, number, distinct = ta.numbered_words(texts, ta.NOT_SPACE)
    words = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[number] if len(number) else number
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(count)))
    out = np.empty(ends[-1], np.uint64)
    for length in np.unique(np.minimum(sizes[sizes > 0], shingle)).tolist():
        own = np.flatnonzero(np.minimum(sizes, shingle) == length)
        steps = ta.gather(np.arange(len(out)), ends[own], count[own])
        out[steps] = ta.window_hashes(words, steps + np.repeat(bounds[own] - ends[own], count[own]), length)
    return out, ends


def shingle_sets(texts: pa.Array, shingle: int) -> pa.Array:
    """The distinct shingle hashes of each text, sorted and packed."""
    out = []
    for piece in ta.chunks(texts):
        hashes, ends = shingle_hashes(piece, shingle)
        out += [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(out, pa.binary())


def sketches(texts: pa.Array, shingle: int) -> pa.Array:
    """Size and digest of each text's set, a byte of each signature value and its place in the
    trees.  Texts without words have size 0 and no places."""
    out = []
    for piece in ta.chunks(texts):
        hashes, ends = shingle_hashes(piece, shingle)
        filled = np.flatnonzero(np.diff(ends))
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        lowest = np.empty((len(filled), VALUES), np.uint64)
        for k in range(VALUES if len(filled) else 0):
            lowest[:, k] = np.minimum.reduceat(hashes * _ODD[k] >> np.uint64(32), ends[filled])
        trees = lowest.reshape(-1, TREES, PREFIX + DEEPER)
        region = np.tile(np.arange(TREES, dtype=np.uint64), (len(filled), 1))
        for k in range(PREFIX):
            region = (region ^ trees[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
            region ^= region >> np.uint64(32)
        rest = np.zeros_like(region)
        for k in range(PREFIX, PREFIX + DEEPER):
            rest = rest << np.uint64(21) | trees[:, :, k] >> np.uint64(11)
        offsets = np.concatenate(([0], np.cumsum(np.diff(ends) > 0))) * TREES
        values = lowest.astype(np.uint8)
        rows = np.cumsum(np.diff(ends) > 0) - 1
        out.append(pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()),
             pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([values[r].tobytes() if len(s) else b"" for r, s in zip(rows, sets)], pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                 [pa.array(region.ravel().view(np.int64)), pa.array(rest.ravel().view(np.int64))],
                 names=["region", "rest"]))], names=["size", "digest", "values", "places"]))
    return pa.concat_arrays(out)


def whole_runs(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE) -> Iterator[pa.Table]:
    """Sorted batches joined and cut anew, so that equal values of ``column`` stay together.  Runs of
    over ``limit`` rows are cut, but their pieces share ``NEIGHBOURS`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column).to_numpy()
        last = len(values) - int(np.argmax(values[::-1] != values[-1])) if (values != values[-1]).any() else 0
        if last or (waiting and waiting[-1].column(column)[-1].as_py() != values[0]):
            yield pa.Table.from_batches(waiting + [batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
        if sum(map(len, waiting)) > limit:
            yield pa.Table.from_batches(waiting)
            waiting = [waiting[-1].slice(max(0, len(waiting[-1]) - NEIGHBOURS))]
    if waiting:
        yield pa.Table.from_batches(waiting)


def _same_runs(*columns: np.ndarray) -> np.ndarray:
    """A number per row, equal while all columns stay equal."""
    return np.cumsum(np.concatenate(([False], np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))))


def alike_in_order(region: np.ndarray, rest: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row of a tree's order the first row of its family, as far as this piece tells."""
    wide = prefix = _same_runs(region)
    for shift in range(21 * (DEEPER - 1), -1, -21):
        crowded = np.bincount(prefix)[prefix] > CROWD
        if not crowded.any():
            break
        prefix = _same_runs(prefix, np.where(crowded, rest >> shift, 0))
    root = np.arange(len(region))
    left, shift = root, 1
    while True:
        left = left[left + shift < len(region)]
        right = left + shift
        near = prefix[left] == prefix[right] if shift <= CROWD else np.zeros(len(left), bool)
        if shift <= NEIGHBOURS:
            near |= wide[left] == wide[right]
        left = left[near]
        if not len(left):
            return root
        a = left[root[left] != root[left + shift]]
        a = a[np.count_nonzero(values[a] == values[a + shift], axis=1) >= ALIKE]
        if len(a):
            root = ta.join_groups(root, a, a + shift)
        shift += 1


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in whole_runs(batches, "region"):
        values = np.frombuffer(b"".join(piece.column("values").to_pylist()), np.uint8).reshape(-1, VALUES)
        node = piece.column("node").to_numpy()
        root = alike_in_order(piece.column("region").to_numpy(), piece.column("rest").to_numpy(), values)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["src", "dst"])


def connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose intersection has at least ``percent`` of their union.

    Sets are visited along their links.  Each is compared with those not yet reached only, of which
    soon few are left where most are alike."""
    sizes = np.array([len(s) for s in sets])
    distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    member = np.zeros(len(distinct), bool)
    left, flat, first = np.arange(len(sets)), number, starts[:-1]
    alive = np.ones(len(sets), bool)
    links, queue, seeds = [], [], iter(range(len(sets)))
    while alive.any():
        if not queue:
            queue.append(next(s for s in seeds if alive[s]))
            alive[queue[0]] = False
        at = queue.pop()
        if 2 * alive.sum() < len(left):
            left = np.flatnonzero(alive)
            if not len(left):
                break
            flat = ta.gather(number, starts[left], sizes[left])
            first = np.cumsum(sizes[left]) - sizes[left]
        own = number[starts[at]:starts[at + 1]]
        member[own] = True
        common = np.add.reduceat(member[flat], first, dtype=np.int64)
        member[own] = False
        found = left[(100 * common >= percent * (sizes[at] + sizes[left] - common)) & alive[left]]
        alive[found] = False
        links += [(at, f) for f in found.tolist()]
        queue += found.tolist()
    return links


def _exact_links(families: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between the sets of each ``family`` that reach ``percent``.  ``families`` has
    one row per node: family, node, size and the packed set ``shingles``."""
    parts = families.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / PART_SETS, F.sum("size") / PART_SHINGLES)).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    dealt = families.join(parts, "family").select(
        "family", "node", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    task = F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in whole_runs(batches, "task", limit=1 << 62):
            node = piece.column("node").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in piece.column("shingles").to_pylist()]
            edges = np.flatnonzero(np.diff(piece.column("task").to_numpy())) + 1
            links = [(a + first, b + first) for first, last in zip([0, *edges], [*edges, len(node)])
                     for a, b in connect(sets[first:last], percent)]
            src, dst = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(node[src]), pa.array(node[dst])], names=["src", "dst"])

    return dealt.select(task.alias("task"), "node", "shingles").repartition("task").sortWithinPartitions(
        "task").mapInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, percent: int = 85, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, the number of its distinct shingles of
    ``shingle`` words, and ``component_id``, the smallest id among the documents reachable over
    links.  Two documents are linked if ``percent`` (85 at least) of their united shingles are in both.

    Capitals A to Z are lowered, and a text of fewer words is one shingle.  NULL, empty and blank
    texts have none and are linked with nothing.  Repeated rows stay repeated; a group whose ids
    are all NULL has component NULL."""
    if percent < 85:
        raise ValueError("the forest is laid out for pairs that share 85 % or more")
    rows = docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text"))
    sketch = F.arrow_udf(lambda t: sketches(t, shingle), SKETCH)
    prints = stored(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select(
        "doc_id", "text_hash", "s.*"), "sketches")
    nodes = stored(prints.where("size > 0").groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("low"),
        F.first(F.struct("doc_id", "text_hash", "size", "values", "places")).alias("one")).select(
        F.monotonically_increasing_id().alias("node"), "digest", "copies", "low", "one.*"), "nodes")

    order = nodes.select("node", "values", F.inline("places")).repartitionByRange("region", "rest")
    families = component_stars(order.sortWithinPartitions("region", "rest").mapInArrow(
        _alike, "src long, dst long")).select(F.col("src").alias("node"), F.col("dst").alias("family"))
    families = families.unionByName(families.select(F.col("family").alias("node"), "family").distinct())
    full = F.arrow_udf(lambda t: shingle_sets(t, shingle), "binary")
    members = families.join(nodes.select("node", "size", "doc_id", "text_hash"), "node").withColumnRenamed("doc_id", "id")
    same = (F.xxhash64("text") == F.col("text_hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    sets = stored(rows.join(members, same).select("family", "node", "size", full("text").alias("shingles")), "sets")
    stars = component_stars(_exact_links(sets, percent))

    rooted = nodes.join(stars, F.col("node") == F.col("src"), "left").select(
        "digest", "copies", "low", F.coalesce("dst", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = rooted.join(lowest, "root").select("digest", "copies", "component_id")
    found = look_up(prints.select("doc_id", F.col("size").alias("n_shingles"), "digest"), groups, "digest", "copies", prints.count())
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")).alias("component_id"))
