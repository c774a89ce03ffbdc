"""Shards of nearly equal size whose groups of equal texts stay together.

Groups are dealt to shards by Karmarkar-Karp differencing: every item starts as a partial
partition of its own (its size in one part, nothing in the others); the two partial
partitions with the largest spread are combined, largest part with smallest, until one is
left.

At most ``2 * BUNDLES`` items take part, whatever the number of documents: a group of at
least one part in ``BUNDLES`` of all bytes is an item of its own, and smaller groups are
bundled by hash.  The same bound holds for the tables that are broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.frames import stored, text_of

BUNDLES = 20_000


def differencing(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item."""
    if not sizes:
        return []
    # A node is an item or a combination of two nodes.  ``combined`` keeps, for every
    # combination, both nodes and the order in which the parts of each were taken.
    combined: list[tuple[int, int, list[int]]] = []
    heap = [(-size, i, [0] * (shards - 1) + [size]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        parts = [x + y for x, y in zip(a, reversed(b))]
        order = sorted(range(shards), key=parts.__getitem__)
        low = parts[order[0]]
        parts = [parts[k] - low for k in order]
        combined.append((left, right, order))
        heapq.heappush(heap, (-parts[-1], len(sizes) + len(combined) - 1, parts))
    # Part p of a node goes to shard place[node][p]; hand that down to the items.
    place = {heap[0][1]: list(range(shards))}
    for k in range(len(combined) - 1, -1, -1):
        left, right, order = combined[k]
        own = place.pop(len(sizes) + k)
        of_left = [0] * shards
        for p, came_from in enumerate(order):
            of_left[came_from] = own[p]
        place[left], place[right] = of_left, of_left[::-1]
    return [place[i][-1] for i in range(len(sizes))]


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fills ``slot`` with each row's place among the rows of its shard in this partition."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        shard = batch["shard"].to_numpy()
        seen = np.concatenate((seen, np.zeros(max(0, int(shard.max(initial=-1)) + 1 - len(seen)), np.int64)))
        slot = np.empty(len(shard), np.int64)
        order = np.argsort(shard, kind="stable")
        count = np.bincount(shard, minlength=len(seen))
        first = np.repeat(np.cumsum(count) - count, count)
        slot[order] = np.arange(len(shard)) - first + np.repeat(seen, count)
        seen = seen + count
        yield batch.set_column(batch.schema.get_field_index("slot"), "slot", pa.array(slot))


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes and one for the separator),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard, without gaps from zero.

    All rows of a text lie in one shard, so a text holding more than its share of all bytes
    fills a shard alone, be it one very long document or many copies.  A NULL text counts as an empty one; ids may be NULL or repeated."""
    body = text_of(docs, text)
    rows = docs.select(
        docs[doc_id].alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_hash"))
    rows = stored(rows, "sizes")
    same_text = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same_text).agg(F.sum("size").alias("weight"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    alone = groups.where(F.col("weight") * BUNDLES >= total).select(
        *same_text, F.xxhash64(F.lit("alone"), *same_text).alias("own"))
    item = F.coalesce("own", F.pmod("text_hash", F.lit(BUNDLES)))
    rows = rows.join(F.broadcast(alone), same_text, "left").withColumn("item", item)
    items = rows.groupBy("item").agg(F.sum("size").alias("weight"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("item", pa.int64()), ("weight", pa.int64())]))
        table = table.sort_by("item")
        shard = differencing(table["weight"].to_pylist(), shards)
        yield from table.select(["item"]).append_column("shard", pa.array(shard, pa.int32())).to_batches()

    dealt = items.repartition(1).mapInArrow(deal, "item long, shard int")
    placed = rows.join(F.broadcast(dealt), "item").select(
        "doc_id", "size", "text_crc32", "shard", F.lit(0).cast("long").alias("slot"),
        F.spark_partition_id().alias("part"))
    placed = stored(placed.mapInArrow(_number_rows, placed.schema), "shards")
    # One row per shard and task that wrote rows.
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("offset")).alias("slot"))
