"""Ranked search for whole texts as queries, by pipelined term partitioning.

Each term of a query has one owner, which holds its postings: in which documents it stands and
what it adds to their scores there.  A query travels through the owners one after another as a
bundle that carries sparse accumulators, the scores gathered so far; each owner adds the
contributions of its terms.  All contributions are whole numbers, so the order of adding does not
matter.

Owners come by falling term weight.  Rare terms are therefore added first, and a document that
can't reach the best ``top`` any more, even with the most that all later terms may add, leaves the
bundle.  This never changes the result.

Documents are dealt to blocks by a hash of their id, and a bundle travels within each block on its
own, so no task holds more than one block's postings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import stored, text_of

TOP = 50
OWNERS = 4
BLOCK_DOCS = 16_000
QUERY_BYTES = 4 << 20  # query text ranked in one go; more is done in several
HIGHEST_GAIN = 1_000_000  # a weight of one adds less than this, however often the term occurs
BUNDLE = "block int, query int, slots array<int>, scores array<long>"
COUNTS = "struct<size:long,terms:array<int>,times:array<int>>"


def count_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> pa.Array:
    """For each text its number of terms and, for the terms in ``vocabulary``, how often each occurs."""
    parts = []
    for piece in ta.chunks(texts):
        bounds, number, distinct = ta.numbered_words(piece)
        known = np.array([vocabulary.get(w, -1) for w in distinct], np.int64)[number] if len(number) else number
        text = np.repeat(np.arange(len(piece)), np.diff(bounds))
        width = len(vocabulary) + 1
        pairs, times = np.unique((text * width + known)[known >= 0], return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(piece) + 1) * width), pa.int32())
        parts.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(bounds), pa.int64()),
             pa.ListArray.from_arrays(offsets, pa.array(pairs % width, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], names=["size", "terms", "times"]))
    return pa.concat_arrays(parts)



def weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Owner:
    """The owner of a range of terms, numbered by falling weight over all owners."""

    terms: range
    weights: np.ndarray  # of all terms
    queries: list[np.ndarray]  # the terms of each query, all owners' included
    rank: np.ndarray  # from a term's number in the vocabulary to that by weight
    documents: int
    length: int  # terms in all documents together

    def gains(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """What each own term adds to the score of each document of the batch."""
        lists = batch.column("terms")
        sizes = lists.value_lengths().to_numpy()
        term = self.rank[lists.flatten().to_numpy()]
        own = (term >= self.terms.start) & (term < self.terms.stop)
        times = batch.column("times").flatten().to_numpy()[own].astype(np.int64)
        size = np.repeat(batch.column("size").to_numpy(), sizes)[own]
        relative = 100 - 50 + 50 * size * self.documents // self.length
        gain = self.weights[term[own]] * (1_000_000_000 * times // (1000 * times + 20 * relative))
        offsets = pa.array(np.concatenate(([0], np.cumsum(own)))[np.concatenate(([0], np.cumsum(sizes)))], pa.int32())
        found = pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("slot"), pa.ListArray.from_arrays(offsets, pa.array(term[own], pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(gain, pa.int64()))], names=["block", "slot", "terms", "gains"])
        return found.filter(pa.array(np.diff(offsets.to_numpy()) > 0))

    def add(self, carried: pa.Table, postings: pa.Table, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, slots, scores) of each bundle in one block after this owner."""
        lists = postings.column("terms").combine_chunks()
        term = lists.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        slot = np.repeat(postings.column("slot").to_numpy(), lists.value_lengths().to_numpy())[order]
        gain = postings.column("gains").combine_chunks().flatten().to_numpy()[order]
        first = np.searchsorted(term[order], np.arange(self.terms.start, self.terms.stop + 1))
        before = {q: (np.asarray(slots.values), np.asarray(scores.values)) for q, slots, scores in zip(
            carried.column("query").to_pylist(), carried.column("slots"), carried.column("scores"))}
        places = 1 + max([int(slot.max(initial=-1))] + [int(slots.max()) for slots, _ in before.values()])
        for query, terms in enumerate(self.queries):
            scores = np.zeros(places, np.int64)
            if query in before:
                scores[before[query][0]] = before[query][1]
            own = terms[(terms >= self.terms.start) & (terms < self.terms.stop)] - self.terms.start
            for a, b in zip(first[own], first[own + 1]):
                scores[slot[a:b]] += gain[a:b]  # a term has one posting per document
            slots = np.flatnonzero(scores)
            scores = scores[slots]
            if len(slots) > top:
                later = int(self.weights[terms[terms >= self.terms.stop]].sum()) * HIGHEST_GAIN
                hopeful = scores + later >= np.partition(scores, -top)[-top]
                slots, scores = slots[hopeful], scores[hopeful]
            if len(slots):
                yield query, slots, scores


def _pass_owner(bundles: DataFrame, terms: DataFrame, owner: Owner, top: int) -> DataFrame:
    """The bundles of all blocks after one more owner."""
    shared = terms.sparkSession.sparkContext.broadcast(owner)

    def step(carried: pa.Table, postings: pa.Table) -> pa.Table:
        block = (postings if len(postings) else carried).column("block")[0]
        found = list(shared.value.add(carried, postings, top))
        return pa.table([pa.repeat(block, len(found)), pa.array([f[0] for f in found], pa.int32()),
                         pa.array([f[1] for f in found], pa.list_(pa.int32())),
                         pa.array([f[2] for f in found], pa.list_(pa.int64()))], names=["block", "query", "slots", "scores"])

    postings = terms.mapInArrow(lambda batches: (shared.value.gains(b) for b in batches),
                                "block int, slot int, terms array<int>, gains array<long>")
    return bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(step, BUNDLE)


def _owners(queries: list[np.ndarray], holding: np.ndarray, documents: int, length: int) -> list[Owner]:
    """Owners of about as many postings each."""
    weights = np.array([weight(documents, int(h)) for h in holding], np.int64)
    order = np.argsort(-weights, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    total = np.cumsum(holding[order])
    edges = np.searchsorted(total, total[-1] * np.arange(1, OWNERS) / OWNERS, "right").tolist()
    return [Owner(range(a, b), weights[order], [rank[q] for q in queries], rank, documents, length)
            for a, b in zip([0, *edges], [*edges, len(order)]) if b > a]


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above zero for each query: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``.  Equal scores are ranked by rising id.

    Terms are runs of letters and digits, capitals A to Z lowered.  Rows of ``queries`` that share an
    id are one query.  NULL, empty and blank texts have no terms: such documents do not count, such
    queries find nothing.  Repeated documents are ranked one by one."""
    wanted = queries.select(queries[query_id].alias("id"), text_of(queries, query_text).alias("text"))
    parts = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    ranked = [_rank(docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")),
                    wanted.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part), top) for part in range(parts)]
    return reduce(DataFrame.unionByName, ranked).withColumnRenamed("id", "item_id")


def _rank(docs: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = wanted.groupBy("id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).orderBy("id").collect()
    bounds, number, distinct = ta.numbered_words(pa.array([r.text for r in rows], pa.string()))
    own = [np.unique(number[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    vocabulary = spark.sparkContext.broadcast({w: i for i, w in enumerate(distinct)})

    blocks = docs.count() // BLOCK_DOCS + 1
    count = F.arrow_udf(lambda t: count_terms(t, vocabulary.value), COUNTS)
    terms = stored(docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", count("text").alias("t")).where(
        "t.size > 0").select("block", "doc_id", "t.*", F.row_number().over(
            Window.partitionBy("block").orderBy("doc_id")).alias("slot")), "terms")

    documents, length = terms.agg(F.count(F.lit(1)), F.sum("size")).first()
    holding = np.zeros(len(distinct), np.int64)
    for term, held in terms.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = held
    bundles = spark.createDataFrame([], BUNDLE)
    for owner in _owners(own, holding, documents, length) if holding.any() else []:
        bundles = _pass_owner(bundles, terms, owner, top)
    found = bundles.select("block", "query", F.explode(F.arrays_zip("slots", "scores")).alias("d")).select(
        "block", "query", F.col("d.slots").alias("slot"), F.col("d.scores").alias("score"))
    ids = spark.createDataFrame([(i, r.id) for i, r in enumerate(rows)], wanted.select(
        F.lit(0).alias("query"), "id").schema)
    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "block", "slot")
    return found.join(terms.select("block", "slot", "doc_id"), ["block", "slot"]).withColumn(
        "rank", F.row_number().over(place)).where(F.col("rank") <= top).join(F.broadcast(ids), "query").select(
        "id", "rank", "doc_id", "score")
