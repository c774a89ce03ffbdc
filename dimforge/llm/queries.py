"""The corpus operators applied to whole tables, each with its production settings.

Every function takes a session and the folder holding the tables ``documents``, ``labels``,
``pages``, ``embeddings`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import (decontamination, licences, linededup, minhash_forest, quality, ranking, secrets, sharding,
                          simhash, toxicity, warc, whitening)
from dimforge.llm.frames import new_folder, read
from dimforge.llm.licence_texts import NOTICES
from dimforge.llm.sentencepiece_bpe import BpeModel
from dimforge.session import configure

SHARDS = 8


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def hexadecimal(number: Column) -> Column:
    """A 64-bit number as 16 lowercase digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id always is."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the base rules and the guaranteed cutoffs, and the counts behind."""
    configure(spark)
    return quality.rate_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, repeated passages removed from all but their first place."""
    configure(spark)
    return linededup.remove_repeated_lines(read(spark, source_dir, "documents"))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in each document."""
    configure(spark)
    return licences.scan_licences(read(spark, source_dir, "documents"), NOTICES).select(
        "doc_id", F.size("licences").alias("n_notices"),
        F.array_sort(F.array_distinct("licences.licence")).alias("licence_ids"), "licences")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    configure(spark)
    return simhash.near_duplicates(read(spark, source_dir, "documents")).select(
        "doc_id", hexadecimal(F.col("fp")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of each document, shards holding nearly equal numbers of bytes."""
    configure(spark)
    return sharding.shard_by_bytes(read(spark, source_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """What archives written from all pages say of each page when read back."""
    configure(spark)
    folder = new_folder(spark, "archive")
    warc.write_archive(read(spark, source_dir, "pages"), folder)
    return warc.archived_pages(spark, folder)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets and linked credential parts in each document."""
    configure(spark)
    base = F.col("secrets.base")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(read(spark, source_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.joined(base), 256).alias("base_sha256"),
        secrets.joined(F.concat(base, F.col("secrets.linked"))).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the held-out fifth."""
    configure(spark)
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return toxicity.score_texts(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is covered by benchmark passages, and by which items."""
    configure(spark)
    items = F.col("benchmark.items")
    return decontamination.mark_benchmark_passages(
        read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")).select(
        "doc_id", "benchmark.n_words", decontamination.hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and digest of each document's token ids, and of the text decoded from them."""
    configure(spark)
    shared = spark.sparkContext.broadcast(BpeModel(tokenizer_path()))

    def both_ways(texts: pa.Array) -> pa.Array:
        ids = shared.value.encode(texts)
        sizes = ids.value_lengths()
        width = pa.array(ids.offsets.to_numpy() * 4, pa.int32())
        raw = pa.Array.from_buffers(pa.binary(), len(ids), [None, width.buffers()[1], ids.values.buffers()[1]])
        return pa.StructArray.from_arrays([sizes.cast(pa.int64()), raw, shared.value.decode(ids)],
                                          names=["n_tokens", "ids", "decoded"])

    both = F.arrow_udf(both_ways, "struct<n_tokens:long,ids:binary,decoded:string>")
    return read(spark, source_dir, "documents").select(
        "doc_id", both(F.coalesce("text", F.lit(""))).alias("t")).select(
        "doc_id", "t.n_tokens", F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def embedding_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened coordinates of each embedding, one row per coordinate."""
    configure(spark)
    vectors = read(spark, source_dir, "embeddings")
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whitening.whiten(vectors, model).select(
        "vec_id", F.posexplode("whitening.coordinates").alias("at", "whitened"), "whitening.deviation").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of each document among those sharing 85 % of their shingles, and which one to keep."""
    configure(spark)
    return minhash_forest.near_duplicates(read(spark, source_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that rank highest for the words of each benchmark item."""
    configure(spark)
    return ranking.rank_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
