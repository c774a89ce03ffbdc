"""From raw documents to token ids: a training corpus in five stages.

Each stage reads what the one before wrote, so a lost executor or a restart never repeats a
finished stage.  All stages but the last return the columns of ``documents``, whatever they are.
Documents without text pass all stages but the one for near duplicates, which keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import decontamination, linededup, queries, sentencepiece_bpe, simhash, toxicity
from dimforge.llm.frames import read, stored
from dimforge.session import configure


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    labels = read(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.where(~queries.is_held_out(F.col("doc_id"))))
    return toxicity.score_texts(docs, model, column="_score").where("_score < 0.5").drop("_score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, each repeated passage left in its first place only.  A column ``n_chars``
    is brought up to date with the shorter texts."""
    kept = linededup.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return decontamination.remove_contaminated(docs, read(spark, source_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, their number and the text they decode to."""
    model = sentencepiece_bpe.BpeModel(queries.tokenizer_path())
    return sentencepiece_bpe.encode_and_decode(docs.select("doc_id", "text"), model).select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids", "tokens.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``source_dir``."""
    configure(spark)
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
