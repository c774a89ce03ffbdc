"""Quality rules whose cutoffs are chosen with a guarantee on wrongly rejected documents.

Fixed base rules reject texts that are very short or mostly repeat themselves.  Beyond
them each rule rejects documents whose share of something unwanted lies above a cutoff.
The cutoffs come from labelled documents: for each stratum (language) and rule, a cutoff is
admissible if the exact binomial test on the stratum's good documents shows, at a
confidence corrected for the number of strata and rules, that the rule rejects at most its
share of the allowed rate of good documents.  Within one rule cutoffs are tested from the
most lenient on, so the sequence needs no further correction.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import stored, text_of

MIN_WORDS = 50
SYMBOLS = ta.byte_table(b"#*$%&|<>")
CAPITALS = ta.byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
RULES = ("symbol_share", "capital_share", "repeat_share")
STEPS = 100  # cutoffs tried per rule: 0.00, 0.01, ... 0.99

COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    starts, ends, bounds = ta.runs(data != 10, offsets)
    words = np.concatenate(([0], np.cumsum(is_word)))
    filled = words[ends] > words[starts]
    starts, ends = starts[filled], ends[filled]
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    line = ta.combined(ta.codes(ta.spans_as_array(data, starts, ends))[0], text)
    again = np.ones(len(line), bool)
    again[np.unique(line, return_index=True)[1]] = False
    return ta.per_text(again, bounds)


def _repeated_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    bounds: np.ndarray) -> np.ndarray:
    """Words lying in a window of three words that occurs twice or more in its text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    word = ta.codes(ta.spans_as_array(data, starts, ends))[0]
    covered = np.zeros(len(word), bool)
    first = np.flatnonzero(text[:-2] == text[2:])
    if len(first):
        window = ta.combined(ta.combined(word[first], word[first + 1]), word[first + 2])
        window = ta.combined(window, text[first])
        repeated = first[np.bincount(window)[window] > 1]
        for k in range(3):
            covered[repeated + k] = True
    return ta.per_text(covered, bounds)


def count_text(texts: pa.Array) -> pa.Array:
    """The counts behind the rules, for each text."""
    parts = []
    for piece in ta.chunks(texts):
        data, offsets = ta.flat(piece)
        is_word = ta.NOT_SPACE[data]
        starts, ends, bounds = ta.runs(is_word, offsets)
        parts.append((
            np.diff(bounds),
            ta.per_text(is_word & ((data & 0xC0) != 0x80), offsets),
            ta.per_text(SYMBOLS[data], offsets),
            ta.per_text(CAPITALS[data], offsets),
            _repeated_lines(data, offsets, is_word),
            _repeated_words(data, starts, ends, bounds),
        ))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 6
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=COUNTS)


def text_counts(docs: DataFrame, text: str = "text"):
    """A struct column with the counts of ``count_text``."""
    return F.arrow_udf(count_text, ", ".join(f"{c} long" for c in COUNTS))(text_of(docs, text))


def binomial_tail(k: int, n: int, rate: float) -> float:
    """P(X <= k) of a binomial variable with n trials, summed from k downwards until the
    terms no longer count."""
    if k >= n:
        return 1.0
    if k > n * rate:
        return 1.0 - binomial_tail(n - k - 1, n, 1.0 - rate)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(rate) + (n - k) * math.log1p(-rate))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1.0 - rate) / ((n - k + 1) * rate)
        k -= 1
    return total


def safe_cutoffs(scored: DataFrame, max_false_rejection: float = 0.05,
                 confidence: float = 0.95) -> DataFrame:
    """(stratum, rule, cutoff) from labelled rows (stratum, good boolean, one column of
    shares per rule).  Rows above the cutoff are to be rejected.

    Of the admissible cutoffs the one that rejects most bad beyond good documents is taken,
    on ties the most lenient.  A rule without an admissible or useful cutoff in a stratum,
    as with too few labelled documents, has no row there and rejects nothing."""
    # A share in step s lies above the cutoffs (s - 1) / STEPS and lower.
    long = scored.where(F.col("good").isNotNull()).select(
        "stratum", "good",
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"),
                     F.least(F.ceil(F.col(r) * STEPS), F.lit(STEPS)).cast("int").alias("step"))
            for r in RULES])).alias("r"),
    ).groupBy("stratum", "r.rule", "r.step").agg(
        F.sum(F.col("good").cast("long")).alias("good"),
        F.sum((~F.col("good")).cast("long")).alias("bad"))
    tests = len(RULES) * scored.where(F.col("good").isNotNull()).select("stratum").distinct().count()
    level = (1.0 - confidence) / max(tests, 1)

    # One group per stratum and rule, of at most STEPS + 1 rows.
    def choose(group: pa.Table) -> pa.Table:
        step = group["step"].to_numpy()
        good, bad = np.zeros(STEPS + 1, np.int64), np.zeros(STEPS + 1, np.int64)
        good[step], bad[step] = group["good"].to_numpy(), group["bad"].to_numpy()
        n, best, chosen = int(good.sum()), 0, None
        for cutoff in range(STEPS - 1, -1, -1):
            k = int(good[cutoff + 1:].sum())
            if binomial_tail(k, n, max_false_rejection / len(RULES)) > level:
                break
            gain = int(bad[cutoff + 1:].sum()) - k
            if gain > best:
                best, chosen = gain, cutoff / STEPS
        found = group.slice(0, 1 if chosen is not None else 0).select(["stratum", "rule"])
        return found.append_column("cutoff", pa.array([chosen] * len(found), pa.float64()))

    kind = scored.schema["stratum"].dataType.simpleString()
    return long.groupBy("stratum", "rule").applyInArrow(
        choose, f"stratum {kind}, rule string, cutoff double")


def rate_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", stratum: str = "lang", good: str = "quality",
                   max_false_rejection: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed``, the shares, ``failed_rules``
    and ``kept``.

    The bound on wrong rejections holds for good documents that pass the base rules; those
    failing them are rejected whatever their label.  Whole texts are counted, however long.

    ``labels`` holds the id and a 0/1 mark of good documents; a NULL mark counts as no label
    and a document with several labels takes part once per label.  A NULL text is an empty
    one and fails the base rules, a NULL stratum is a stratum of its own, repeated rows are
    rated alike, and empty tables give empty results."""
    counted = stored(docs.select(
        docs[doc_id].alias("doc_id"), docs[stratum].alias("stratum"),
        text_counts(docs, text).alias("c")).select("doc_id", "stratum", "c.*"), "text-counts")
    letters = F.greatest("word_chars", F.lit(1))
    rated = counted.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / letters,
        "capital_share": F.col("n_capitals") / letters,
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    })
    marks = labels.select(labels[doc_id].alias("doc_id"), (labels[good] == 1).alias("good"))
    cutoffs = safe_cutoffs(rated.where(~F.col("base_failed")).join(marks, "doc_id"),
                           max_false_rejection, confidence)
    # At most one row per stratum.
    limits = cutoffs.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
    limits = limits.select(F.col("stratum").alias("s"), *[F.col(r).alias(f"max_{r}") for r in RULES])
    failed = F.filter(F.array(*[
        F.when(F.col(r) > F.col(f"max_{r}"), F.lit(r)) for r in RULES]), lambda r: r.isNotNull())
    return rated.join(limits, F.col("stratum").eqNullSafe(F.col("s")), "left").select(
        "doc_id", *COUNTS, "base_failed", *RULES, failed.alias("failed_rules"),
        (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"))
