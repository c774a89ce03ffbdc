"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over the words and word stems of a text (the first letters of a word,
which its inflected forms share) is trained with a counterfactual penalty: in
every labelled text that names a group (``IDENTITY_TERMS``) the term is swapped for the other
terms of its list, and for none, and the squared change of the score, by the term and its stems together, is
penalised.  The weights of terms thus move together, and wording that merely mentions a group cannot raise the score.

Training takes at most ``SAMPLE`` labelled texts, chosen by a hash of their ids; a sparse
model over a few thousand words gains nothing from more.  Scoring reads every whole text in
place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import text_of

SAMPLE = 7_000
STEMS = (4, 5, 6, 7)  # letters
MIN_TEXTS = 3  # texts of the sample that must hold a feature for it to get a weight
MIN_SCORE = 3.0  # standard deviations by which a feature must favour toxic texts

# Words naming groups of people, by language; terms of a list can take each other's place.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

_WORD = ta.byte_table(bytes(range(128, 256)) + b"0123456789abcdefghijklmnopqrstuvwxyz")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def feature_hashes(words: Sequence[bytes]) -> np.ndarray:
    """One row per word: the hash of the word, then of each stem it has, else -1."""
    out = np.full((len(words), 1 + len(STEMS)), -1, np.int64)
    digest = xxhash.xxh32_intdigest
    for i, word in enumerate(words):
        out[i, 0] = digest(word)
        letters = word.decode("utf-8", "replace")
        for k, length in enumerate(STEMS, 1):
            if len(letters) <= length:
                break
            out[i, k] = digest(letters[:length] + "*")
    return out


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text of each word, number of each word, features of each distinct word by number)."""
    data, offsets = ta.flat(texts)
    lower = _LOWER[data]
    starts, ends, bounds = ta.runs(_WORD[lower], offsets)
    number, distinct = ta.codes(ta.spans_as_array(lower, starts, ends))
    return np.repeat(np.arange(len(texts)), np.diff(bounds)), number, feature_hashes(distinct.to_pylist())


def distinct_features(texts: pa.Array) -> pa.Array:
    """The features present in each text."""
    values, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for piece in ta.chunks(texts):
        text, number, features = _features(piece)
        pairs = np.concatenate([np.zeros(0, np.int64)] + [
            (text << 32 | column[number])[column[number] >= 0] for column in features.T])
        pairs = np.unique(pairs)
        values.append(pairs & 0xFFFFFFFF)
        sizes.append(np.bincount(pairs >> 32, minlength=len(piece)))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.uint32).view(np.int32)))


class Model:
    """Weights by feature hash; ``features`` is sorted."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def score(self, texts: pa.Array) -> pa.Array:
        """The probability of each text being toxic; a text without words gets the base rate."""
        out = [np.zeros(0)]
        for piece in ta.chunks(texts):
            text, number, features = _features(piece)
            found = [np.zeros(0, np.int64)]
            for column in features.T if len(self.features) else ():
                at = np.minimum(np.searchsorted(self.features, column), len(self.features) - 1)
                hits = np.flatnonzero((self.features[at] == column)[number])
                found.append(text[hits] << 32 | at[number[hits]])
            pairs = np.unique(np.concatenate(found))
            weight = self.weights[pairs & 0xFFFFFFFF] if len(pairs) else np.zeros(0)
            total = np.bincount(pairs >> 32, weight, len(piece))
            out.append(1 / (1 + np.exp(-np.clip(total + self.bias, -500, 500))))
        return pa.array(np.concatenate(out))


def _minimise(x: tuple[np.ndarray, np.ndarray, int], y: np.ndarray, swaps: tuple, sparsity: float,
              ridge: float, fairness: float, steps: int, start: np.ndarray) -> np.ndarray:
    """Weights (bias last) by accelerated proximal gradient descent with backtracking.

    ``x`` holds the text and column of every word; ``swaps`` the number, column and sign of
    every feature that a swap removes or adds, and how often per text each swap is possible."""
    row, column, width = x
    n = len(y)
    swap, moved, sign, times = swaps

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        z = np.bincount(row, w[column], n) + w[-1]
        change = np.bincount(swap, sign * w[moved], len(times))
        value = np.logaddexp(0, z).mean() - (y * z).mean() + ridge / 2 * (w[:-1] @ w[:-1])
        value += fairness / 2 * (times @ change ** 2)
        error = (1 / (1 + np.exp(-z)) - y) / n
        gradient = np.bincount(column, error[row], width)
        gradient[:-1] += ridge * w[:-1]
        gradient[-1] = error.sum()
        gradient += np.bincount(moved, sign * (fairness * times * change)[swap], width)
        return value, gradient

    w = ahead = start
    momentum, rate = 1.0, 1.0
    for _ in range(steps):
        value, gradient = loss(ahead)
        while True:
            new = ahead - rate * gradient
            new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * sparsity, 0)
            move = new - ahead
            if loss(new)[0] <= value + gradient @ move + (move @ move) / (2 * rate) + 1e-12:
                break
            rate /= 2
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        if np.abs(new - w).max() < 1e-5:
            return new
        w, momentum = new, following
        rate *= 1.2
    return w


def fit(features: pa.ListArray, toxic: np.ndarray, sparsity: float = 0.001, ridge: float = 1e-4,
        fairness: float = 10.0) -> Model:
    """A model from the distinct features of each text and its mark.

    Only features that favour toxic texts take part, besides the identity terms.  A first
    pass picks those that matter, a second one fits their weights."""
    texts = len(toxic)
    if not texts:
        return Model(np.zeros(0, np.int64), np.zeros(0), -2.0)
    flat = features.flatten().to_numpy().view(np.uint32)
    row = np.repeat(np.arange(texts, dtype=np.int32), np.diff(features.offsets.to_numpy()))
    groups = [feature_hashes([t.encode() for t in group]) for group in IDENTITY_TERMS]
    terms = [group[:, 0] for group in groups]
    known, at, count = np.unique(flat, return_inverse=True, return_counts=True)
    rate = toxic.mean()
    excess = np.bincount(at, toxic[row], len(known)) - rate * count
    telling = (count >= MIN_TEXTS) & (excess > MIN_SCORE * np.sqrt(count * rate * (1 - rate)))
    del at
    known = np.union1d(known[telling].astype(np.int64), np.concatenate(terms))
    # Only words of the model matter from here on.
    kept = np.isin(flat, known.astype(np.uint32))
    flat, row = flat[kept].astype(np.int64), row[kept]
    weights = np.zeros(len(known) + 1)
    weights[-1] = np.log((toxic.sum() + 1) / (texts - toxic.sum() + 1))
    for penalty in (sparsity, 0.0):
        at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
        kept = known[at] == flat
        mentions = np.bincount(at[kept], minlength=len(known))
        moves, times = [], []
        for group in groups:
            columns = [np.flatnonzero(np.isin(known, term)) for term in group]
            named = mentions[np.searchsorted(known, group[:, 0])]
            for a, b in permutations(range(len(group)), 2):
                moves += [(len(times), c, 1.0) for c in columns[a]] + [(len(times), c, -1.0) for c in columns[b]]
                times.append((named[a] + 1) / texts)
            for a, column in enumerate(columns):
                moves += [(len(times), c, 1.0) for c in column]
                times.append((named[a] + 1) / texts)
        swap, moved, sign = np.array(moves).T
        weights = _minimise((row[kept], at[kept], len(known) + 1), toxic.astype(float),
                            (swap.astype(int), moved.astype(int), sign, np.array(times)), penalty, ridge, fairness, 400, weights)
        if penalty:
            chosen = (weights[:-1] != 0) | np.isin(known, np.concatenate(terms))
            known, weights = known[chosen], np.append(weights[:-1][chosen], weights[-1])
    return Model(known, weights[:-1], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          toxic: str = "toxic", sample: int = SAMPLE) -> Model:
    """A model from the documents that ``labels`` (id and a 0/1 mark) marks.

    Labels without an id or mark do not count.  Of more than ``sample`` labels those with the
    smallest hashed ids are taken.  Without any labelled text every score is low."""
    marks = labels.where(labels[toxic].isNotNull() & labels[doc_id].isNotNull()).select(
        labels[doc_id].alias("_id"), labels[toxic].alias("_toxic")).orderBy(
        F.xxhash64("_id"), "_id", "_toxic").limit(sample)
    texts = docs.select(docs[doc_id].alias("_doc"), text_of(docs, text).alias("_text")).join(
        marks, F.col("_doc") == F.col("_id"))
    table = texts.select(F.arrow_udf(distinct_features, "array<int>")("_text").alias("f"), "_toxic").limit(
        2 * sample).toArrow()
    features = pa.concat_arrays(table["f"].chunks) if len(table) else pa.array([], pa.list_(pa.int32()))
    return fit(features, table["_toxic"].to_numpy() == 1)


def score_texts(docs: DataFrame, model: Model, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``column`` between 0 and 1; a column of that name is replaced.
    NULL texts are scored as empty ones."""
    return docs.withColumn(column, F.arrow_udf(model.score, "double")(text_of(docs, text)))
