"""SentencePiece byte-pair encoding and decoding on flat numpy arrays.

Texts become one array of characters, cut wherever no vocabulary piece spans the two
neighbouring characters; the stretches between cuts never influence each other.  Distinct
stretches are encoded once.  In every round the best-ranked pair of each stretch is found by
a segmented minimum and merged at all its places from the left, as far as doing so at once
equals merging one by one; arrays are compacted and the rounds end when no pair is left.
Characters outside the vocabulary become bytes.

Supported are BPE models with byte fallback that change nothing in a text but to mark spaces
and put one in front, which is checked when a model is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm import textarrays as ta
from dimforge.llm.frames import text_of

SPACE = "▁"
NONE = np.int64(1) << 40  # rank of a pair that is no piece
_BITMAP = 1 << 20
_CHUNK_BYTES = 1 << 20  # a character takes several 64-bit numbers while it is encoded


class BpeModel:
    """Vocabulary and merge ranks as arrays; small enough to travel with a task."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        probe = "  AÄ ﬁＡ  \t\n"
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model's normaliser is not supported")
        size = model.vocab_size()
        ids = range(size)
        pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in self.bytes) or any(model.is_unused(i) for i in ids):
            raise ValueError("only models with byte fallback and without unused pieces are supported")
        self.size, self.bos, self.eos = size, model.bos_id(), model.eos_id()
        plain = {pieces[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        rank = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[1]

        # Symbols are piece ids; a character that is no piece has its code above them.
        self.space = plain[SPACE]
        self.symbol = np.arange(size, size + 0x110000)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.space
        number = lambda s: plain.get(s, ord(s) + size if len(s) == 1 else None)
        merges, neighbours = [], set()
        for piece, i in plain.items():
            for k in range(1, len(piece)):
                left, right = number(piece[:k]), number(piece[k:])
                if left is not None and right is not None:
                    merges.append(((left << 32) + right, rank[i], i))
                neighbours.add((number(piece[k - 1]), number(piece[k])))
        self.pairs, self.ranks, self.merged = (np.array(c, np.int64) for c in zip(*sorted(merges)))
        self.joinable = np.zeros(_BITMAP, bool)
        for left, right in neighbours:
            self.joinable[(left * 40503 + right) & (_BITMAP - 1)] = True

        # Runs of spaces merge from the left, after everything else, into pieces of the
        # longest kind, so they can be cut into blocks of that length.
        runs = {len(p): rank[i] for p, i in plain.items() if not p.strip(SPACE)}
        others = max(r for (p, i), r in zip(plain.items(), rank[list(plain.values())]) if p.strip(SPACE))
        self.block = max(runs)
        last = {r for n, r in runs.items() if n > 1}
        if self.block > 1 and (len(last) > 1 or min(last) <= others):
            self.block = 0

        # What each id stands for when decoded.
        text = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                else " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
                for i, p in enumerate(pieces)]
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.length = np.array([len(t) for t in text])
        self.start = np.cumsum(self.length) - self.length

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged symbol) of pairs of symbols."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NONE), self.merged[at]

    def _cuts(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        cut = np.ones(len(symbols), bool)
        cut[1:] = ~self.joinable[(symbols[:-1] * 40503 + symbols[1:]) & (_BITMAP - 1)]
        cut[text_starts[text_starts < len(symbols)]] = True
        if self.block:
            # Place of each space in its run, counted from the run's start.
            space = symbols == self.space
            index = np.arange(len(symbols))
            opens = space.copy()
            opens[1:] &= ~space[:-1]
            opens[text_starts[text_starts < len(symbols)]] = True
            place = index - np.maximum.accumulate(np.where(opens | ~space, index, 0))
            cut |= space & (place > 0) & (place % self.block == 0)
        return np.flatnonzero(cut)

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and their stretches after all merges; ``owner`` is ascending."""
        finished = []
        while len(symbols):
            rank, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
            inner = np.flatnonzero(owner[:-1] == owner[1:])
            rank[inner], merged[inner] = self._pair(symbols[inner], symbols[inner + 1])
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = best == NONE
            if done.any():
                finished.append((symbols[done], owner[done]))
                symbols, owner, rank, merged, best = (x[~done] for x in (symbols, owner, rank, merged, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping places take every second from the left.
            opens = np.concatenate(([True], (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])))
            run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            at = self._at_once(symbols, owner, rank, merged, at)
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not finished:
            return symbols, owner
        symbols, owner = (np.concatenate(c) for c in zip(*finished))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _at_once(self, symbols, owner, rank, merged, at: np.ndarray) -> np.ndarray:
        """The places up to, for each stretch, the first whose merge gives rise to a pair that
        would be merged before the places after it."""
        twice = owner[at[1:]] == owner[at[:-1]]
        if not twice.any():
            return at
        new = merged[at]
        end = len(symbols) - 1
        right = np.minimum(at + 2, end)
        after = np.where((at + 2 <= end) & (owner[right] == owner[at]), self._pair(new, symbols[right])[0], NONE)
        left = np.maximum(at - 1, 0)
        before = symbols[left]
        touching = np.concatenate(([False], at[1:] - at[:-1] == 2))
        before[touching] = new[np.flatnonzero(touching) - 1]
        before = np.where((at > 0) & (owner[left] == owner[at]), self._pair(before, new)[0], NONE)
        stops = np.minimum(before, after) <= rank[at]
        earlier = np.cumsum(stops) - stops
        first = np.concatenate(([True], ~twice))
        return at[earlier == np.maximum.accumulate(np.where(first, earlier, 0))]

    def _tokens(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all stretches, number of ids of each)."""
        codes = np.frombuffer(b"".join(stretches), np.uint32)
        sizes = np.array([len(s) // 4 for s in stretches])
        symbols, owner = self._merge(self.symbol[codes], np.repeat(np.arange(len(stretches)), sizes))
        width = np.ones(len(symbols), np.int64)
        other = np.flatnonzero(symbols >= self.size)
        encoded = [chr(c).encode() for c in (symbols[other] - self.size).tolist()]
        width[other] = [len(e) for e in encoded]
        ids = np.repeat(symbols, width)
        begin = (np.cumsum(width) - width)[other]
        ids[ta.gather(np.arange(len(ids)), begin, width[other])] = self.bytes[
            np.frombuffer(b"".join(encoded), np.uint8)]
        return ids, np.bincount(owner, width, len(stretches)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids with begin and end ids."""
        values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for piece in ta.chunks(texts, _CHUNK_BYTES):
            whole = [" " + t if t else "" for t in piece.to_pylist()]
            codes = np.frombuffer("".join(whole).encode("utf-32-le"), np.uint32)
            starts = np.concatenate(([0], np.cumsum([len(t) for t in whole])))
            cuts = self._cuts(self.symbol[codes], starts[:-1][np.diff(starts) > 0]) if len(codes) else starts[:0]
            edges = np.append(cuts, len(codes))
            stretches = pa.Array.from_buffers(pa.binary(), len(cuts), [
                None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(codes)])
            number, distinct = ta.codes(stretches)
            ids, count = self._tokens(distinct.to_pylist()) if len(distinct) else (cuts, cuts)
            begin = np.cumsum(count) - count
            text = np.searchsorted(starts, cuts, "right") - 1
            size = np.bincount(text, count[number], len(piece)).astype(np.int64) + 2 if len(cuts) else np.full(len(piece), 2)
            out = np.empty(size.sum(), np.int32)
            ends = np.cumsum(size)
            inside = np.ones(len(out), bool)
            inside[ends - size] = inside[ends - 1] = False
            out[ends - size], out[ends - 1] = self.bos, self.eos
            out[inside] = ta.gather(ids, begin[number], count[number])
            values.append(out)
            sizes.append(size)
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for."""
        out = []
        for ids in lists:
            ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
            body = ta.gather(self.text, self.start[ids], self.length[ids]).tobytes()
            # The space put in front when encoding.
            out.append((body[1:] if body.startswith(b" ") else body).decode("utf-8", "replace"))
        return pa.array(out, pa.string())


def encode_texts(docs: DataFrame, model: BpeModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ids``; a column of that name is replaced.  NULL texts are
    encoded as empty ones, which have a begin and an end id only."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("ids", F.arrow_udf(lambda t: shared.value.encode(t), "array<int>")(text_of(docs, text)))


def decode_ids(docs: DataFrame, model: BpeModel, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the decoded text of a column of ids; NULL ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(text, F.arrow_udf(lambda i: shared.value.decode(i), "string")(docs[ids]))


def encode_and_decode(docs: DataFrame, model: BpeModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``tokens`` of ``ids`` and the text ``decoded`` from them,
    both made in one pass over the texts; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def both_ways(texts: pa.Array) -> pa.Array:
        ids = shared.value.encode(texts)
        return pa.StructArray.from_arrays([ids, shared.value.decode(ids)], names=["ids", "decoded"])

    return docs.withColumn("tokens", F.arrow_udf(both_ways, "struct<ids:array<int>,decoded:string>")(text_of(docs, text)))
