"""Near-duplicate groups against comparing all pairs of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from dimforge.llm import minhash_forest


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("T", "t"))
    return frozenset(tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(1, len(words)))))


def direct(docs):
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    lowest = {}
    for (i, _), g in zip(docs, group):
        lowest[g] = min((x for x in (i, lowest.get(g)) if x is not None), default=None)
    return sorted(((i, len(s), lowest[g]) for (i, _), s, g in zip(docs, sets, group)), key=str)


def altered(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("part", [4096, 20], ids=["whole families", "families in parts"])
def test_same_groups_as_comparing_all(rows, monkeypatch, part):
    monkeypatch.setattr(minhash_forest, "PART_SETS", part)
    rng = random.Random(4)
    docs = []
    for size, copies in [(120, 90), (300, 12), (40, 8), (15, 6)]:
        base = [f"t{rng.randrange(5000)}" for _ in range(size)]
        docs += [altered(rng, base, rng.randrange(size // 20 + 2)) for _ in range(copies)]
    docs += [" ".join(f"t{rng.randrange(5000)}" for _ in range(80)) for _ in range(60)]
    docs += [docs[0]] * 30 + [None, None, "", " \n", "one", "one", "one Two", "one two", "two one", "t1 " * 50_000]
    numbered = list(enumerate(docs, 1))
    rng.shuffle(numbered)
    numbered += [(None, docs[1]), numbered[0], (None, "nobody's own words stand here")]
    table = rows([(*d, 0) for d in numbered], "doc_id long, text string, size int")
    assert sorted(map(tuple, minhash_forest.near_duplicates(table).collect()), key=str) == direct(numbered)


def test_crowded_regions_ask_for_longer_prefixes(monkeypatch):
    monkeypatch.setattr(minhash_forest, "CROWD", 40)
    rng = np.random.default_rng(0)
    rest = np.sort(rng.integers(0, 1 << 63, 500))
    values = rng.integers(0, 256, (500, minhash_forest.VALUES), dtype=np.uint8)
    rest[301] = rest[300]
    values[301] = values[300]
    root = minhash_forest.alike_in_order(np.zeros(500, np.int64), rest, values)
    assert np.flatnonzero(root != np.arange(500)).tolist() == [301]


def test_runs_stay_whole():
    import pyarrow as pa

    values = np.repeat(np.arange(30), np.random.default_rng(1).integers(1, 25, 30))
    batches = [pa.record_batch({"k": values[i:i + 7]}) for i in range(0, len(values), 7)]
    pieces = [p.column("k").to_pylist() for p in minhash_forest.whole_runs(iter(batches), "k")]
    assert sum(pieces, []) == values.tolist()
    assert all(a[-1] != b[0] for a, b in zip(pieces, pieces[1:]))


def test_lower_limits_are_refused(rows):
    with pytest.raises(ValueError):
        minhash_forest.near_duplicates(rows([(1, "a")], "doc_id int, text string"), percent=80)


def test_empty_table(rows):
    assert minhash_forest.near_duplicates(rows([], "doc_id int, text string")).collect() == []
