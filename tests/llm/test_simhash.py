"""Fingerprints and groups against direct versions."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dimforge.llm import simhash


def direct_print(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints):
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(sorted(group), 2):
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                low = min(group[a], group[b])
                group[a] = group[b] = low
                changed = True
    return group


def test_fingerprints():
    texts = ["", "  ", "One", "one TWO", "a b c d e f a b c", "É é É", "x y z", "w " * 70000 + "end"]
    got = simhash.fingerprints(pa.array(texts), 3).to_numpy().view(np.uint64)
    assert got.tolist() == [direct_print(t) for t in texts]


def test_distances_tell_all_byte_values_apart():
    for family in range(simhash.BYTES):
        table = simhash.pivot_table(np.arange(256, dtype=np.uint64) << np.uint64(8 * family)).astype(int)
        own = table[:, 1 + 6 * family:7 + 6 * family] - table[:, :1]
        assert len({tuple(r) for r in own.tolist()}) == 256


def test_links_connect_all_prints_within_two_bits(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(25):  # a chain of small steps, and some larger ones
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 1, 2, 2, 3])))
            prints.add(at)
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"), 2).collect()
    group = {p: p for p in prints}
    pairs = [(r.src % (1 << 64), r.dst % (1 << 64)) for r in links]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert group == direct_groups(prints)


def test_groups_and_survivors(rows):
    base = " ".join(f"w{i * 7 % 101}" for i in range(400))
    data = [(5, base), (3, base), (9, base + " end"), (1, "something else entirely is said here"), (None, base), (7, None),
            (8, ""), (7, None), (4, "other words stand in this one, not those"), (None, None)]
    docs = rows([(i, t, "x") for i, t in data], "doc_id int, text string, fp string")
    out = simhash.near_duplicates(docs).collect()
    prints = [direct_print(t) for _, t in data]
    groups, lowest = direct_groups(prints), {}
    for (i, _), p in zip(data, prints):
        if i is not None:
            lowest[groups[p]] = min(lowest.get(groups[p], i), i)
    want = [(i, lowest[groups[p]]) for (i, _), p in zip(data, prints)]
    assert sorted(((r.doc_id, r.component_id) for r in out), key=str) == sorted(want, key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(lowest.values())


def test_more_than_two_bits_are_refused(rows):
    with pytest.raises(ValueError):
        simhash.near_links(rows([(1,)], "fp long"), 3)


def test_empty_table(rows):
    empty = rows([], "doc_id int, text string")
    assert simhash.near_duplicates(empty).collect() == [] == simhash.keep_one_per_group(empty).collect()
