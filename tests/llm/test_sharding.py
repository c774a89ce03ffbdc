import random
import zlib
from collections import defaultdict

from dimforge.llm.sharding import differencing, shard_by_bytes


def test_differencing_balances_and_beats_greedy_on_the_classic_case():
    assert differencing([], 3) == []
    sums = [0, 0]
    for size, part in zip([8, 7, 6, 5, 4], differencing([8, 7, 6, 5, 4], 2)):
        sums[part] += size
    assert sorted(sums) == [14, 16]
    rng = random.Random(2)
    sizes, totals = [rng.randint(1, 10 ** 6) for _ in range(3000)], [0] * 8
    for size, part in zip(sizes, differencing(sizes, 8)):
        totals[part] += size
    assert max(totals) - min(totals) < 100


def test_shards(rows):
    rng = random.Random(4)
    texts = ["x" * rng.randint(0, 300) + str(i) for i in range(400)] + ["same text é"] * 60 + [None, "", None]
    data = [(i if i % 50 else None, t, "kept out") for i, t in enumerate(texts)]
    out = shard_by_bytes(rows(data, "doc_id int, text string, item string"), 4).collect()
    size = lambda t: len((t or "").encode()) + 1
    want = sorted(((i, size(t), zlib.crc32((t or "").encode())) for i, t, _ in data), key=str)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in out), key=str) == want
    totals, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in out:
        totals[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert max(totals.values()) - min(totals.values()) <= 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_text_larger_than_a_shard_stands_alone(rows):
    out = shard_by_bytes(rows([(i, "big" * 100) for i in range(50)] + [(100 + i, f"{i}") for i in range(9)],
                              "doc_id int, text string"), 3).collect()
    big = {r.shard for r in out if r.doc_id < 50}
    assert len(big) == 1 and big.isdisjoint(r.shard for r in out if r.doc_id >= 100)


def test_empty_table(rows):
    assert shard_by_bytes(rows([], "doc_id int, text string"), 8).collect() == []


def direct_differencing(sizes, parts):
    """The spread left by combining, again and again, the two most uneven partial partitions."""
    partial = [[size] + [0] * (parts - 1) for size in sizes]
    while len(partial) > 1:
        partial.sort(key=lambda p: max(p) - min(p))
        a, b = partial.pop(), partial.pop()
        partial.append([x + y for x, y in zip(sorted(a), sorted(b, reverse=True))])
    return max(partial[0]) - min(partial[0])


def test_differencing_equals_a_direct_version():
    rng = random.Random(6)
    for parts in (2, 3, 5):
        for _ in range(20):
            sizes = rng.sample(range(1, 10 ** 9), rng.randrange(parts, 40))  # without ties
            totals = [0] * parts
            for size, part in zip(sizes, differencing(sizes, parts)):
                totals[part] += size
            assert max(totals) - min(totals) == direct_differencing(sizes, parts)


def test_very_long_texts(rows):
    out = shard_by_bytes(rows([(1, "é" * 2_000_000), (2, "a" * 3_999_999), (3, "b")], "doc_id int, text string"), 2).collect()
    assert {r.doc_id: r.size for r in out} == {1: 4_000_001, 2: 4_000_000, 3: 2}
    assert len({r.shard for r in out if r.doc_id < 3}) == 2
