"""Marked passages against a direct search."""

import random
import re
import tracemalloc

import pyarrow as pa

import dimforge.llm.decontamination as dc

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = random.Random(6)


def words(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def direct(docs, items):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    out = []
    for i, text in docs:
        w, covered, found = words(text), set(), set()
        for length in {len(x) for x in windows}:
            for k in range(len(w) - length + 1):
                if hit := windows.get(tuple(w[k:k + length])):
                    covered |= set(range(k, k + length))
                    found |= hit
        out.append((i, len(w), len(covered), sorted(str(x) for x in found - {None})))
    return out


def case():
    vocabulary = ["é1", "be", "Go", "ça", "Ü", "no", "x9"]
    say = lambda n: " ".join(RNG.choices(vocabulary, k=n))
    items = [(i, say(20)) for i in range(12)] + [(10, "short Item"), (11, None), (None, say(15)), (12, "..."), (3, "short item")]
    docs = [(i, say(5) + ", " + (items[i % 13][1] or "").upper().replace("É", "é").replace("Ç", "ç") + "! " + say(i)) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "a SHORT-item!"), (42, "a SHORT-item!"), (None, "short"), (43, "plain " * 60_000 + "short item")]
    return docs, items


def compare(rows):
    docs, items = case()
    marked = dc.mark_benchmark_passages(rows([(*d, 1) for d in docs], "doc_id int, text string, benchmark int"),
                                        rows(items, "item_id int, text string"))
    got = marked.select("doc_id", "benchmark.n_words", dc.hit_words().alias("n_hit"), "benchmark.items").collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(direct(docs, items), key=str)


def test_equals_a_direct_search(rows):
    compare(rows)


def test_blocks_give_the_same_marks(rows, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_BYTES", 400)
    compare(rows)


def test_removal(rows):
    docs = rows([(1, "Keep this. The quick answer is forty two! And this."), (2, "clean"), (3, None),
                 (4, "the quick answer is forty two " + "w " * 500)], "doc_id int, text string")
    items = rows([(1, "the quick answer is forty-two")], "item_id int, text string")
    assert sorted(r.doc_id for r in dc.remove_contaminated(docs, items).collect()) == [2, 3, 4]
    texts = {r.doc_id: r.text for r in dc.remove_contaminated(docs, items, spans_only=True).collect()}
    assert texts[1] == "Keep this. ! And this." and texts[2] == "clean" and texts[3] is None
    assert dc.remove_contaminated(docs, items.limit(0)).count() == 4


def test_own_columns_stay(rows):
    docs = rows([(1, "a b", "own")], "doc_id int, text string, benchmark string")
    assert dc.remove_contaminated(docs, rows([(1, "c")], "item_id int, text string")).collect() == docs.collect()
    assert dc.mark_benchmark_passages(docs.limit(0), rows([(1, "c")], "item_id int, text string")).collect() == []


def test_shared_wording_takes_little_memory():
    """Items that open alike, and a text that repeats the opening very often."""
    opening = " ".join(f"w{i}" for i in range(40))
    items = pa.array([f"{opening} item number {i}" for i in range(20_000)])
    text = pa.array([f"{opening} x " * 1000])
    none = pa.array([{"n_words": 0, "spans": [], "items": []}])
    index = dc.BenchmarkIndex(map(str, range(20_000)), items)
    tracemalloc.start()
    marks = dc.mark_texts(text, none, index)[0].as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(marks["items"]) == 20_000 and len(marks["spans"]) == 1000
    assert peak < 100 << 20
