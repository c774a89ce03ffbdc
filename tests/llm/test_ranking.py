"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from dimforge.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def direct(docs, queries, top):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    length = sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for query in {q for q, _ in queries}:
        wanted = {t for q, text in queries if q == query for t in terms(text)}
        scores = []
        for i, bag in bags:
            size = 50 + 50 * sum(bag.values()) * len(bags) // length
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holding[t] + 1))) *
                        (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * size)) for t in wanted if t in bag)
            if score:
                scores.append((-score, i))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_same_as_scoring_all(rows, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 100)  # several blocks
    rng = random.Random(2)
    word = lambda: f"w{int(200 ** rng.random())}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(i + 1000, docs[i][1]) for i in range(60)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "É été W3,w3;w3"), (2004, "w5 " * 100_000)]
    queries = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 20])))) for i in range(25)]
    queries += [(30, None), (31, "W3 ÉTÉ été"), (32, "unheard of"), (33, "w1"), (33, "w7 w9")]
    got = ranking.rank_documents(rows([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                                 rows([(*q, 1) for q in queries], "item_id long, text string, rank int"), top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == direct(docs, queries, 7)


def test_repeated_documents_are_ranked_one_by_one(rows):
    docs = rows([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    got = ranking.rank_documents(docs, rows([("q", "a")], "item_id string, text string")).collect()
    assert [(r.rank, r.doc_id) for r in got] == [(1, 1), (2, 1)]


def test_empty_tables(rows):
    docs, queries = rows([(1, "a")], "doc_id long, text string"), rows([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), queries).collect() == []
    assert ranking.rank_documents(docs, queries.limit(0)).collect() == []
