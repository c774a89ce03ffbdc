"""Quality counts against a direct count, and the guarantee behind the cutoffs."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from dimforge.llm import quality

TEXTS = ["", " \n\t", "one", "a b c a b c", "x\nx\n\nx y\nx y", "é#ß $5 <b>\n\n|", "w " * 5000, "a\x0bb\x0cc\rd",
         "to be or not to be or not to be", "x\n \n \nx", " wide space a b"]


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"),
            len(re.findall("[A-Z]", text)), repeated, len(covered)]


def test_counts_equal_a_direct_count():
    got = quality.count_text(pa.array(TEXTS + [None])).to_pylist()
    assert [list(g.values()) for g in got] == [direct(t) for t in TEXTS + [""]]


@pytest.mark.parametrize("k,n,rate", [(0, 10, 0.1), (3, 20, 0.2), (15, 20, 0.5), (50, 1000, 0.05), (9, 10, 0.9), (5, 5, 0.3)])
def test_binomial_tail_is_exact(k, n, rate):
    want = sum(math.comb(n, i) * rate ** i * (1 - rate) ** (n - i) for i in range(k + 1))
    assert quality.binomial_tail(k, n, rate) == pytest.approx(want)


def test_cutoffs_reject_junk_and_need_enough_good_documents(rows):
    clean = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"w{i}###" for i in range(60))
    docs, labels = [], []
    for i in range(1200):
        bad = i % 6 == 0
        docs.append((i, junk if bad else clean, "en", "left as it is"))
        labels.append((i, int(not bad)))
    docs += [(5000, junk, "fr", None), (5001, clean, None, None), (None, None, None, None), (5002, "short", "en", None)]
    labels += [(5000, 0), (5001, 1), (None, 1), (3, None)]
    out = quality.rate_documents(rows(docs, "doc_id int, text string, lang string, n_words string"),
                                 rows(labels, "doc_id int, quality int")).collect()
    kept = {r.doc_id: r.kept for r in out}
    assert len(out) == len(docs)
    assert all(kept[i] == bool(i % 6) for i in range(1200))
    assert kept[5000] and kept[5001]  # too few labelled documents for a cutoff there
    assert not kept[None] and not kept[5002]


def test_empty_tables(rows):
    out = quality.rate_documents(rows([], "doc_id int, text string, lang string"), rows([], "doc_id int, quality int"))
    assert out.collect() == []
