"""Removal of repeated passages against a direct version."""

import random
import re

import pyarrow as pa

from dimforge.llm.linededup import remove_repeated_lines, window_hashes, without_windows

A = "The first line of a shared passage has some words. A second line follows it at once! Is a third line enough?"
B = "Here is another line with its own words. It goes on for a while longer. Then it ends."
OWN = ["Nothing else says this. It stays here. So it does.", "Quite another text stands here.\nIt has lines.\n\nFour of them.\nReally."]


def line_spans(text):
    end = r"(?=[ \t\v\f\r]*\n|[ \t\n\v\f\r]*\Z|(?<=[.!?])[ \t\v\f\r])"
    return [m.span() for m in re.finditer(r"[^ \t\n\v\f\r][^\n]*?" + end, text)]


def direct(rows, least):
    last = 1 << 62
    at = lambda i: last if i is None else i
    windows = lambda t: [tuple(t[a:b] for a, b in s[i:i + 3]) for s in [line_spans(t)] for i in range(len(s) - 2)]
    first = {}
    for i, text in rows:
        for w in windows(text or ""):
            first[w] = min(first.get(w, last), at(i))
    out = []
    for i, text in rows:
        if text is not None:
            spans, seen = line_spans(text), set()
            covered = [False] * len(spans)
            for k, w in enumerate(windows(text)):
                if w in seen or first[w] != at(i):
                    covered[k:k + 3] = [True] * 3
                seen.add(w)
            new, done, k = "", 0, 0
            while k < len(spans):
                j = k
                while j < len(spans) and covered[j]:
                    j += 1
                if j > k:
                    begin, end = spans[k][0], spans[j][0] if j < len(spans) else len(text)
                    if len(text[begin:end].split()) >= least:
                        new, done = new + text[done:begin], end
                k = max(j, k + 1)
            text = new + text[done:]
        out.append((i, text))
    return out


def test_equals_the_direct_version(rows):
    data = [(1, f"{A} {OWN[0]}"), (2, f"{OWN[1]} {A}"), (3, A), (3, B + "\n" + A), (4, None), (5, ""), (6, " \n "),
            (7, f"{B}\n\n{B}"), (None, f"{A}\n{B}"), (None, A), (8, "x. " * 3000), (1, f"{A} {OWN[0]}"), (9, "é ß. . ü! ?")]
    docs = rows([(i, t, "kept", i) for i, t in data], "doc_id int, text string, h string, _repeated int")
    for least in (1, 20):
        out = remove_repeated_lines(docs, min_run_words=least)
        assert out.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(direct(data, least), key=str)
        assert {r.h for r in out.collect()} == {"kept"}


def test_passage_stays_only_in_the_smallest_id(rows):
    out = remove_repeated_lines(rows([(2, f"Own text here. {A}"), (1, A), (3, A)], "doc_id int, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: A, 2: "Own text here. ", 3: ""}


def test_empty_table(rows):
    assert remove_repeated_lines(rows([], "doc_id int, text string")).collect() == []


def made_up(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_fifty_repeated_words_go_without_any_sentence_end():
    rng = random.Random(1)
    for _ in range(40):
        shared, before, after = made_up(rng, 50), made_up(rng, 70), made_up(rng, 70)
        first, second = f"{made_up(rng, 30)} {shared} {made_up(rng, 30)}", f"{before} {shared} {after}"
        texts = pa.array([first, second])
        windows = window_hashes(texts).to_pylist()
        both = {w["h"] for w in windows[0]} & {w["h"] for w in windows[1]}
        assert both
        kept = without_windows(texts, pa.array([[], list(both)], pa.list_(pa.int64()))).to_pylist()
        assert kept[0] == first and kept[1].startswith(before) and kept[1].endswith(after)
        assert len(kept[1].split()) <= 140 + 50 - 27


def test_passages_without_spaces_go(rows):
    rng = random.Random(2)
    for low, high, n, stop in ((0x4E00, 0x9000, 60, "。"), (0x3041, 0x3090, 60, ""), (0x0E01, 0x0E2E, 400, "")):
        text = lambda n: "".join(chr(rng.randrange(low, high)) for _ in range(n))
        shared = text(n) + stop + text(n)
        own = [text(15) + "。" for _ in range(4)]
        data = [(1, own[0] + shared + own[1]), (2, own[2] + shared + own[3])]
        out = dict(remove_repeated_lines(rows(data, "doc_id int, text string")).collect())
        assert out[1] == data[0][1]
        assert out[2].startswith(own[2]) and out[2].endswith(own[3]) and len(out[2]) < len(data[1][1]) - n
