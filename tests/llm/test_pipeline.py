"""The corpus pipeline on small tables made up for the test."""

import random

import corpus_pipeline

WORDS = ["river", "stone", "cloud", "paper", "window", "garden", "silver", "market", "winter", "letter", "music", "harbor"]


def test_stages_take_effect(rows, spark, scratch):
    rng = random.Random(1)
    text = lambda n: ". ".join(" ".join(rng.choices(WORDS, k=8)) + str(rng.random()) for _ in range(n)) + "."
    docs = [[i, text(12), "en", "s", 0] for i in range(300)]
    for i in range(0, 300, 4):
        docs[i][1] += " blarghish"
    passage, item = text(9), " ".join(rng.choices(WORDS, k=30))
    docs[21][1] += " " + passage
    docs[22][1] += " " + passage
    docs[33][1] = f"{item}. {text(2)}"
    copied = docs[41][1]
    docs += [[301, copied, "en", "s", 0], [302, None, None, None, None], [303, "", "en", "s", 0]]
    rows([tuple(d) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    rows([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # Document 301 is a copy: line dedup empties it, and of the empty ones the first stays.
    assert set(out) == {i for i in range(300) if i % 4} - {33} | {301}
    assert passage in out[21].decoded and passage not in out[22].decoded
    assert out[41].decoded == copied and out[301].decoded == ""
    assert all(r.n_tokens == len(r.ids) for r in out.values())


def test_odd_tables(rows, spark, scratch):
    """An empty corpus, then one with a very long text and columns that share names with marks."""
    rows([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows([(None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string, toxicity string, benchmark int, fp int"
    docs = [(i, f"{'blarghish' if i % 2 else 'fine'} day number {i} in the {WORDS[i % 12]}", "own", 1, 2) for i in range(40)]
    long = " ".join(f"w{i}" for i in range(200_000))
    for name, data, kept in [("none", [], 0), ("some", docs + [(50, long, "own", 1, 2)], 21)]:
        found = rows(data, schema)
        for stage, apply in corpus_pipeline.STAGES[:-1]:
            after = apply(spark, found, scratch)
            assert after.columns == found.columns, stage
            found = after
        assert corpus_pipeline.STAGES[-1][1](spark, found, scratch).count() == kept
        assert {tuple(r)[2:] for r in found.collect()} == ({("own", 1, 2)} if kept else set())
