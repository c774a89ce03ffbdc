"""The texts and their marks are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from dimforge.llm import toxicity

RNG = random.Random(8)
NEUTRAL = [f"{a}{b}" for a in ("ta", "mo", "ri", "ke", "su", "lo") for b in ("n", "rel", "dis", "vek", "mi", "gosh")]
INSULTS = ["blarghish", "blargher", "zonkface", "zonkhead"]


def sentence(toxic, group=""):
    words = RNG.choices(NEUTRAL, k=30) + [group] + ([RNG.choice(INSULTS)] if toxic else [])
    RNG.shuffle(words)
    return " ".join(words).capitalize() + "."


def labelled(n):
    """A group is named in most toxic texts and in few others, so its name looks telling."""
    marks = [i % 5 == 0 for i in range(n)]
    return [sentence(m, "muslim" if RNG.random() < (0.7 if m else 0.05) else "") for m in marks], marks


def test_held_out_accuracy_and_neutral_mentions(rows):
    texts, marks = labelled(1000)
    docs = rows([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "x", 0.5)], "doc_id int, text string, toxicity double")
    labels = rows([(i, int(m)) for i, m in enumerate(marks)] + [(None, 1), (3, None), (9999, 1)], "doc_id int, toxic int")
    model = toxicity.train(docs, labels)
    new, truth = labelled(400)
    scores = model.score(pa.array(new)).to_pylist()
    assert sum((s >= 0.5) == t for s, t in zip(scores, truth)) >= 390
    neutral = sentence(False)
    plain, named, swapped = model.score(pa.array([neutral, neutral + " muslim", neutral + " buddhist"])).to_pylist()
    assert named < 0.5 and abs(named - swapped) < 0.05
    out = toxicity.score_texts(docs, model)
    assert out.columns == docs.columns and out.where("toxicity between 0 and 1").count() == 1001


def test_sample_bound_and_odd_texts(rows):
    texts, marks = labelled(60)
    docs = rows(list(enumerate(texts + [None, "", "É" * 100_000])), "doc_id int, text string")
    labels = rows([(i, int(m)) for i, m in enumerate(marks)], "doc_id int, toxic int")
    for model in (toxicity.train(docs, labels, sample=40), toxicity.train(docs, labels.limit(0))):
        assert toxicity.score_texts(docs, model).where("toxicity < 0.5 and doc_id >= 60").count() == 3


def test_stems_of_a_group_do_not_take_up_what_its_name_may_not():
    """Insults are varied and rare, so the name of the group is the best sign of a toxic text."""
    rng = random.Random(5)
    texts, marks = [], [i % 5 == 0 for i in range(2000)]
    for toxic in marks:
        words = rng.choices(NEUTRAL, k=30)
        words += ["muslim"] * (rng.random() < (0.7 if toxic else 0.02)) + [f"{rng.randrange(10 ** 6)}zonk"] * toxic
        texts.append(" ".join(words))
    model = toxicity.fit(toxicity.distinct_features(pa.array(texts)), np.array(marks))
    neutral = " ".join(rng.choices(NEUTRAL, k=30))
    plain, named, swapped = model.score(pa.array([neutral, neutral + " muslim", neutral + " christian"])).to_pylist()
    assert named < 0.5 and abs(named - swapped) < 0.05
