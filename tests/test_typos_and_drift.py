"""Similar names and changed columns, compared with plain Python over the same small rows."""

import random
from itertools import combinations

from dimforge.model import STAGING_COLUMNS
from dimforge.operators.typos import similar_names
from dimforge.plans.landing_loads import column_drift


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_are_all_found(spark):
    rng = random.Random(8)
    names = {None, "", "a", "ab", "four", "fours", "Élan pets"}
    for _ in range(60):
        name = "".join(rng.choices("abé ", k=rng.choice([4, 5, 8, 9, 10, 14])))
        names.add(name)
        for _ in range(3):
            letters = list(name)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "a"])
            names.add("".join(letters) or "z")
    want = set()
    for a, b in combinations(sorted(names - {None}), 2):
        d = distance(a, b)
        if d <= 2 and 5 * d <= max(len(a), len(b)):
            want.add((a, b, d))
    table = spark.createDataFrame([(n,) for n in names] * 2, "name string")
    got = [tuple(r) for r in similar_names(table).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_column_drift(spark):
    fields = ", ".join(f"`{c}` string" for c in STAGING_COLUMNS)
    row = lambda *first: (*first, *["same"] * (50 - len(first)))
    staged = spark.createDataFrame([row("1", "x"), row("2", ""), row(None, "y"), row("3", None)], fields)
    new = spark.createDataFrame([("f", *row("1", "")), ("f", *row("1", None)), ("f", *row("01", "")), ("g", *row("3", "X"))],
                                f"file_name string, {fields}")
    deliveries = spark.createDataFrame([(7, "f"), (8, "g"), (9, "unseen")], "delivery_id bigint, file_name string")
    got = {(r.delivery_id, r.column_name): tuple(r)[2:] for r in column_drift(new, deliveries, staged).collect()}
    assert len(got) == 100
    a, b, c = STAGING_COLUMNS[:3]
    assert got[7, a] == (3, 0, 0.25, 1 / 3) and got[7, b] == (3, 1, 0.5, None) and got[7, c] == (3, 0, 0, 0)
    assert got[8, a] == (1, 0, 0.25, 0) and got[8, b] == (1, 0, 0.5, 1)
    alone = column_drift(new, deliveries, staged.limit(0)).where("delivery_id = 8").first()
    assert (alone.staged_empty_share, alone.new_share) == (None, 1)


def test_column_drift_takes_the_history_apart_only_once(spark):
    fields = ", ".join(f"`{c}` string" for c in STAGING_COLUMNS)
    rows = spark.createDataFrame([("f", *["x"] * 50)], f"file_name string, {fields}")
    deliveries = spark.createDataFrame([(7, "f")], "delivery_id bigint, file_name string")
    plan = column_drift(rows, deliveries, rows.drop("file_name"))._jdf.queryExecution().optimizedPlan().toString()
    # One for the deliveries, one for the history.
    assert sum(line.lstrip(" :+-").startswith(("Expand", "Generate")) for line in plan.splitlines()) == 2
