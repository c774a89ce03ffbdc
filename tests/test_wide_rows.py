"""Work on whole staging rows, which are too wide to be moved around lightly."""

from __future__ import annotations

import re

from dimforge.model import STAGING_COLUMNS
from dimforge.plans.profiles import source_duplicate_rows
from dimforge.plans.warehouse import spread
from dimforge.sources.staging import staged_literal_rows


def test_rows_are_only_spread_when_most_cores_would_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = lambda n: spread(spark.range(0, 100, 1, n)).rdd.getNumPartitions()
    assert parts(1) == cores and parts(cores - 1) == cores - 1


def test_repeated_rows_are_counted_by_digest(spark):
    blank = [None] * (len(STAGING_COLUMNS) - 3)
    rows = [("a", "b", None), ("ab", None, None), ("ab", "", None), ("a", None, "b"), ("a1:b", None, None), (None, "ab", None)]
    got = source_duplicate_rows(staged_literal_rows(spark, [[*r, *blank] for r in rows + rows[:2] + rows[:1]]))
    assert tuple(got.first()) == (9, 6, 2, 3)
    keys = re.findall(r"Aggregate \[([^\]]*)\], \[", got._jdf.queryExecution().optimizedPlan().toString())
    assert keys and all("," not in k for k in keys)
