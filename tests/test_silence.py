"""Alerts on silent senders, on deliveries made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from dimforge.model import LANDING_FILES_SCHEMA
from dimforge.streaming import silence

START, WEEK = dt.datetime(2024, 1, 1, 8), dt.timedelta(days=7)


def land(spark, folder, deliveries):
    """One manifest per (sender, arrival), in order of arrival."""
    rows = [(i, f"f{i}", sender, at, 1) for i, (sender, at) in enumerate(deliveries)]
    spark.createDataFrame(rows, LANDING_FILES_SCHEMA).coalesce(1).write.mode("append").option(
        "maxRecordsPerFile", 1).parquet(folder)


def expected(deliveries):
    clock, out = max(at for _, at in deliveries), set()
    for sender in {s for s, _ in deliveries}:
        own = sorted(at for s, at in deliveries if s == sender)
        for at in set(own):
            following = min((a for a in own if a > at), default=clock)
            if following > at + WEEK:
                out.add((sender, at, at + WEEK, sum(a <= at for a in own)))
    return out


def test_every_silence_is_reported_once_however_the_stream_is_cut(spark, scratch):
    pick = random.Random(5)
    deliveries, at = [], START
    for _ in range(40):
        at += pick.choice([dt.timedelta(0), dt.timedelta(days=1), dt.timedelta(days=3), dt.timedelta(hours=30, microseconds=1)])
        deliveries.append((pick.choice("aaaabbc"), at))
    # Exactly seven days are no silence, a microsecond more is one.
    deliveries += [("d", at), ("e", at), ("d", at + WEEK), ("e", at + WEEK + dt.timedelta(microseconds=1))]
    paths = [f"{scratch}/{p}" for p in ("manifests", "out", "checkpoint")]
    for part in (deliveries[:17], deliveries[17:]):
        land(spark, paths[0], part)
        silence.watch(spark, *paths, files_per_trigger=5)
    want = expected(deliveries)
    assert ("e", at, at + WEEK, 1) in want and not any(s == "d" for s, *_ in want)
    got = lambda: sorted(map(tuple, silence.alerts(spark, paths[1]).collect()))
    assert got() == sorted(want)
    # As if the last batch had been stopped after writing its output: it is repeated.
    last = max((p for p in Path(paths[2], "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for p in (last, last.with_name(f".{last.name}.crc")):
        p.unlink(missing_ok=True)
    silence.watch(spark, *paths, files_per_trigger=5)
    assert got() == sorted(want)


def test_a_silence_is_reported_while_it_lasts(spark, scratch):
    paths = [f"{scratch}/{p}" for p in ("manifests", "out", "checkpoint")]
    assert silence.alerts(spark, paths[1]).count() == 0
    land(spark, paths[0], [("a", START), ("b", START + 2 * WEEK)])
    silence.watch(spark, *paths)
    assert [tuple(r) for r in silence.alerts(spark, paths[1]).collect()] == [("a", START, START + WEEK, 1)]
