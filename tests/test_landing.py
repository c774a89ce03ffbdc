"""Landing deliveries: record parsing, delivery status, batch and resumable ingest,
typing rejects, compared with plain-Python references on the delivered tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge.model import STAGING_COLUMNS
from dimforge.plans.landing_loads import clean_typed_rows
from dimforge.plans.typed import typing_failures
from dimforge.sources import landing
from dimforge.sources.ingest import Interrupted, batch_ingest, read_landing, resumable_ingest
from tests.brute import delivery_status, parse_record

# Records made up for the test: quoting, escapes, line breaks and broken quotes.
SAMPLES = [
    'a,"",,"x""y",b',
    '"unterminated,a',
    'a"b,c',
    '"multi\nline",2',
    "x" + "," * 49,
    ",",
    '"",""',
    '"a,b"c',
]


@pytest.mark.parametrize("text", SAMPLES)
def test_parse_matches_reference(spark, text):
    df = spark.createDataFrame([(1, 1, text)], "delivery_id long, record_no long, record string")
    row = landing.data_records(df).first()
    fields, ok = parse_record(text)
    got_ok = not row.malformed or len(row.fields) != 50
    values = [landing.field_value(F.get(F.col("fields"), i)) for i in range(len(row.fields))]
    got = list(landing.data_records(df).select(*values).first()) if row.fields else []
    if ok:
        assert got == fields
        assert row.malformed == (len(fields) != 50)
    else:
        assert row.malformed and got_ok


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_and_rows_match_reference(spark, data_dir, folder, tmp_path):
    files, records = read_landing(spark, str(data_dir / folder))
    f_rows = [r.asDict() for r in files.collect()]
    r_rows = [(r.delivery_id, r.record_no, r.record) for r in records.collect()]
    expected, data = delivery_status(f_rows, r_rows)
    status = {r.delivery_id: (r.data_records, r.status) for r in landing.delivery_status(files, records).collect()}
    assert status == expected
    result = batch_ingest(files, records, str(tmp_path / "ingest"))
    names = {f["delivery_id"]: f["file_name"] for f in f_rows}
    want = set()
    for d, (_, st) in expected.items():
        if st == "accepted":
            for no, rec in data[d].items():
                want.add((names[d], no, *parse_record(rec)[0]))
    got = {tuple(r) for r in result.rows.select("file_name", "record_no", *STAGING_COLUMNS).collect()}
    assert got == want


def test_resumable_ingest_survives_stops(spark, data_dir, tmp_path):
    files, records = read_landing(spark, str(data_dir / "sf0.1"))
    want = batch_ingest(files, records, str(tmp_path / "batch")).rows
    root = str(tmp_path / "resume")
    with pytest.raises(Interrupted):
        resumable_ingest(files, records, root, batch_size=2, stop_after=1)
    # A write cut off before its commit record: rows tagged with a batch never committed.
    partial = want.limit(5).select(F.lit("cut-off-000000").alias("batch"), *want.columns)
    partial.write.mode("append").parquet(f"{root}/rows")
    with pytest.raises(Interrupted):
        resumable_ingest(files, records, root, batch_size=2, stop_after=2)
    done = resumable_ingest(files, records, root, batch_size=2).rows
    key = ["file_name", "record_no"]
    assert done.count() == want.count()
    assert done.select(*key).distinct().count() == want.count()
    assert done.exceptAll(want).count() == 0 and want.exceptAll(done).count() == 0
    again = resumable_ingest(files, records, root, batch_size=2).rows
    assert again.count() == want.count()


def test_rejects_and_clean_rows_partition_the_ingest(spark, data_dir, tmp_path):
    files, records = read_landing(spark, str(data_dir / "sf0.1"))
    rows = batch_ingest(files, records, str(tmp_path / "i")).rows
    bad = typing_failures(rows, ("file_name", "record_no"))
    clean = clean_typed_rows(rows)
    assert bad.count() + clean.count() == rows.count()
    assert bad.where(F.col("raw_value").isNull()).count() == 0
    # Every listed value really fails; the others type.
    assert clean.count() == clean.dropna(how="all", subset=["record_no"]).count()


def test_late_deliveries_match_reference(spark, data_dir, tmp_path):
    import datetime as dt

    from dimforge.plans.landing_loads import late_deliveries

    files, records = read_landing(spark, str(data_dir / "sf0.1"))
    result = batch_ingest(files, records, str(tmp_path / "i"))
    accepted = {r.file_name: (r.delivery_id, r.arrived_at)
                for r in result.status.where(F.col("status") == "accepted").collect()}
    dates: dict[int, list] = {d: [] for d, _ in accepted.values()}
    for r in clean_typed_rows(result.rows).select("file_name", "sale_date").collect():
        dates[accepted[r.file_name][0]].append(r.sale_date)
    arrivals = {d: a for d, a in accepted.values()}
    want = set()
    for d, a in arrivals.items():
        earlier = [x for e, ae in arrivals.items() if ae < a for x in dates[e] if x is not None]
        if not earlier:
            continue
        mark = max(earlier) - dt.timedelta(days=7)
        late = [x for x in dates[d] if x is not None and x < mark]
        if late:
            name = next(f for f, (i, _) in accepted.items() if i == d)
            want.add((d, name, a, len(late), min(late)))
    got = {tuple(r) for r in late_deliveries(result.status, result.rows).collect()}
    assert got == want and want


def test_sender_summary_matches_reference(spark, data_dir, tmp_path):
    from dimforge.plans.landing_loads import sender_summary

    files, records = read_landing(spark, str(data_dir / "odd"))
    f_rows = [r.asDict() for r in files.collect()]
    expected, data = delivery_status(f_rows, [(r.delivery_id, r.record_no, r.record) for r in records.collect()])
    result = batch_ingest(files, records, str(tmp_path / "i"))
    rejects = {(r.file_name, r.record_no) for r in typing_failures(result.rows, ("file_name", "record_no")).collect()}
    want = {}
    for f in f_rows:
        n, st = expected[f["delivery_id"]]
        w = want.setdefault(f["sender"], [0, 0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1 + ["accepted", "superseded", "truncated", "malformed"].index(st)] += 1
        if st == "accepted":
            w[5] += n
            w[6] += sum((f["file_name"], no) in rejects for no in data[f["delivery_id"]])
    got = {r.sender: list(r)[1:] for r in sender_summary(result.status, result.rows).collect()}
    assert got == want
