"""Hours from a delivery's newest sale to its arrival, on made-up deliveries."""

import datetime as dt

from dimforge.model import STAGING_COLUMNS
from dimforge.plans.landing_loads import delivery_latency


def record(sale_date, fields=len(STAGING_COLUMNS)):
    values = [""] * fields
    values[STAGING_COLUMNS.index("sale_date")] = sale_date
    return ",".join(values)


def test_newest_valid_date_counts(spark):
    at = dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([(1, "f", "a", at, None), (2, "f", "a", at, 9), (3, "g", "a", at, None), (4, "h", None, at, None)],
                                  "delivery_id long, file_name string, sender string, arrived_at timestamp, declared_records long")
    records = spark.createDataFrame([
        (1, 0, record("1/3/2024")), (1, 1, record("1/1/2024")), (1, 1, record("1/1/2024")), (1, 2, record("2/30/2024")),
        (2, 1, record("1/4/2024")), (2, 2, record("1/9/2024", 49)), (3, 1, record("")), (9, 1, record("1/1/2024"))],
        "delivery_id long, record_no long, record string")
    got = {tuple(r) for r in delivery_latency(files, records).collect()}
    assert got == {("a", 3, 2, 24.0, -12.0, 60.0), (None, 1, 0, None, None, None)}
