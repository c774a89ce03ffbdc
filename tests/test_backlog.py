"""Many small deliveries waiting at once, made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.model import LANDING_FILES_SCHEMA, STAGING_COLUMNS
from dimforge.sources.ingest import committed

WAITING = 20


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("backlog"))
    files = [(i, f"export {i}.csv", "shop", dt.datetime(2024, 1, 1, i), 1) for i in range(WAITING)]
    spark.createDataFrame(files, LANDING_FILES_SCHEMA).write.parquet(f"{folder}/landing_files.parquet")
    record = "," * (len(STAGING_COLUMNS) - 1)
    spark.createDataFrame([(i, 1, f"{i}{record}") for i in range(WAITING)], "delivery_id bigint, record_no bigint, record string").write.parquet(
        f"{folder}/landing_records.parquet")
    return folder


def test_ingest_commits_waiting_deliveries_together(spark, source):
    assert jobs.ingest_resume_after_stop(spark, source).count() == WAITING
    commits = committed(spark, jobs.landing_root(spark, source, "ingest-resumable"))
    assert commits.count() == WAITING and commits.select("batch").distinct().count() == 1


def test_waiting_deliveries_share_a_manifest(spark, source):
    held = lambda folder: [r.n for r in spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert held(f"{jobs.landing_zone(spark, source)}/manifests") == [WAITING]
    assert held(jobs.manifests(spark, source, 1)) == [1] * WAITING
