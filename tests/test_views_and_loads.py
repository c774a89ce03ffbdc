"""Named access to the warehouse, a blocking audit, and loads that never overwrite."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.functions.columns import lenient_decimal, lenient_integer
from dimforge.operators.quality import audit_counts
from dimforge.plans import dimensions, lookups
from dimforge.plans.catalog import create_warehouse, insert_select
from dimforge.plans.learning import weekly_revenue_forecast
from dimforge.plans.warehouse import AuditFailed, Published, read_current, refresh
from dimforge.sources import landing


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


def test_report_in_plain_sql(spark, source):
    columns = jobs.warehouse_sql_views(spark, source).collect()
    assert len({r.view_name for r in columns}) == 10
    got = spark.sql("""SELECT p.category, SUM(f.total_price) AS revenue FROM fact_sales f JOIN dim_product p USING (product_id)
                       GROUP BY p.category ORDER BY revenue DESC NULLS LAST, category LIMIT 1""").first()
    want = jobs.top_categories_by_revenue(spark, source).first()
    assert tuple(got) == tuple(want)[:2]
    filled = {(r.view_name, r.column_name): r.filled for r in columns}
    assert filled["fact_sales", "sale_id"] == spark.table("v_mock_data_norm").count()


def test_a_price_too_large_for_the_warehouse_can_be_typed(spark, source, tmp_path):
    staged = spark.read.parquet(f"{source}/sale_rows.parquet").limit(50)
    staged.withColumn("product_price", F.lit("99999999999")).write.parquet(f"{tmp_path}/sale_rows.parquet")
    assert {int(r.product_price) for r in jobs.typed_staging(spark, str(tmp_path)).collect()} == {99999999999}
    assert jobs.typed_numeric_profile(spark, str(tmp_path)).count() > 0
    with pytest.raises(Exception, match="(?i)decimal|overflow|NUMERIC_VALUE_OUT_OF_RANGE"):
        jobs.warehouse_refresh(spark, str(tmp_path)).count()


def test_a_violation_stops_the_refresh(spark, source, tmp_path, monkeypatch):
    rows = jobs.staging(spark, source).limit(200)
    first = refresh(spark, rows, str(tmp_path))
    # Numbers every store 1.
    monkeypatch.setattr(dimensions, "dim_store", lambda typed: dimensions.store_candidates(typed).select(
        F.lit(1).cast("bigint").alias("store_id"), "*").select(*first.tables["dim_store"].columns))
    with pytest.raises(AuditFailed, match="dim_store"):
        refresh(spark, rows, str(tmp_path))
    assert read_current(spark, str(tmp_path)).version == first.version


@pytest.mark.parametrize("key", lookups.KEYS)
def test_a_lookup_reads_few_row_groups(spark, data_dir, tmp_path, key):
    published = jobs.published_warehouse(spark, str(data_dir / "sf0.1"))
    published = Published(str(tmp_path), published.version, published.tables)
    lookups.write_lookups(spark, published, row_group_bytes=4096)
    value = published.tables["fact_sales"].where(F.col(key).isNotNull()).groupBy(key).count().orderBy("count", key).first()[key]
    found = lookups.sales_with(spark, published, key, value)
    want = published.tables["fact_sales"].where(F.col(key) == value)
    assert found.exceptAll(want).count() == 0 and want.count() == found.count() > 0
    groups = [g for p in (tmp_path / "lookups").rglob(f"{key}/*/*.parquet") for g in _ranges(p, key)]
    assert len(groups) > 20 and sum(low <= value <= high for low, high in groups) <= 2


def _ranges(path, column):
    meta = pq.ParquetFile(path).metadata
    at = meta.schema.to_arrow_schema().get_field_index(column)
    return [(s.min, s.max) for s in (meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups))]


def test_one_date_reads_one_year(spark, source):
    jobs.warehouse_sql_views(spark, source)
    plan = spark.sql("SELECT * FROM fact_sales WHERE sale_date_key = 20220105")._jdf.queryExecution().toString()
    assert "sale_year#" in plan.split("PartitionFilters: [")[1].split("]")[0] and "2022" in plan.split("PartitionFilters: [")[1]


def test_real_violations_are_counted(spark, source):
    tables = dict(jobs.tables(spark, source))
    assert not any(r.violations for r in audit_counts(tables))
    tables["dim_store"] = tables["dim_store"].unionByName(tables["dim_store"].limit(1))
    tables["dim_seller"] = tables["dim_seller"].limit(0)
    tables["fact_sales"] = tables["fact_sales"].withColumn("loaded_at", F.lit(None).cast("timestamp"))
    broken = {(r.kind, r.table_name) for r in audit_counts(tables) if r.violations}
    assert {("primary", "dim_store"), ("foreign", "fact_sales"), ("not_null", "fact_sales")} <= broken


def test_staging_table_can_be_loaded_again(spark, source):
    first = jobs.staging_table(spark, source)
    rows = first.count()
    again = jobs.staging_table(spark, source)
    assert again.count() == rows and first.count() == rows


def test_earlier_ingest_results_stay_readable(spark, source):
    jobs.csv_batch_ingest(spark, source)
    opened = jobs.typed_landing_rows(spark, source)
    jobs.csv_batch_ingest(spark, source)
    assert opened.count() == jobs.typed_landing_rows(spark, source).count()


def test_any_bad_value_stops_the_typed_rows(spark, source, tmp_path):
    rows = spark.read.parquet(f"{source}/sale_rows.parquet").limit(50)
    rows.withColumn("product_reviews", F.lit("2.0")).write.parquet(f"{tmp_path}/sale_rows.parquet")
    with pytest.raises(Exception, match="product_reviews"):
        jobs.typed_staging(spark, str(tmp_path)).count()


def test_numbers_are_plain_digits_with_spaces(spark):
    # Made-up spellings: a tab, a line break and Arabic-Indic digits are refused.
    df = spark.createDataFrame([(" +012 ",), ("12\t",), ("12\n",), ("١٢",), ("1.5",), (" -1.5e2",), (".",)], "v string")
    got = df.select(lenient_integer("v"), lenient_decimal("v").cast("double")).collect()
    assert [tuple(r) for r in got] == [(12, 12.0), (None, None), (None, None), (None, None), (None, 1.5), (None, -150.0), (None, None)]


def test_quotes_may_close_within_a_field(spark):
    df = spark.createDataFrame([('a"b,"c,"say ""hi""",,"",x""y',)], "r string")
    raw = landing.split_fields(F.col("r"))
    row = df.select(F.transform(raw, landing.field_value).alias("f"), F.col("r").rlike(landing.RECORD).alias("ok")).first()
    assert row.ok and row.f == ["ab,c", 'say "hi"', None, "", "xy"]


def test_an_omitted_load_time_gets_its_default(spark, tmp_path):
    create_warehouse(spark, "dimforge_test_defaults", str(tmp_path / "wh"))
    insert_select(spark.range(1).select(F.lit(1).alias("sale_id")), "dimforge_test_defaults.fact_sales")
    assert spark.table("dimforge_test_defaults.fact_sales").first().loaded_at is not None


def test_forecast_uses_all_sales_and_products_without_category(spark):
    week = lambda i: (F.date_format(F.date_add(F.lit("2021-01-04").cast("date"), i * 7), "yyyyMMdd")).cast("int")
    weeks = spark.range(60).select(F.col("id").cast("int").alias("i"))
    facts = weeks.select(week(F.col("i")).alias("sale_date_key"), F.lit(1).alias("product_id"),
                         (100 + 10 * F.col("i")).cast("decimal(12,2)").alias("total_price"))
    products = spark.createDataFrame([(1, None)], "product_id int, category string")
    out = weekly_revenue_forecast({"fact_sales": facts, "dim_product": products}).orderBy("week_start").collect()
    assert [float(r.forecast_revenue) for r in out] == [700.0, 710.0, 720.0, 730.0]
