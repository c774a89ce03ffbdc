import pytest


@pytest.fixture()
def rows(spark):
    """Builds a DataFrame from tuples; the schema is a DDL string."""
    return lambda data, schema: spark.createDataFrame(data, schema)
