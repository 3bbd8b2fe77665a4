"""Every batch job against its DuckDB statement, on the regular tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from tests.helpers import assert_same_rows, rows_of_duckdb, rows_of_spark
from ticksmith.plans import batch
from ticksmith.plans.batch_sql import BATCH_SQL

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(BATCH_SQL))
def test_job_matches_sql(spark, data_root, dataset, name):
    base = f"{data_root}/{dataset}"
    job = getattr(batch, name)
    df = job(spark, base)
    want = rows_of_duckdb(BATCH_SQL[name], base)
    got = rows_of_spark(df.select(*df.columns))
    assert_same_rows(got, want)
