"""Every job with a reference SQL statement returns the same rows and columns as DuckDB."""

import os

import pytest

from hotspot_analytics.operators.reference import all_reference_sql
from hotspot_analytics.plans import jobs
from tests.compare import columns_of_duck, diff, duck, rows_of_duck, rows_of_spark

STATEMENTS = all_reference_sql()


def _check(spark, folder, name):
    con = duck(folder)
    sql = STATEMENTS[name]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns_of_duck(con, sql)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, folder, name):
    _check(spark, folder, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    if not os.path.exists(os.path.join(odd_folder, "payments.parquet")):
        pytest.skip("odd tables absent")
    _check(spark, odd_folder, name)
