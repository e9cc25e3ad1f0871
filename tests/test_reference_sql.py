"""Each batch job equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from cardsentry.plans import batch
from cardsentry.plans.reference_sql import REFERENCE_SQL
from cardsentry.sources.tables import TABLES
from tests.frames import duck_connection, duck_rows, spark_rows

JOBS = {name: getattr(batch, name) for name in REFERENCE_SQL}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables_dir, name):
    df = JOBS[name](spark, tables_dir)
    got = spark_rows(df)
    con = duck_connection(tables_dir, TABLES)
    want = duck_rows(con, REFERENCE_SQL[name], df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{name}: first differences {diff[:3]}"
