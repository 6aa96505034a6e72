"""Each job with a reference SQL file returns what the SQL returns, on two table sets."""

import os

import pytest

from locusflow import jobs, sql
from tests.compare import diff, duckdb_rows

#: Jobs whose result is an estimate; compared with tolerances elsewhere.
APPROXIMATE = {"approx_distinct_loci_by_contig"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in sql.names() if n not in APPROXIMATE])
def test_job_matches_sql(spark, name, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    job = getattr(jobs, f"{name}_job")
    got = job(spark, tables_dir).collect()
    want = duckdb_rows(sql.load(name), tables_dir)
    assert not diff(got, want), diff(got, want)
