"""Every job with a fixed result equals its DuckDB reference SQL over the same landing tables."""

import duckdb
import pytest

from tripmart.plans import jobs
from tripmart.plans.reference_sql import reference_jobs, reference_sql

from .helpers import assert_same_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("raw_trips", "landed_files", "previous_bronze"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, data_dir, folder, job):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, job)(spark, path)
    result = duck(path).execute(reference_sql(job))
    assert df.columns == [d[0] for d in result.description]
    assert_same_rows(df.collect(), result.fetchall())
