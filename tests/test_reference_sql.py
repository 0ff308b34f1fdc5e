"""Each job equals its independent SQL statement on whole tables."""

import pytest

from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir
from transitlens.plans import jobs
from transitlens.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(root, REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)
