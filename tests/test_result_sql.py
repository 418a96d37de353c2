"""Every job that has a SQL statement of its result agrees with it, on the small tables and the odd ones."""

from __future__ import annotations

import pytest

from footreach.plans import clusters, extract, profile, result_sql, result_sql_names, registers, responses, walking
from footreach.streaming import responses_stream
from tests.helpers import diff, duck_over

MODULES = [registers, extract, profile, clusters, responses, walking, responses_stream]


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_job_matches_sql(spark, data_dir, folder, name):
    base = str(data_dir / folder)
    df = job(name)(spark, base)
    rows = df.collect()
    duck = duck_over(base).execute(result_sql(name)).fetchall()
    assert diff(rows, duck, df.columns) is None, diff(rows, duck, df.columns)
