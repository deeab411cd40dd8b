"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

import datetime as dt

import pytest

from storeboard import jobs
from storeboard.plans import reference_sql
from tests.compare import assert_same, duck

AS_OF = dt.date(2026, 6, 20)
NAMES = [n for n in reference_sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(jobs, name)(spark, root, as_of=AS_OF)
    want = duck(root, reference_sql.reference_sql(name, AS_OF))
    if name == "feed_envelope":
        got = got.drop("batch")
        want = type(want)([c for c in want.columns if c != "batch"], [r[1:] for r in want.rows])
    assert_same(got, want, json_cols=tuple(c for c in got.columns if c in ("value_json", "document")))
