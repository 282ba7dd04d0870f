"""Each job against its DuckDB statement over the same delivered tables."""

from pathlib import Path

import pytest

from compare import diff, duck_connection
from vitrina import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
STATEMENTS = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, data_dir, dataset, name):
    source = str(data_dir / dataset)
    got = [tuple(r) for r in getattr(jobs, name)(spark, source).collect()]
    want = duck_connection(source).execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    problem = diff(got, want)
    assert not problem, problem
