"""Each job that has DuckDB SQL beside it returns exactly what DuckDB computes from that SQL."""

from pathlib import Path

import pytest

from starcube.plans import jobs
from tests.compare import assert_same
from tests.conftest import data_root

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, table_set):
    data_dir = str(data_root() / table_set)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, (SQL_DIR / f"{name}.sql").read_text(), data_dir)
