"""Every job with a SQL statement of its result is compared with DuckDB on the same tables."""

import pytest

from ticketflow.plans import ingest, reporting, reports
from tests import oracle

NAMES = sorted(p.stem for p in oracle.SQL_DIR.glob("*.sql"))


def job(name):
    for module in (reports, reporting, ingest):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, tables, name):
    d = f"{data_dir}/{tables}"
    assert oracle.compare(job(name)(spark, d), d, oracle.oracle_sql(name)) is None
