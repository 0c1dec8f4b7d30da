"""Every job on tables that hold no rows (a day when nothing landed)."""

import inspect
import tempfile
from decimal import Decimal

import pytest

from claimkit import jobs
from claimkit.sources import tables

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
              and name not in ("raw_claims", "staged_claims", "clean"))


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    out = tempfile.mkdtemp(prefix="claimkit-empty-")
    for name in (tables.CLAIM_FEED, tables.CLAIM_FEED_LINES, tables.PROVINCE_ALIASES):
        tables.read_table(spark, small_dir, name).limit(0).write.parquet(tables.table_path(out, name))
    return out


# Jobs that give one row of totals: nothing counted, and these values NULL.
ONE_ROW = {
    "audit_staged": set(), "audit_clean": set(), "missing_value_profile": set(), "cardinality_customers": set(),
    "cardinality_policies": set(), "total_claim_amount": {0}, "distinct_customers": set(), "distinct_policies": set(),
    "clean_row_count": set(), "headline_kpis": {2}, "approved_claim_amount": {1}, "approval_rate": {2},
    "reporting_period_kpis": {4, 5, 6}, "claims_rollup": {1, 2, 4}}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name == "describe_clean_schema":
        assert len(rows) == 15
    elif name == "publish_report_tables":
        assert {r.table_name for r in rows if r.num_rows} <= set(ONE_ROW)
    elif name in ONE_ROW:
        assert len(rows) == 1
        assert all(v == 0 for v in rows[0] if isinstance(v, (int, float, Decimal)))
        assert {i for i, v in enumerate(rows[0]) if v is None} == ONE_ROW[name]
    else:
        assert rows == []
