"""Forecasts and expected costs: laws that hold on any data, and rows made up
so that the right result is known."""

from decimal import Decimal

import pytest

from claimkit import duckdb_sql as S
from claimkit import jobs
from claimkit.operators import actuarial
from tests.conftest import duck

TRIANGLE = "claim_month string, dev_month int, new_claims long, new_amount decimal(28,2)"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_forecast_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted(tuple(map(float, r[1:])) + (r[0],) for r in jobs.final_claims_forecast(spark, data_dir).collect())
    expected = sorted(tuple(map(float, r[1:])) + (r[0],) for r in duck(data_dir).execute(S.FINAL_CLAIMS_FORECAST_SQL).fetchall())
    assert len(got) == len(expected)
    for own, other in zip(got, expected):
        assert own[-1] == other[-1] and own[:-1] == pytest.approx(other[:-1], rel=1e-9)


def test_young_months_grow_as_older_ones_did(spark):
    """Claims double in the month after, and grow by a quarter in the next; the
    month after the last load is no claim month yet."""
    rows = [("2024-01", 0, 4), ("2024-01", 1, 4), ("2024-01", 2, 2), ("2024-02", 0, 10), ("2024-02", 1, 10), ("2024-03", -1, 1),
            ("2024-03", 0, 5), ("2024-04", -2, 3)]
    triangle = spark.createDataFrame([(m, d, n, Decimal(0)) for m, d, n in rows], TRIANGLE)
    got = {r.claim_month: r for r in actuarial.final_claims(triangle).collect()}
    assert {m: (r.age_months, r.claims_to_date, r.expected_claims) for m, r in got.items()} == {
        "2024-01": (2, 10, 10.0), "2024-02": (1, 20, 25.0), "2024-03": (0, 6, 15.0)}
    assert {r.expected_amount for r in got.values()} == {0.0}
    assert actuarial.final_claims(triangle.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_expected_costs_keep_every_total(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = jobs.expected_claim_costs(spark, data_dir).toPandas()
    got["total_claim_amount"] = got["total_claim_amount"].astype(float)
    assert got["num_claims"].sum() == jobs.clean(spark, data_dir).count()
    for name in actuarial.RISK_FACTORS:
        sums = got.groupby(name, dropna=False)[["total_claim_amount", "expected_amount"]].sum()
        assert sums["expected_amount"].to_numpy() == pytest.approx(sums["total_claim_amount"].to_numpy(), rel=1e-5)


def test_expected_costs_find_the_factors(spark, tmp_path):
    """Made-up claims whose amounts are products of one factor each; one
    gender's claims cost nothing, and NULL is a value like any other."""
    claims = spark.createDataFrame(
        [(p, v, age, g, Decimal(a * b * c * d)) for p, a in (("Life", 100), ("Home", 30)) for v, b in (("Gauteng", 2), ("Limpopo", 5))
         for age, c in ((20, 1), (70, 3)) for g, d in ((None, 1), ("Male", 2), ("Free", 0)) for _ in range(1 + (a + b + c + d) % 3)],
        "Policy_Type string, Province string, Age int, Gender string, Claim_Amount decimal(18,2)")
    got = actuarial.expected_costs(claims, str(tmp_path / "work")).collect()
    assert len(got) == 24
    for r in got:
        assert r.expected_amount == pytest.approx(float(r.total_claim_amount), rel=1e-5)
    assert actuarial.expected_costs(claims.limit(0), str(tmp_path / "empty")).count() == 0
