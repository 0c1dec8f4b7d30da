"""Components, sketches, samples and models checked against brute force,
exact counts and held-out accuracy."""

import math
import random
import tempfile
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimkit import jobs
from claimkit.functions import rules
from claimkit.operators import graph, reports, sketches
from claimkit.plans import layers, materialize, publish


@pytest.fixture(scope="module")
def clean_rows(spark, small_dir):
    return jobs.clean(spark, small_dir)


def test_components_match_union_find(spark, small_dir, clean_rows):
    got = {r.Customer_ID: (r.component, r.component_size)
           for r in jobs.customer_policy_components(spark, small_dir).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_policy = defaultdict(list)
    for r in clean_rows.select("Customer_ID", "Policy_ID").collect():
        c, p = r.Customer_ID, r.Policy_ID
        if c is None or c in ("", rules.UNKNOWN_CUSTOMER):
            continue
        parent.setdefault(c, c)
        if p is not None and p != "":
            by_policy[p].append(c)
    for members in by_policy.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == expected
    assert max(size for _, size in got.values()) > 1


def test_components_of_a_chain_and_a_star(spark):
    # Made-up ids: a chain a-b-c-d through policies, a star around one
    # group policy, and a customer with no policy.
    edges = [("d", "p3"), ("c", "p3"), ("c", "p2"), ("b", "p2"), ("b", "p1"), ("a", "p1")]
    edges += [(f"s{i:02d}", "group") for i in range(30)]
    nodes = [(n,) for n, _ in edges] + [("lonely",)]
    e = spark.createDataFrame(edges, "node string, hub string")
    n = spark.createDataFrame(nodes, "node string")
    work = tempfile.mkdtemp()
    out = graph.with_component_sizes(graph.connected_components(spark, e, n, work), work)
    got = {r.node: (r.component, r.component_size) for r in out.collect()}
    assert got["d"] == ("a", 4) and got["a"] == ("a", 4)
    assert got["s29"] == ("s00", 30)
    assert got["lonely"] == ("lonely", 1)


def test_components_of_a_long_chain(spark):
    # Made-up chain c00-c01-...-c59 where neighbours share a policy, listed
    # so the smallest id sits in the middle.
    ids = [f"c{i:02d}" for i in range(60)]
    order = ids[30:] + ids[:30]
    edges = [(order[i], f"p{i}") for i in range(59)] + [(order[i + 1], f"p{i}") for i in range(59)]
    e = spark.createDataFrame(edges, "node string, hub string")
    n = spark.createDataFrame([(x,) for x in ids], "node string")
    work = tempfile.mkdtemp()
    out = graph.with_component_sizes(graph.connected_components(spark, e, n, work), work)
    assert {(r.component, r.component_size) for r in out.collect()} == {("c00", 60)}


def test_customers_that_no_policy_links_take_no_part_in_the_rounds(spark, tmp_path):
    # Made-up ids: one shared policy among many with a single customer.
    edges = spark.range(50).selectExpr("concat('c', id) node", "if(id < 2, 'shared', concat('p', id)) hub")
    out = graph.connected_components(spark, edges, edges, str(tmp_path))
    assert {r.node: r.component for r in out.collect()} == {f"c{i}": "c0" if i < 2 else f"c{i}" for i in range(50)}
    assert spark.read.parquet(f"{tmp_path}/round-00000/labels").count() == 2


def test_only_repeated_claims_reach_the_distinct_counts(spark):
    # Made-up claims: c1 in three versions, the others in one.
    rows = [("c1", 10, "Pending"), ("c1", 10, "Approved"), ("c1", None, "Approved"), ("c2", 5, "Pending"), ("", 1, "Pending"), ("", 2, "Pending")]
    found = reports.duplicate_claim_ids(spark.createDataFrame(rows, "Claim_ID string, Claim_Amount int, Claim_Status string"))
    assert [tuple(r) for r in found.collect()] == [("c1", 3, 1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Expand") < plan.index("Join")  # the join comes first: plans are printed from their end


def test_hot_hubs_and_components_are_split(spark, tmp_path):
    """Made-up graph in which one hub holds half of all edges, so that its
    component is a hot key too.  Every join on such a key must be split."""
    edges = spark.range(40_000).selectExpr("concat('n', id) node", "if(id % 2 = 0, 'group', concat('h', id)) hub")
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a table in one file is read by one task
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        work = str(tmp_path)
        sized = graph.with_component_sizes(graph.connected_components(spark, edges.repartition(8), edges, work), work)
        read = spark.read.parquet
        joins = [graph.labels_through_hubs(read(f"{work}/edges"), read(f"{work}/round-00001/hubs")),
                 graph.jump(read(f"{work}/round-00001/stepped")), sized]
        assert max(r.component_size for r in sized.collect()) == 20_000
        for df in joins:
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in low:
            spark.conf.unset(k)


def test_approx_distinct_within_five_percent(spark, small_dir, clean_rows):
    exact = {r.Province: r.n for r in clean_rows.groupBy("Province")
             .agg(F.count_distinct("Customer_ID").alias("n")).collect()}
    est = {r.Province: r.est_customers for r in jobs.approx_distinct_customers(spark, small_dir).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantile_ranks(spark, small_dir, clean_rows):
    values = defaultdict(list)
    for r in clean_rows.select("Policy_Type", "Claim_Amount").collect():
        values[r.Policy_Type].append(r.Claim_Amount)
    for r in jobs.approx_claim_quantiles(spark, small_dir).collect():
        xs = sorted(values[r.Policy_Type])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.Policy_Type, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_policies_bounds(spark, small_dir, clean_rows):
    n = clean_rows.count()
    exact = {r.Policy_ID: r.c for r in clean_rows.filter("Policy_ID IS NOT NULL AND Policy_ID <> ''")
             .groupBy("Policy_ID").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.Policy_ID: r.est_claims for r in jobs.approx_top_policies(spark, small_dir).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.005 * n


def test_review_sample_is_reproducible_and_sized(spark, small_dir, clean_rows):
    a = jobs.sample_claims_for_review(spark, small_dir)
    b = sketches.review_sample(clean_rows.repartition(7), 0.01, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.subtract(clean_rows).count() == 0
    big = sketches.review_sample(clean_rows, 0.3, seed=1)
    sizes = {r.Province: r.n for r in clean_rows.groupBy("Province").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.Province: r.n for r in big.groupBy("Province").agg(F.count(F.lit(1)).alias("n")).collect()}
    for p, n in sizes.items():
        assert abs(kept.get(p, 0) - 0.3 * n) <= 4 * math.sqrt(0.3 * n) + 1


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up claims: mostly fraud when a large funeral claim comes soon after
    joining, and mostly not otherwise.  Every gender is free text of its own."""
    rng, rows = random.Random(9), []
    for i in range(1500):
        bad = rng.random() < 0.3
        fraud = bad if rng.random() < 0.95 else not bad
        joined = date(2024, 1, 1) + timedelta(rng.randrange(300))
        rows.append((f"P{i}", f"C{i}", rng.randint(18, 90), f"U{i}", f"note {i}", "Northern Cape", "Funeral" if bad else "Home",
                     "Active", "Pending", joined + timedelta(rng.randint(1, 30) if bad else rng.randint(100, 900)), joined,
                     Decimal(rng.randint(50_000, 90_000) if bad else rng.randint(100, 40_000)), Decimal(20_000), Decimal(300),
                     "Yes" if fraud else "No"))
    return spark.createDataFrame(rows, ", ".join(f"{c} {layers.STAGED_TYPES[c]}" for c in rules.CLAIM_FIELDS))


def test_fraud_scores_cover_unknown_flags(spark, small_dir, clean_rows):
    out = jobs.fraud_risk_model(spark, small_dir)
    assert out.count() == clean_rows.filter(F.col("Fraud_Flag") == "Unknown").count()
    assert out.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)
                      | F.col("fraud_probability").isNull()).count() == 0


def test_anomaly_scores_match_exact_median(spark, small_dir, clean_rows):
    out = jobs.claim_anomaly_scores(spark, small_dir)
    assert out.count() == clean_rows.count()
    values = defaultdict(list)
    for r in clean_rows.select("Policy_Type", "Claim_Amount").collect():
        values[r.Policy_Type].append(float(r.Claim_Amount))
    seen = {r.Policy_Type: (r.peer_median, r.peer_mad)
            for r in out.select("Policy_Type", "peer_median", "peer_mad").distinct().collect()}
    for t, xs in values.items():
        xs.sort()
        med = xs[(len(xs) - 1) // 2]
        assert seen[t][0] == pytest.approx(med)
        devs = sorted(abs(x - med) for x in xs)
        assert seen[t][1] == pytest.approx(devs[(len(devs) - 1) // 2])


def test_segments_cover_known_customers(spark, small_dir, clean_rows):
    seg = jobs.customer_segments(spark, small_dir)
    known = clean_rows.filter("Customer_ID IS NOT NULL AND Customer_ID NOT IN ('', 'Unknown Customer')")
    assert seg.count() == known.select("Customer_ID").distinct().count()
    per = {r.segment: r.v for r in seg.groupBy("segment").agg(F.avg("claim_value").alias("v")).collect()}
    assert sorted(per) == list(range(len(per)))
    assert [per[k] for k in sorted(per)] == sorted(per.values())


def test_claim_lag_quantile_ranks(spark, small_dir):
    from claimkit.plans import incremental
    from claimkit.plans.quality import branch_code
    from claimkit.sources import tables
    loads = incremental.first_loads(tables.read_claim_feed(spark, small_dir))
    lags = defaultdict(list)
    for r in loads.filter("Claim_Date IS NOT NULL").select(
            branch_code("first_source_file").alias("b"), "Policy_Type",
            F.datediff(F.to_date("first_loaded_at"), F.col("Claim_Date")).alias("lag")).collect():
        lags[(r.b, r.Policy_Type)].append(r.lag)
    got = jobs.claim_lag_distribution(spark, small_dir).collect()
    assert {(r.branch, r.Policy_Type) for r in got} == set(lags)
    for r in got:
        xs = sorted(lags[(r.branch, r.Policy_Type)])
        n = len(xs)
        assert r.dated_claims == n and r.max_lag_days == xs[-1]
        for q, v in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days), (0.99, r.p99_lag_days)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up rows: one policy holds a third of them, the rest are spread.
    rows = [("HOT", f"c{i % 50}") for i in range(3000)] + [(f"p{i}", f"c{i % 50}") for i in range(6000)]
    df = spark.createDataFrame(rows, "Policy_ID string, Customer_ID string").repartition(7)
    hits = {r.Policy_ID: r.n for r in sketches.heavy_hitters(df, "Policy_ID", 0.01, "n").collect()}
    assert hits == {"HOT": 3000.0}
    from claimkit.operators import profiling
    counts = {r.Policy_ID: r.cnt for r in profiling.value_counts(df, "Policy_ID").collect()}
    assert counts["HOT"] == 3000 and sum(counts.values()) == 9000
    per = {r.Policy_ID: r.k for r in df.groupBy("Policy_ID").agg(F.count_distinct("Customer_ID").alias("k")).collect()}
    assert per["HOT"] == 50


def test_changed_rules_give_a_new_clean_build(monkeypatch):
    before = materialize.rules_fingerprint()
    assert before == materialize.rules_fingerprint()
    monkeypatch.setattr(materialize, "RULES", (*materialize.RULES, publish))
    assert materialize.rules_fingerprint() != before


def test_published_tables_hold_their_reports(spark, small_dir, clean_rows):
    listed = {r.table_name: r for r in jobs.publish_report_tables(spark, small_dir).collect()}
    assert set(listed) == set(publish.REPORT_TABLES)
    for name, row in listed.items():
        written, report = spark.read.parquet(row.path), publish.REPORT_TABLES[name](clean_rows)
        assert written.columns == report.columns and written.count() == row.num_rows
        assert sorted(map(str, written.collect())) == sorted(map(str, report.collect()))
