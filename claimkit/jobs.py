"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the landed tables as Parquet
(claim_feed, claim_feed_lines, province_aliases).  Jobs whose purpose is to
produce a table write it under the shared `spark.checkpoint.dir` folder and
return a DataFrame read back from what they wrote; report jobs return a
lazy DataFrame for the caller to show, save or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.config import job_dir
from claimkit.functions import rules
from claimkit.functions.parse import parse_date, parse_int, parse_money
from claimkit.functions.standardize import (
    fill_blank,
    province_key,
    standardize_fraud_flag,
    standardize_gender,
    standardize_province,
    standardize_province_from,
    standardize_title,
    trim_text,
)
from claimkit.operators import actuarial, customers, drift, graph, models, profiling, reports, rows, sketches, verification, versions
from claimkit.plans import build, current, incremental, layers, materialize, publish, quality
from claimkit.sources import broker_csv, inference, tables
from claimkit.streaming import claims as stream


# --- shared inputs --------------------------------------------------------

def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_claim_feed(spark, data_dir)


def staged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged claims of the current feed, derived lazily; callers that need
    few columns read only those from the feed."""
    return layers.stage_claims(raw_claims(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims of the current feed (read from its committed build)."""
    return materialize.clean_table(spark, data_dir)


def _raw_to_value(raw: DataFrame, field: str, fn) -> DataFrame:
    """Distinct raw texts of one field with their standardised value."""
    return raw.select(F.col(field).alias("raw")).distinct().select("raw", fn(F.col("raw")).alias("value"))


def _field_raw_to_value(raw: DataFrame, fields, fn) -> DataFrame:
    """Distinct (field, raw text) pairs over several fields, with the value."""
    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields]))).distinct()
    return pairs.select("field", "raw", fn(F.col("raw")).alias("value"))


def _distinct_texts(raw: DataFrame, fields) -> DataFrame:
    """Distinct raw texts found in any of the fields, NULL included."""
    return raw.select(F.explode(F.array(*[F.col(f) for f in fields])).alias("raw")).distinct()


# --- staging and cleaning -------------------------------------------------

def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged table (one standardised row per raw row) and return it."""
    out = build.new_run_dir(spark, "stage_claims", data_dir)
    raw = raw_claims(spark, data_dir)
    return spark.read.parquet(build.build_staged(spark, raw, out))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table of the current feed with audits before and after,
    commit it as the version reports read, and return the clean rows."""
    built = materialize.build_clean_version(spark, data_dir)
    return spark.read.parquet(built.clean).select(*rules.CLAIM_FIELDS)


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine of distinct staged rows failing validation."""
    out = build.new_run_dir(spark, "rejected_claims", data_dir)
    staged = staged_claims(spark, data_dir)
    return spark.read.parquet(build.write_table(layers.rejected_claims(staged), f"{out}/rejected"))


def audit_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_layer(staged_claims(spark, data_dir))


def audit_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_layer(clean(spark, data_dir))


def describe_clean_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column position, name and SQL type of the clean table (from its plan;
    no rows are read)."""
    schema = layers.clean_claims(layers.stage_claims(raw_claims(spark, data_dir))).schema
    data = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(data, "position int, col_name string, data_type string")


# --- column standardisers, one row per distinct raw text -------------------

def trim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_raw_to_value(raw_claims(spark, data_dir), rules.ID_FIELDS, trim_text)


def parse_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_to_value(raw_claims(spark, data_dir), "Age", parse_int)


def fill_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_to_value(raw_claims(spark, data_dir), "Customer_ID", fill_blank)


def standardize_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_to_value(raw_claims(spark, data_dir), "Gender", standardize_gender)


def standardize_province_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_to_value(raw_claims(spark, data_dir), "Province", standardize_province)


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _field_raw_to_value(raw_claims(spark, data_dir), rules.CATEGORY_FIELDS, standardize_title)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _distinct_texts(raw_claims(spark, data_dir), rules.DATE_FIELDS)
    return texts.select("raw", parse_date(F.col("raw")).alias("value"))


def parse_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _distinct_texts(raw_claims(spark, data_dir), rules.MONEY_FIELDS)
    return texts.select("raw", parse_money(F.col("raw")).alias("value"))


def standardize_fraud_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_to_value(raw_claims(spark, data_dir), "Fraud_Flag", standardize_fraud_flag)


def standardize_province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province spellings mapped through the alias table.

    The distinct raw spellings are joined to the alias table on their
    lower-cased trimmed key; both sides are small after the distinct, and
    the join is a plain equi-join the planner may broadcast by size."""
    raw = raw_claims(spark, data_dir).select(F.col("Province").alias("raw")).distinct()
    aliases = tables.read_province_aliases(spark, data_dir).select(
        F.col("alias").alias("_key"), F.col("province").alias("_hit"))
    joined = raw.join(aliases, province_key(F.col("raw")) == F.col("_key"), "left")
    return joined.select("raw", standardize_province_from(F.col("raw"), F.col("_hit")).alias("value"))


# --- raw profiling ---------------------------------------------------------

def preview_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.preview(raw_claims(spark, data_dir), 20)


def raw_dates_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.preview(raw_claims(spark, data_dir), 50, columns=list(rules.DATE_FIELDS))


def layer_views(spark: SparkSession, data_dir: str, prefix: str = "claims_") -> str:
    """Offer the raw, staged, clean and rejected claims as SQL views, the clean
    ones from their written table; return the views' prefix."""
    layers.register_views(raw_claims(spark, data_dir), prefix, clean(spark, data_dir))
    return prefix


def preview_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM {layer_views(spark, data_dir)}staged LIMIT 20")


def preview_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM {layer_views(spark, data_dir)}clean LIMIT 20")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and claim value that cleaning removes, per province."""
    return quality.cleaning_impact(spark, layer_views(spark, data_dir))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each raw field's spellings or formats changed from the load
    month before, with the most frequent new one."""
    as_written = ("Gender", "Province", *rules.CATEGORY_FIELDS, "Fraud_Flag")
    return drift.field_drift(raw_claims(spark, data_dir), as_written, [f for f in rules.CLAIM_FIELDS if f not in as_written])


def profile_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_profile(raw_claims(spark, data_dir))


def _freq(column: str, order: str | None = "desc"):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return profiling.value_counts(raw_claims(spark, data_dir), column, order=order)
    job.__name__ = f"freq_{column.lower()}"
    job.__doc__ = f"Raw rows per exact {column} text."
    return job


freq_customer_id = _freq("Customer_ID")
freq_policy_type = _freq("Policy_Type")
freq_claim_status = _freq("Claim_Status")
freq_claim_amount = _freq("Claim_Amount", order=None)
freq_province = _freq("Province")
freq_gender = _freq("Gender")
freq_age = _freq("Age", order="asc")
freq_fraud_flag = _freq("Fraud_Flag")
freq_policy_status = _freq("Policy_Status")


def freq_province_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(staged_claims(spark, data_dir), "Province")


def cardinality_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_cardinality(raw_claims(spark, data_dir), "Customer_ID",
                                     "total_records", "total_unique_customers")


def cardinality_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_cardinality(raw_claims(spark, data_dir), "Policy_ID",
                                     "total_records", "total_unique_policies")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_counts(raw_claims(spark, data_dir), quality.MISSING_PROFILE)


def filter_blank_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.rows_equal(raw_claims(spark, data_dir), "Customer_ID", " ")


def unknown_customer_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.rows_equal(clean(spark, data_dir), "Customer_ID", rules.UNKNOWN_CUSTOMER)


def unparsed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsed_values(raw_claims(spark, data_dir))


def unmapped_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_categories(raw_claims(spark, data_dir))


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_load_summary(raw_claims(spark, data_dir))


def late_claim_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_claim_arrivals(raw_claims(spark, data_dir))


# --- claims reports ---------------------------------------------------------

def total_claim_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_claim_amount(clean(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_count(clean(spark, data_dir), "Customer_ID", "Num_Customers")


def distinct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_count(clean(spark, data_dir), "Policy_ID", "Num_Policies")


def claims_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(clean(spark, data_dir), "Policy_Type", name="Claim_Count", order="asc")


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows, labelled Num_Policies as the original report labels it."""
    return profiling.row_count(clean(spark, data_dir), "Num_Policies")


def claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(clean(spark, data_dir), "Claim_Status", name="total_claims")


def avg_claim_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_claim(clean(spark, data_dir), "Policy_Type")


def claims_by_fraud_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(clean(spark, data_dir), "Fraud_Flag", name="num_claims")


def claims_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_by_province(clean(spark, data_dir))


def monthly_claim_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_claims(clean(spark, data_dir))


def top_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_claims(clean(spark, data_dir), 5)


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_claim_ids(clean(spark, data_dir))


# --- dashboard reports ------------------------------------------------------

def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_kpis(clean(spark, data_dir))


def approved_claim_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approved_claim_amount(clean(spark, data_dir))


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approval_rate(clean(spark, data_dir))


def claim_value_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_claim_totals(clean(spark, data_dir), "Policy_Type")


def claim_value_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claim_totals(clean(spark, data_dir), "Gender")


def risk_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_band_risk(clean(spark, data_dir))


def fraud_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_exposure(clean(spark, data_dir), "Policy_Type")


def fraud_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_exposure(clean(spark, data_dir), "Province")


def premium_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.premium_trend(clean(spark, data_dir))


def claim_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonality(clean(spark, data_dir))


def reporting_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reporting_period_kpis(clean(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demographics(clean(spark, data_dir))


def claims_dashboard_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_facts(clean(spark, data_dir))


def claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_rollup(clean(spark, data_dir))


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_ranking(clean(spark, data_dir))


def province_claim_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_surges(clean(spark, data_dir))


def fraud_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_matrix(clean(spark, data_dir))


def approval_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approval_by(clean(spark, data_dir), "Province")


def customer_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_history(clean(spark, data_dir))


def frequent_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequent_claimants(clean(spark, data_dir), 20)


def policy_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.policy_summary(clean(spark, data_dir))


# --- broker CSV files ---------------------------------------------------------

def ingest_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse broker lines by each file's header, write the quarantine of
    malformed lines and the raw claims table, and return the raw rows."""
    out = build.new_run_dir(spark, "ingest_claim_files", data_dir)
    raw, _ = broker_csv.write_ingested(tables.read_claim_feed_lines(spark, data_dir), out)
    return raw


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker_csv.quarantine_lines(tables.read_claim_feed_lines(spark, data_dir))


def read_claims_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker_csv.headerless_fields(tables.read_claim_feed_lines(spark, data_dir))


def read_claims_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker rows mapped by header, with each claim field cast to the type
    all its values read as (raw claim text is dirty, so most stay text)."""
    lines = tables.read_claim_feed_lines(spark, data_dir)
    # Inference reads the rows once and the cast reads them again: parse
    # once into a written table and read that twice.
    out = build.new_run_dir(spark, "read_claims_inferred", data_dir)
    raw = spark.read.parquet(build.write_table(broker_csv.ingest_lines(lines), f"{out}/raw_text"))
    return inference.with_inferred_types(raw, list(rules.CLAIM_FIELDS))


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the claims of daily extracts and broker files into one written
    table, with the raw rows each claim has in either; malformed broker lines
    are set aside."""
    out = build.new_run_dir(spark, "clean_all_sources", data_dir)
    broker, _ = broker_csv.write_ingested(tables.read_claim_feed_lines(spark, data_dir), out)
    combined = layers.combined_claims({"extract_rows": raw_claims(spark, data_dir), "broker_rows": broker})
    return spark.read.parquet(build.write_table(combined, f"{out}/clean"))


# --- streaming ------------------------------------------------------------------

def _feed_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 1000):
    """The feed as a stream; a backlog is taken `files_per_batch` files per
    micro-batch so a first run over years of files stays a series of
    bounded batches."""
    path = tables.table_path(data_dir, tables.CLAIM_FEED)
    return stream.claim_stream(spark, path, max_files_per_trigger=files_per_batch)


def stream_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as a stream into an append-only clean table."""
    out = job_dir(spark, f"stream_clean_claims-v{stream.STATE_VERSION}", data_dir)
    return stream.clean_available(_feed_stream(spark, data_dir), out)


def _stream_aggregate(spark: SparkSession, data_dir: str, job: str, agg: DataFrame, keys) -> DataFrame:
    out = job_dir(spark, f"{job}-v{stream.STATE_VERSION}", data_dir)
    stream.run_available(agg, f"{out}/checkpoint", foreach_batch=stream.append_changes(f"{out}/changes"),
                         output_mode="update")
    return stream.latest(spark, f"{out}/changes", agg.schema, keys)


def _clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stream's table, brought up to date, as a stream: claims are
    cleaned and de-duplicated once for every report that follows them."""
    out = job_dir(spark, f"stream_clean_claims-v{stream.STATE_VERSION}", data_dir)
    cleaned = stream_clean_claims(spark, data_dir)
    return spark.readStream.schema(cleaned.schema).parquet(f"{out}/clean")


def stream_claims_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and value per province, kept current as files stream in."""
    agg = stream.province_totals(_clean_stream(spark, data_dir))
    return _stream_aggregate(spark, data_dir, "stream_claims_by_province", agg, ["Province"])


def stream_monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims per claim month, late arrivals counted in their month."""
    agg = stream.month_counts(_clean_stream(spark, data_dir))
    return _stream_aggregate(spark, data_dir, "stream_monthly_claims", agg, ["claim_month"])


def stream_daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and late rows per load day, kept current as files land."""
    agg = stream.file_day_counts(_feed_stream(spark, data_dir))
    per_file = _stream_aggregate(spark, data_dir, "stream_daily_load_counts", agg,
                                 ["load_date", "source_file"])
    return stream.daily_from_files(per_file)


# --- incremental load -------------------------------------------------------------

def _incremental_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, f"incremental_clean_load-v{incremental.LAYOUT_VERSION}", data_dir)


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's files not loaded yet to the incremental clean table
    (each row keeps its first load) and return the whole table."""
    return incremental.load_all(spark, raw_claims(spark, data_dir), _incremental_dir(spark, data_dir))


def current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files, then bring the table of current claims (one row per
    claim, its latest version) up to date and return it."""
    versions = incremental_clean_load(spark, data_dir)
    feed = raw_claims(spark, data_dir)
    files = incremental.loaded_files(spark, feed, _incremental_dir(spark, data_dir))
    return current.update(spark, versions, files, job_dir(spark, f"current_claims-v{incremental.LAYOUT_VERSION}", data_dir))


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard report table from the clean table; return the
    list of tables written with their row counts."""
    out = build.new_run_dir(spark, "publish_report_tables", data_dir)
    return publish.publish_reports(spark, clean(spark, data_dir), out)


# --- networks, sketches, samples and models ------------------------------------------

def customer_policy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by shared policies, with each group's smallest
    customer id and size."""
    rows = clean(spark, data_dir)
    known = F.col("Customer_ID").isNotNull() & ~F.col("Customer_ID").isin("", rules.UNKNOWN_CUSTOMER)
    nodes = rows.filter(known).select(F.col("Customer_ID").alias("node"))
    edges = (rows.filter(known & F.col("Policy_ID").isNotNull() & (F.col("Policy_ID") != ""))
             .select(F.col("Customer_ID").alias("node"), F.col("Policy_ID").alias("hub")))
    work = build.new_run_dir(spark, "customer_policy_components", data_dir)
    comps = graph.with_component_sizes(graph.connected_components(spark, edges, nodes, work), work)
    return comps.select(F.col("node").alias("Customer_ID"), "component", "component_size")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(clean(spark, data_dir), "Province", "Customer_ID", "est_customers")


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(clean(spark, data_dir), "Policy_Type", "Claim_Amount",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99}, cast="decimal(18,2)")


def approx_top_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies holding at least 1% of all clean claims."""
    rows = clean(spark, data_dir)
    real = F.col("Policy_ID").isNotNull() & (F.col("Policy_ID") != "")
    return sketches.heavy_hitters(rows, "Policy_ID", 0.01, "est_claims", keep=real)


def sample_claims_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.review_sample(clean(spark, data_dir), 0.01, seed=42)


def fraud_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on claims flagged Yes or No; score the claims flagged Unknown."""
    rows = clean(spark, data_dir)
    return models.score_unflagged(models.train_fraud_model(rows), rows)


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.anomaly_scores(clean(spark, data_dir), build.new_run_dir(spark, "claim_anomaly_scores", data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.segment_customers(clean(spark, data_dir), build.new_run_dir(spark, "customer_segments", data_dir))


# --- further reports ------------------------------------------------------------------

def claims_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per sending branch (the code at the end of file names)."""
    return quality.branch_quality(raw_claims(spark, data_dir))


def resent_claim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims re-sent with another status or amount: first and latest version."""
    return reports.resent_claim_changes(materialize.clean_loads(spark, data_dir))


def premium_to_claim_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premiums against claim value per policy type and province."""
    return reports.premium_to_claim(clean(spark, data_dir))


def claim_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of days from claim date to first load per branch and policy type."""
    return quality.claim_lag_distribution(materialize.clean_loads(spark, data_dir))


# --- claims over time, customers and verification ---------------------------------------

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every claim, from the feed's clean build."""
    return versions.latest_versions(materialize.clean_loads(spark, data_dir))


def claim_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each claim month grows as late claims arrive."""
    return versions.development(materialize.clean_loads(spark, data_dir))


def policy_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each policy's status over time."""
    out = build.new_run_dir(spark, "policy_status_history", data_dir)
    periods = versions.status_periods(materialize.clean_loads(spark, data_dir))
    return spark.read.parquet(build.write_table(periods, f"{out}/periods"))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one settled record per customer."""
    out = build.new_run_dir(spark, "customer_master", data_dir)
    settled = customers.customer_master(materialize.clean_loads(spark, data_dir))
    return spark.read.parquet(build.write_table(settled, f"{out}/customers"))


def claim_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' claims in quick succession (at most 7 days apart)."""
    return verification.claim_bursts(_current(spark, data_dir), days=7)


def claims_before_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved claims dated before their policy began."""
    out = build.new_run_dir(spark, "claims_before_cover", data_dir)
    claims = spark.read.parquet(build.write_table(_current(spark, data_dir), f"{out}/claims"))
    starts = spark.read.parquet(build.write_table(verification.cover_starts(claims), f"{out}/starts"))
    return verification.before_cover(claims, starts)


def claims_on_inactive_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved claims on policies last known as lapsed, cancelled or suspended."""
    return verification.on_inactive_policies(_current(spark, data_dir), policy_status_history(spark, data_dir))


def double_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that came in twice under different or missing claim numbers."""
    out = build.new_run_dir(spark, "double_claims", data_dir)
    possible = verification.possible_doubles(clean_all_sources(spark, data_dir))
    return verification.double_claims(spark.read.parquet(build.write_table(possible, f"{out}/possible")))


def claims_to_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return verification's work list: every current claim with a
    fraud, cover, policy status, burst or double-claim finding."""
    out = build.new_run_dir(spark, "claims_to_verify", data_dir)

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(build.write_table(df, f"{out}/{name}"))

    claims = written(_current(spark, data_dir), "claims")
    found = verification.work_list(
        claims, verification.before_cover(claims, written(verification.cover_starts(claims), "starts")),
        verification.on_inactive_policies(claims, policy_status_history(spark, data_dir)),
        verification.claim_bursts(claims, days=7), double_claims(spark, data_dir),
        written(province_claim_surges(spark, data_dir), "surges"))
    return written(found, "work_list")


def final_claims_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many claims, and how much value, each claim month will finally reach."""
    return actuarial.final_claims(claim_development_triangle(spark, data_dir))


def expected_claim_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What policy type, province, age and gender each add to a claim's cost."""
    return actuarial.expected_costs(clean(spark, data_dir), build.new_run_dir(spark, "expected_claim_costs", data_dir))
