"""The same results stated as DuckDB SQL, used by the tests as an
independent check of the Spark jobs.

The SQL runs over views named after the landed tables (claim_feed,
claim_feed_lines, province_aliases).  It restates every cleaning rule in
DuckDB's dialect rather than sharing code with the Spark side, so a slip in
one shows up as a difference.  Dialect notes: DuckDB has no initcap, so
title case is spelled out word by word; its trim takes the characters to
strip; money averages are computed in integer cents with explicit
half-up rounding (to 6 places, then to 2) because DuckDB averages decimals
as doubles.
"""

from __future__ import annotations


def _title(x: str) -> str:
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def _t(x: str) -> str:
    return f"trim({x}, ' ')"


def _age(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(x)}, '[+-]?[0-9]+') THEN TRY_CAST({_t(x)} AS INTEGER) END"


def _money(x: str) -> str:
    body = f"nullif(trim(replace(replace({_t(x)}, ',', ''), 'R', ''), ' '), '')"
    return (f"CASE WHEN regexp_full_match({body}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({body} AS DECIMAL(18,2)) END")


_MONTHS = "CASE lower(substr({x}, 4, 3)) " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], 1)) + " END"


def _date(x: str) -> str:
    month = _MONTHS.format(x=x)
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND {month} IS NOT NULL "
            f"THEN CAST(try_strptime(substr({x}, 8, 4) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') "
            f"|| '-' || substr({x}, 1, 2), '%Y-%m-%d') AS DATE) END")


def _category(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {_t(x)} = '' THEN 'Unknown' ELSE {_title(_t(x))} END"


def _province(x: str) -> str:
    spellings = {
        "Western Cape": ("western cape", "wc"),
        "Eastern Cape": ("eastern cape", "ec"),
        "Free State": ("free state", "fs"),
        "Gauteng": ("gauteng", "gp"),
        "KwaZulu-Natal": ("kwazulu-natal", "kwazulu natal", "kzn"),
        "Limpopo": ("limpopo", "lp"),
        "Mpumalanga": ("mpumalanga", "mp"),
        "North West": ("north west", "nw"),
    }
    whens = " ".join(f"WHEN lower({_t(x)}) IN {texts} THEN '{name}'" for name, texts in spellings.items())
    return f"CASE WHEN {x} IS NULL OR {_t(x)} = '' THEN 'Unknown' {whens} ELSE {_title(_t(x))} END"


def _gender(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {_t(x)} = '' THEN 'Unknown' "
            f"WHEN upper({_t(x)}) IN ('MALE', 'M') THEN 'Male' "
            f"WHEN upper({_t(x)}) IN ('FEMALE', 'F') THEN 'Female' ELSE {_t(x)} END")


def _fraud(x: str) -> str:
    return (f"CASE WHEN lower({_t(x)}) IN ('yes', 'y', '1') THEN 'Yes' "
            f"WHEN lower({_t(x)}) IN ('no', 'n', '0') THEN 'No' ELSE 'Unknown' END")


def _customer(x: str) -> str:
    return f"CASE WHEN {_t(x)} = '' THEN 'Unknown Customer' ELSE {_t(x)} END"


_STAGED_COLUMNS = f"""
    {_t('Policy_ID')} AS Policy_ID,
    {_t('Claim_ID')} AS Claim_ID,
    {_age('Age')} AS Age,
    {_customer('Customer_ID')} AS Customer_ID,
    {_gender('Gender')} AS Gender,
    {_province('Province')} AS Province,
    {_category('Policy_Type')} AS Policy_Type,
    {_category('Policy_Status')} AS Policy_Status,
    {_category('Claim_Status')} AS Claim_Status,
    {_date('Claim_Date')} AS Claim_Date,
    {_date('Join_Date')} AS Join_Date,
    {_money('Claim_Amount')} AS Claim_Amount,
    {_money('Monthly_Income')} AS Monthly_Income,
    {_money('Premium_Amount')} AS Premium_Amount,
    {_fraud('Fraud_Flag')} AS Fraud_Flag"""

_VALID = ("Age BETWEEN 18 AND 100 AND Claim_Amount >= 0 AND Premium_Amount >= 0 "
          "AND Monthly_Income >= 0")

# Every raw row standardised.
STAGED_CLAIMS_SQL = f"SELECT {_STAGED_COLUMNS} FROM claim_feed"

# Distinct valid staged rows.
_WITH_CLEAN = (f"WITH staged AS ({STAGED_CLAIMS_SQL}), "
               f"clean AS (SELECT DISTINCT * FROM staged WHERE {_VALID}) ")
CLEAN_CLAIMS_SQL = _WITH_CLEAN + "SELECT * FROM clean"

REJECTED_CLAIMS_SQL = (
    f"WITH staged AS ({STAGED_CLAIMS_SQL}) "
    "SELECT *, coalesce(NOT (Age BETWEEN 18 AND 100), true) AS bad_age, "
    "coalesce(Claim_Amount < 0, true) AS bad_claim_amount, "
    "coalesce(Premium_Amount < 0, true) AS bad_premium_amount, "
    "coalesce(Monthly_Income < 0, true) AS bad_monthly_income "
    f"FROM (SELECT DISTINCT * FROM staged WHERE NOT coalesce({_VALID}, false))")


def _audit(source: str) -> str:
    return (f"SELECT count(*) FILTER (WHERE Age IS NULL) AS Null_Age, "
            f"count(*) FILTER (WHERE Age < 18 OR Age > 100) AS Invalid_Age, "
            f"count(*) FILTER (WHERE Customer_ID = 'Unknown Customer') AS Null_Customer_ID, "
            f"count(*) FILTER (WHERE Premium_Amount IS NULL) AS Null_Premium_Amount, "
            f"count(*) FILTER (WHERE Premium_Amount < 0) AS Negative_Premium_Amount, "
            f"count(*) FILTER (WHERE Monthly_Income IS NULL) AS Null_Monthly_Income, "
            f"count(*) FILTER (WHERE Monthly_Income < 0) AS Negative_Monthly_Income, "
            f"count(*) FILTER (WHERE Claim_Amount IS NULL) AS Null_Claim_Amount, "
            f"count(*) FILTER (WHERE Claim_Amount < 0) AS Negative_Claim_Amount FROM {source}")


AUDIT_STAGED_SQL = f"WITH staged AS ({STAGED_CLAIMS_SQL}) " + _audit("staged")
AUDIT_CLEAN_SQL = _WITH_CLEAN + _audit("clean")

DESCRIBE_CLEAN_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{n}', '{t}')" for i, (n, t) in enumerate([
        ("Policy_ID", "string"), ("Claim_ID", "string"), ("Age", "int"), ("Customer_ID", "string"),
        ("Gender", "string"), ("Province", "string"), ("Policy_Type", "string"),
        ("Policy_Status", "string"), ("Claim_Status", "string"), ("Claim_Date", "date"),
        ("Join_Date", "date"), ("Claim_Amount", "decimal(18,2)"), ("Monthly_Income", "decimal(18,2)"),
        ("Premium_Amount", "decimal(18,2)"), ("Fraud_Flag", "string")], 1)) + \
    ") t(position, col_name, data_type)"


def _raw_values(fields: list[str], fn, with_field: bool) -> str:
    parts = [f"SELECT {chr(39) + f + chr(39) + ' AS field, ' if with_field else ''}{f} AS raw FROM claim_feed"
             for f in fields]
    pairs = " UNION ALL ".join(parts)
    return f"SELECT {'field, ' if with_field else ''}raw, {fn('raw')} AS value FROM (SELECT DISTINCT * FROM ({pairs}))"


TRIM_IDS_SQL = _raw_values(["Policy_ID", "Claim_ID"], _t, True)
PARSE_AGE_SQL = _raw_values(["Age"], _age, False)
FILL_CUSTOMER_ID_SQL = _raw_values(["Customer_ID"], _customer, False)
STANDARDIZE_GENDER_SQL = _raw_values(["Gender"], _gender, False)
STANDARDIZE_PROVINCE_SQL = _raw_values(["Province"], _province, False)
STANDARDIZE_CATEGORIES_SQL = _raw_values(["Policy_Type", "Policy_Status", "Claim_Status"], _category, True)
PARSE_DATES_SQL = _raw_values(["Claim_Date", "Join_Date"], _date, False)
PARSE_MONEY_SQL = _raw_values(["Claim_Amount", "Monthly_Income", "Premium_Amount"], _money, False)
STANDARDIZE_FRAUD_FLAG_SQL = _raw_values(["Fraud_Flag"], _fraud, False)

STANDARDIZE_PROVINCE_LOOKUP_SQL = (
    "SELECT raw, CASE WHEN raw IS NULL OR trim(raw, ' ') = '' THEN 'Unknown' "
    f"ELSE coalesce(a.province, {_title(_t('raw'))}) END AS value "
    "FROM (SELECT DISTINCT Province AS raw FROM claim_feed) r "
    "LEFT JOIN province_aliases a ON a.alias = lower(trim(r.raw, ' '))")

_CLAIM_FIELDS = ["Policy_ID", "Claim_ID", "Age", "Customer_ID", "Gender", "Province", "Policy_Type",
                 "Policy_Status", "Claim_Status", "Claim_Date", "Join_Date", "Claim_Amount",
                 "Monthly_Income", "Premium_Amount", "Fraud_Flag"]

PROFILE_RAW_CLAIMS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value, count(*) AS cnt FROM claim_feed GROUP BY {f}"
    for f in _CLAIM_FIELDS)


def _freq(col: str) -> str:
    return f"SELECT {col}, count(*) AS cnt FROM claim_feed GROUP BY {col}"


FREQ_CUSTOMER_ID_SQL = _freq("Customer_ID")
FREQ_POLICY_TYPE_SQL = _freq("Policy_Type")
FREQ_CLAIM_STATUS_SQL = _freq("Claim_Status")
FREQ_CLAIM_AMOUNT_SQL = _freq("Claim_Amount")
FREQ_PROVINCE_SQL = _freq("Province")
FREQ_GENDER_SQL = _freq("Gender")
FREQ_AGE_SQL = _freq("Age")
FREQ_FRAUD_FLAG_SQL = _freq("Fraud_Flag")
FREQ_POLICY_STATUS_SQL = _freq("Policy_Status")
FREQ_PROVINCE_STAGED_SQL = (f"WITH staged AS ({STAGED_CLAIMS_SQL}) "
                            "SELECT Province, count(*) AS cnt FROM staged GROUP BY Province")

CARDINALITY_CUSTOMERS_SQL = ("SELECT count(Customer_ID) AS total_records, "
                             "count(DISTINCT Customer_ID) AS total_unique_customers FROM claim_feed")
CARDINALITY_POLICIES_SQL = ("SELECT count(Policy_ID) AS total_records, "
                            "count(DISTINCT Policy_ID) AS total_unique_policies FROM claim_feed")

MISSING_VALUE_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '') AS {n}" for n, c in [
        ("missing_customerid", "Customer_ID"), ("missing_policy_id", "Policy_ID"),
        ("missing_policy_type", "Policy_Type"), ("missing_claim_status", "Claim_Status"),
        ("missing_claim_amount", "Claim_Amount"), ("missing_premium_amount", "Premium_Amount"),
        ("missing_fraud_flag", "Fraud_Flag"), ("missing_province", "Province"),
        ("missing_gender", "Gender"), ("missing_Age", "Age")]) + " FROM claim_feed"

FILTER_BLANK_CUSTOMER_SQL = "SELECT * FROM claim_feed WHERE Customer_ID = ' '"
UNKNOWN_CUSTOMER_CLAIMS_SQL = _WITH_CLEAN + "SELECT * FROM clean WHERE Customer_ID = 'Unknown Customer'"

UNPARSED_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS raw, count(*) AS cnt FROM claim_feed "
    f"WHERE {f} IS NOT NULL AND trim({f}, ' ') <> '' AND ({fn(f)}) IS NULL GROUP BY {f}"
    for f, fn in [("Age", _age), ("Claim_Date", _date), ("Join_Date", _date),
                  ("Claim_Amount", _money), ("Monthly_Income", _money), ("Premium_Amount", _money)])

UNMAPPED_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS raw, {fn(f)} AS value, count(*) AS cnt FROM claim_feed "
    f"WHERE {f} IS NOT NULL AND trim({f}, ' ') <> '' AND NOT ({known}) GROUP BY {f}"
    for f, fn, known in [
        ("Gender", _gender, "upper(trim(Gender, ' ')) IN ('MALE', 'M', 'FEMALE', 'F')"),
        ("Province", _province, "lower(trim(Province, ' ')) IN ('western cape', 'wc', 'eastern cape', 'ec', "
         "'free state', 'fs', 'gauteng', 'gp', 'kwazulu-natal', 'kwazulu natal', 'kzn', 'limpopo', 'lp', "
         "'mpumalanga', 'mp', 'north west', 'nw')"),
        ("Fraud_Flag", _fraud, "lower(trim(Fraud_Flag, ' ')) IN ('yes', 'y', '1', 'no', 'n', '0')")])

FILE_LOAD_SUMMARY_SQL = (
    f"WITH s AS (SELECT source_file, load_id, loaded_at, {_STAGED_COLUMNS}, "
    "row(Policy_ID, Claim_ID, Age, Customer_ID, Gender, Province, Policy_Type, Policy_Status, "
    "Claim_Status, Claim_Date, Join_Date, Claim_Amount, Monthly_Income, Premium_Amount, Fraud_Flag) AS raw_row "
    "FROM claim_feed) "
    "SELECT source_file, min(load_id) AS load_id, min(loaded_at) AS loaded_at, count(*) AS raw_rows, "
    "count(DISTINCT raw_row) AS distinct_rows, "
    f"count(*) FILTER (WHERE coalesce({_VALID}, false)) AS valid_rows, "
    "min(Claim_Date) AS min_claim_date, max(Claim_Date) AS max_claim_date FROM s GROUP BY source_file")

LATE_CLAIM_ARRIVALS_SQL = (
    f"WITH l AS (SELECT strftime(loaded_at, '%Y-%m') AS load_month, "
    f"CAST(loaded_at AS DATE) - {_date('Claim_Date')} AS lag FROM claim_feed) "
    "SELECT load_month, count(*) AS raw_rows, count(lag) AS dated_rows, "
    "count(*) FILTER (WHERE lag > 30) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days "
    "FROM l GROUP BY load_month")

_SUM = "CAST(sum(Claim_Amount) AS DECIMAL(28,2))"
_APPROVED = "Claim_Status = 'Approved'"
_FRAUD = "Fraud_Flag = 'Yes'"


def _avg_2dp(col: str) -> str:
    """Exact mean of a non-negative decimal(18,2) column, half up to 6 places
    then to 2, as decimal(19,2)."""
    cents = f"CAST(sum(CAST({col} * 100 AS HUGEINT)) AS HUGEINT)"
    micro = f"((2 * {cents} * 10000 + count({col})) // (2 * count({col})))"
    return f"CAST(CAST((({micro} + 5000) // 10000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,2))"


def _month(col: str = "Claim_Date") -> str:
    return f"strftime({col}, '%Y-%m')"


def _band(col: str = "Age") -> str:
    return (f"CASE WHEN {col} BETWEEN 18 AND 24 THEN '18-24' WHEN {col} BETWEEN 25 AND 34 THEN '25-34' "
            f"WHEN {col} BETWEEN 35 AND 45 THEN '35-45' WHEN {col} BETWEEN 46 AND 55 THEN '46-55' "
            f"WHEN {col} BETWEEN 56 AND 65 THEN '56-65' WHEN {col} BETWEEN 66 AND 100 THEN '66-100' END")


def _on_clean(body: str) -> str:
    return _WITH_CLEAN + body


TOTAL_CLAIM_AMOUNT_SQL = _on_clean(f"SELECT {_SUM} AS Total_Claim_Amount FROM clean")
DISTINCT_CUSTOMERS_SQL = _on_clean("SELECT count(DISTINCT Customer_ID) AS Num_Customers FROM clean")
DISTINCT_POLICIES_SQL = _on_clean("SELECT count(DISTINCT Policy_ID) AS Num_Policies FROM clean")
CLAIMS_BY_POLICY_TYPE_SQL = _on_clean("SELECT Policy_Type, count(*) AS Claim_Count FROM clean GROUP BY 1")
CLEAN_ROW_COUNT_SQL = _on_clean("SELECT count(*) AS Num_Policies FROM clean")
CLAIMS_BY_STATUS_SQL = _on_clean("SELECT Claim_Status, count(*) AS total_claims FROM clean GROUP BY 1")
AVG_CLAIM_BY_POLICY_TYPE_SQL = _on_clean(
    f"SELECT Policy_Type, {_avg_2dp('Claim_Amount')} AS Avg_Claim_Amount FROM clean GROUP BY 1")
CLAIMS_BY_FRAUD_FLAG_SQL = _on_clean("SELECT Fraud_Flag, count(*) AS num_claims FROM clean GROUP BY 1")
CLAIMS_BY_PROVINCE_SQL = _on_clean(
    f"SELECT Province, count(*) AS Claim_Count, {_SUM} AS Total_Claim_Amount FROM clean GROUP BY 1")
MONTHLY_CLAIM_TREND_SQL = _on_clean(
    f"SELECT {_month()} AS claim_month, count(*) AS num_claims FROM clean GROUP BY 1")
TOP_CLAIMS_SQL = _on_clean(
    "SELECT CAST(row_number() OVER (ORDER BY Claim_Amount DESC NULLS LAST, Claim_ID ASC NULLS LAST, "
    "Policy_ID ASC NULLS LAST) AS INTEGER) AS rank, Claim_ID, Policy_ID, Claim_Amount FROM clean "
    "ORDER BY rank LIMIT 5")
DUPLICATE_CLAIM_IDS_SQL = _on_clean(
    "SELECT Claim_ID, count(*) AS n_rows, count(DISTINCT Claim_Amount) AS n_amounts, "
    "count(DISTINCT Claim_Status) AS n_statuses FROM clean WHERE Claim_ID IS NOT NULL AND Claim_ID <> '' "
    "GROUP BY 1 HAVING count(*) >= 2")

HEADLINE_KPIS_SQL = _on_clean(
    f"SELECT count(*) AS num_claims, count(DISTINCT Customer_ID) AS num_customers, "
    f"{_SUM} AS total_claim_amount, count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims FROM clean")
APPROVED_CLAIM_AMOUNT_SQL = _on_clean(
    f"SELECT count(*) FILTER (WHERE {_APPROVED}) AS approved_claims, "
    f"CAST(sum(Claim_Amount) FILTER (WHERE {_APPROVED}) AS DECIMAL(28,2)) AS approved_claim_amount FROM clean")
APPROVAL_RATE_SQL = _on_clean(
    f"SELECT count(*) AS num_claims, count(*) FILTER (WHERE {_APPROVED}) AS approved_claims, "
    f"CAST(count(*) FILTER (WHERE {_APPROVED}) AS DOUBLE) / nullif(count(*), 0) AS approval_rate FROM clean")
CLAIM_VALUE_BY_POLICY_TYPE_SQL = _on_clean(
    f"SELECT *, CAST(rank() OVER (ORDER BY Claim_Count DESC) AS INTEGER) AS count_rank, "
    f"CAST(rank() OVER (ORDER BY Total_Claim_Amount DESC) AS INTEGER) AS value_rank FROM ("
    f"SELECT Policy_Type, count(*) AS Claim_Count, {_SUM} AS Total_Claim_Amount FROM clean GROUP BY 1)")
CLAIM_VALUE_BY_GENDER_SQL = _on_clean(
    f"SELECT Gender, count(*) AS Claim_Count, {_SUM} AS Total_Claim_Amount FROM clean GROUP BY 1")
RISK_BY_AGE_BAND_SQL = _on_clean(
    f"SELECT {_band()} AS age_band, count(*) AS num_claims, {_SUM} AS total_claim_amount, "
    f"count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims, "
    f"CAST(count(*) FILTER (WHERE {_FRAUD}) AS DOUBLE) / count(*) AS fraud_rate FROM clean GROUP BY 1")


def _fraud_exposure(by: str) -> str:
    return _on_clean(
        f"SELECT {by}, num_claims, fraud_claims, fraud_amount, "
        f"CAST(fraud_claims AS DOUBLE) / num_claims AS fraud_rate, "
        f"CAST(fraud_claims AS DOUBLE) / nullif(sum(fraud_claims) OVER (), 0) AS fraud_share FROM ("
        f"SELECT {by}, count(*) AS num_claims, count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims, "
        f"CAST(coalesce(sum(Claim_Amount) FILTER (WHERE {_FRAUD}), 0) AS DECIMAL(28,2)) AS fraud_amount "
        f"FROM clean GROUP BY 1)")


FRAUD_BY_POLICY_TYPE_SQL = _fraud_exposure("Policy_Type")
FRAUD_BY_PROVINCE_SQL = _fraud_exposure("Province")
PREMIUM_TREND_SQL = _on_clean(
    f"SELECT {_month()} AS claim_month, count(*) AS num_claims, "
    f"CAST(sum(Premium_Amount) AS DECIMAL(28,2)) AS total_premium, "
    f"{_avg_2dp('Premium_Amount')} AS avg_premium FROM clean GROUP BY 1")

_PERIOD = "Claim_Date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"
CLAIM_SEASONALITY_SQL = _on_clean(
    f"SELECT month, num_claims, total_claim_amount, "
    f"CAST(num_claims AS DOUBLE) / sum(num_claims) OVER () AS share FROM ("
    f"SELECT CAST(month(Claim_Date) AS INTEGER) AS month, count(*) AS num_claims, {_SUM} AS total_claim_amount "
    f"FROM clean WHERE {_PERIOD} GROUP BY 1)")
REPORTING_PERIOD_KPIS_SQL = _on_clean(
    f"SELECT DATE '2024-01-01' AS period_start, DATE '2025-12-31' AS period_end, count(*) AS num_claims, "
    f"count(DISTINCT Customer_ID) AS num_customers, {_SUM} AS total_claim_amount, "
    f"CAST(sum(Claim_Amount) FILTER (WHERE {_APPROVED}) AS DECIMAL(28,2)) AS approved_claim_amount, "
    f"CAST(count(*) FILTER (WHERE {_APPROVED}) AS DOUBLE) / nullif(count(*), 0) AS approval_rate, "
    f"count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims FROM clean WHERE {_PERIOD}")
CUSTOMER_DEMOGRAPHICS_SQL = _on_clean(
    f"SELECT Gender, {_band()} AS age_band, count(DISTINCT Customer_ID) AS num_customers, "
    f"count(*) AS num_claims, {_SUM} AS total_claim_amount FROM clean GROUP BY 1, 2")
CLAIMS_DASHBOARD_FACTS_SQL = _on_clean(
    f"SELECT {_month()} AS claim_month, Province, Policy_Type, count(*) AS num_claims, "
    f"{_SUM} AS total_claim_amount, count(*) FILTER (WHERE {_APPROVED}) AS approved_claims, "
    f"CAST(coalesce(sum(Claim_Amount) FILTER (WHERE {_APPROVED}), 0) AS DECIMAL(28,2)) AS approved_amount, "
    f"count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims, "
    f"CAST(coalesce(sum(Claim_Amount) FILTER (WHERE {_FRAUD}), 0) AS DECIMAL(28,2)) AS fraud_amount "
    f"FROM clean GROUP BY 1, 2, 3")
CLAIMS_ROLLUP_SQL = _on_clean(
    f"SELECT 'province_type' AS level, Province, Policy_Type, count(*) AS num_claims, {_SUM} AS total_claim_amount "
    f"FROM clean GROUP BY 2, 3 UNION ALL "
    f"SELECT 'province', Province, NULL, count(*), {_SUM} FROM clean GROUP BY 2 UNION ALL "
    f"SELECT 'type', NULL, Policy_Type, count(*), {_SUM} FROM clean GROUP BY 3 UNION ALL "
    f"SELECT 'all', NULL, NULL, count(*), {_SUM} FROM clean")
RISK_RANKING_SQL = _on_clean(
    "SELECT dimension, segment, num_claims, total_claim_amount, fraud_claims, " + ", ".join(
        f"CAST(rank() OVER (PARTITION BY dimension ORDER BY {by} DESC) AS INTEGER) AS {name}" for name, by in (
            ("claims_position", "num_claims"), ("value_position", "total_claim_amount"), ("fraud_position", "fraud_claims")))
    + " FROM (" + " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, {key} AS segment, count(*) AS num_claims, {_SUM} AS total_claim_amount, "
        f"count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims FROM clean GROUP BY 2" for name, key in (
            ("Policy_Type", "Policy_Type"), ("Province", "Province"), ("age_band", _band()), ("Gender", "Gender"))) + ")")
PROVINCE_CLAIM_SURGES_SQL = _on_clean(
    f"SELECT Province, claim_month, num_claims, total_claim_amount, baseline_claims, "
    f"num_claims / nullif(baseline_claims, 0) AS surge_ratio FROM ("
    f"SELECT p.*, CASE WHEN claim_month >= strftime((SELECT min(Claim_Date) FROM clean f WHERE f.Province = p.Province) "
    f"+ INTERVAL 12 MONTH, '%Y-%m') THEN (SELECT count(*) FROM clean c WHERE c.Province = p.Province "
    f"AND date_trunc('month', c.Claim_Date) >= strptime(p.claim_month || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH "
    f"AND date_trunc('month', c.Claim_Date) < strptime(p.claim_month || '-01', '%Y-%m-%d')) / 12.0::DOUBLE END AS baseline_claims "
    f"FROM (SELECT Province, {_month()} AS claim_month, count(*) AS num_claims, {_SUM} AS total_claim_amount "
    f"FROM clean WHERE Claim_Date IS NOT NULL GROUP BY 1, 2) p)")
FRAUD_MATRIX_SQL = _on_clean(
    f"SELECT Province, Policy_Type, count(*) AS num_claims, count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims, "
    f"CAST(count(*) FILTER (WHERE {_FRAUD}) AS DOUBLE) / count(*) AS fraud_rate FROM clean GROUP BY 1, 2")
APPROVAL_RATE_BY_PROVINCE_SQL = _on_clean(
    f"SELECT Province, count(*) AS num_claims, count(*) FILTER (WHERE {_APPROVED}) AS approved_claims, "
    f"CAST(count(*) FILTER (WHERE {_APPROVED}) AS DOUBLE) / count(*) AS approval_rate, "
    f"CAST(coalesce(sum(Claim_Amount) FILTER (WHERE {_APPROVED}), 0) AS DECIMAL(28,2)) AS approved_amount "
    f"FROM clean GROUP BY 1")
CUSTOMER_CLAIM_HISTORY_SQL = _on_clean(
    f"SELECT Customer_ID, count(*) AS num_claims, count(DISTINCT Policy_ID) AS num_policies, "
    f"{_SUM} AS total_claim_amount, count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims, "
    f"min(Claim_Date) AS first_claim_date, max(Claim_Date) AS last_claim_date "
    f"FROM clean WHERE Customer_ID IS NOT NULL GROUP BY 1")
FREQUENT_CLAIMANTS_SQL = _on_clean(
    f"SELECT CAST(row_number() OVER (ORDER BY num_claims DESC, total_claim_amount DESC NULLS LAST, "
    f"Customer_ID ASC) AS INTEGER) AS rank, * FROM ("
    f"SELECT Customer_ID, count(*) AS num_claims, {_SUM} AS total_claim_amount FROM clean "
    f"WHERE Customer_ID IS NOT NULL AND Customer_ID NOT IN ('Unknown Customer', '') GROUP BY 1) "
    f"ORDER BY rank LIMIT 20")
POLICY_CLAIM_SUMMARY_SQL = _on_clean(
    f"SELECT Policy_ID, count(*) AS num_claims, count(DISTINCT Customer_ID) AS num_customers, "
    f"{_SUM} AS total_claim_amount, count(*) FILTER (WHERE {_FRAUD}) AS fraud_claims, "
    f"min(Claim_Date) AS first_claim_date FROM clean "
    f"WHERE Policy_ID IS NOT NULL AND Policy_ID <> '' GROUP BY 1")

# Clean rows with the first load (smallest loaded_at, then source_file) of
# the feed rows that stage to each.
INCREMENTAL_CLEAN_LOAD_SQL = (
    f"WITH s AS (SELECT {_STAGED_COLUMNS}, loaded_at, source_file FROM claim_feed), "
    f"v AS (SELECT * FROM s WHERE {_VALID}) "
    "SELECT * EXCLUDE (rn) FROM (SELECT Policy_ID, Claim_ID, Age, Customer_ID, Gender, Province, "
    "Policy_Type, Policy_Status, Claim_Status, Claim_Date, Join_Date, Claim_Amount, Monthly_Income, "
    "Premium_Amount, Fraud_Flag, loaded_at AS first_loaded_at, source_file AS first_source_file, "
    "row_number() OVER (PARTITION BY Policy_ID, Claim_ID, Age, Customer_ID, Gender, Province, Policy_Type, "
    "Policy_Status, Claim_Status, Claim_Date, Join_Date, Claim_Amount, Monthly_Income, Premium_Amount, "
    "Fraud_Flag ORDER BY loaded_at, source_file) AS rn FROM v) WHERE rn = 1")

# Streaming jobs end with the same results as their batch counterparts.
STREAM_CLEAN_CLAIMS_SQL = CLEAN_CLAIMS_SQL
STREAM_CLAIMS_BY_PROVINCE_SQL = CLAIMS_BY_PROVINCE_SQL
STREAM_MONTHLY_CLAIMS_SQL = MONTHLY_CLAIM_TREND_SQL
STREAM_DAILY_LOAD_COUNTS_SQL = (
    f"WITH r AS (SELECT CAST(loaded_at AS DATE) AS load_date, source_file, "
    f"CAST(loaded_at AS DATE) - {_date('Claim_Date')} AS lag FROM claim_feed) "
    "SELECT load_date, count(DISTINCT source_file) AS files, count(*) AS raw_rows, "
    "count(*) FILTER (WHERE lag > 30) AS late_rows FROM r GROUP BY load_date")

CLAIMS_BY_BRANCH_SQL = (
    f"WITH s AS (SELECT regexp_extract(source_file, '_([^_/]+)\\.[A-Za-z]+$', 1) AS branch, source_file, "
    f"loaded_at, Claim_Date AS raw_claim_date, {_STAGED_COLUMNS} FROM claim_feed) "
    "SELECT branch, count(DISTINCT source_file) AS files, count(*) AS raw_rows, "
    f"count(*) FILTER (WHERE coalesce({_VALID}, false)) AS valid_rows, "
    "count(*) FILTER (WHERE raw_claim_date IS NOT NULL AND trim(raw_claim_date, ' ') <> '' "
    "AND Claim_Date IS NULL) AS unparsed_claim_dates, "
    "count(*) FILTER (WHERE CAST(loaded_at AS DATE) - Claim_Date > 30) AS late_rows, "
    "CAST(count(*) FILTER (WHERE coalesce(" + _VALID + ", false)) AS DOUBLE) / count(*) AS valid_share "
    "FROM s GROUP BY branch")

RESENT_CLAIM_CHANGES_SQL = (
    f"WITH l AS ({INCREMENTAL_CLEAN_LOAD_SQL}), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY Claim_ID ORDER BY first_loaded_at, first_source_file, "
    "Claim_Status, Claim_Amount) AS a, row_number() OVER (PARTITION BY Claim_ID ORDER BY first_loaded_at DESC, "
    "first_source_file DESC, Claim_Status DESC, Claim_Amount DESC) AS z, count(*) OVER (PARTITION BY Claim_ID) AS n "
    "FROM l WHERE Claim_ID IS NOT NULL AND Claim_ID <> '') "
    "SELECT f.Claim_ID, f.n AS versions, f.first_loaded_at, t.first_loaded_at AS last_loaded_at, "
    "f.Claim_Status AS first_status, t.Claim_Status AS last_status, f.Claim_Amount AS first_amount, "
    "t.Claim_Amount AS last_amount, CAST(CAST(t.first_loaded_at AS DATE) - CAST(f.first_loaded_at AS DATE) AS INTEGER) "
    "AS days_between FROM o f JOIN o t ON f.Claim_ID = t.Claim_ID AND f.a = 1 AND t.z = 1 WHERE f.n >= 2")

PREMIUM_TO_CLAIM_RATIO_SQL = _on_clean(
    "SELECT Policy_Type, Province, count(*) AS num_claims, "
    "CAST(sum(Premium_Amount) AS DECIMAL(28,2)) AS total_premium, "
    f"{_SUM} AS total_claim_amount, "
    "CAST(sum(Premium_Amount) AS DOUBLE) / nullif(CAST(sum(Claim_Amount) AS DOUBLE), 0) AS premium_to_claim "
    "FROM clean GROUP BY 1, 2")

# Claims over time, customers and verification, from every version of a claim
# with its first load.
_FIELDS = ", ".join(_CLAIM_FIELDS)
_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ["first_loaded_at", "first_source_file", *_CLAIM_FIELDS])
CURRENT_CLAIMS_SQL = (
    f"WITH l AS ({INCREMENTAL_CLEAN_LOAD_SQL}) SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER c AS n_versions, "
    f"row_number() OVER (PARTITION BY Claim_ID ORDER BY {_NEWEST_FIRST}) AS rn FROM l WHERE Claim_ID <> '' "
    "WINDOW c AS (PARTITION BY Claim_ID)) WHERE rn = 1 "
    "UNION ALL SELECT *, 1 FROM l WHERE coalesce(Claim_ID, '') = ''")

_KNOWN_CUSTOMER = "coalesce(Customer_ID, '') NOT IN ('', 'Unknown Customer')"


def _settled(field: str) -> str:
    known = f"{field} IS NOT NULL AND CAST({field} AS VARCHAR) <> 'Unknown'"
    return (f"SELECT Customer_ID, {field} AS v, count(*) OVER (PARTITION BY Customer_ID) AS n_values, row_number() OVER "
            f"(PARTITION BY Customer_ID ORDER BY count(*) DESC, max(first_loaded_at) DESC, {field} DESC) AS rn "
            f"FROM l WHERE {_KNOWN_CUSTOMER} AND {known} GROUP BY Customer_ID, {field}")


CUSTOMER_MASTER_SQL = (
    f"WITH l AS ({INCREMENTAL_CLEAN_LOAD_SQL}), g AS ({_settled('Gender')}), p AS ({_settled('Province')}), "
    f"i AS ({_settled('Monthly_Income')}) "
    "SELECT c.Customer_ID, Age, g.v AS Gender, p.v AS Province, i.v AS Monthly_Income, "
    "coalesce(g.n_values, 0) AS n_genders, coalesce(p.n_values, 0) AS n_provinces, coalesce(i.n_values, 0) AS n_incomes "
    f"FROM (SELECT Customer_ID, max(Age) AS Age FROM l WHERE {_KNOWN_CUSTOMER} GROUP BY 1) c "
    + " ".join(f"LEFT JOIN {t} ON {t}.Customer_ID = c.Customer_ID AND {t}.rn = 1" for t in "gpi"))

CLAIM_BURSTS_SQL = (
    f"WITH c AS (SELECT * FROM ({CURRENT_CLAIMS_SQL}) WHERE Claim_Date IS NOT NULL AND {_KNOWN_CUSTOMER}), "
    "s AS (SELECT *, coalesce(Claim_Date - lag(Claim_Date) OVER (PARTITION BY Customer_ID ORDER BY Claim_Date) > 7, true) "
    "AS starts FROM c), b AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY Customer_ID ORDER BY Claim_Date "
    "RANGE UNBOUNDED PRECEDING) AS burst FROM s) "
    "SELECT Customer_ID, min(Claim_Date) AS burst_start, max(Claim_Date) AS burst_end, count(*) AS num_claims, "
    f"count(DISTINCT nullif(Policy_ID, '')) AS num_policies, {_SUM} AS total_claim_amount, "
    "count(*) FILTER (WHERE Fraud_Flag = 'Yes') AS fraud_claims FROM b GROUP BY Customer_ID, burst HAVING count(*) >= 2")

CLAIMS_BEFORE_COVER_SQL = (
    f"WITH c AS ({CURRENT_CLAIMS_SQL}), p AS (SELECT Policy_ID, min(Join_Date) AS policy_start FROM c "
    "WHERE Policy_ID <> '' GROUP BY 1) SELECT Claim_ID, Policy_ID, Customer_ID, Claim_Date, policy_start, "
    "CAST(policy_start - Claim_Date AS INTEGER) AS days_before_start, Claim_Amount FROM c JOIN p USING (Policy_ID) "
    "WHERE Claim_Status = 'Approved' AND Claim_Date < policy_start")

CLAIM_DEVELOPMENT_TRIANGLE_SQL = (
    f"WITH l AS ({INCREMENTAL_CLEAN_LOAD_SQL}), g AS (SELECT strftime(Claim_Date, '%Y-%m') AS claim_month, "
    "CAST(datediff('month', Claim_Date, CAST(first_loaded_at AS DATE)) AS INTEGER) AS dev_month, count(*) AS new_claims, "
    f"{_SUM} AS new_amount FROM l WHERE Claim_Date IS NOT NULL GROUP BY 1, 2) "
    "SELECT *, claims_to_date::DOUBLE / (SELECT sum(new_claims) FROM g WHERE claim_month = r.claim_month) AS reported_share "
    "FROM (SELECT a.*, sum(b.new_claims) AS claims_to_date, CAST(sum(b.new_amount) AS DECIMAL(28,2)) AS amount_to_date "
    "FROM g a JOIN g b ON a.claim_month = b.claim_month AND b.dev_month <= a.dev_month GROUP BY ALL) r")

CLEANING_IMPACT_SQL = (
    f"WITH s AS ({STAGED_CLAIMS_SQL}), d AS (SELECT DISTINCT * FROM s), "
    f"c AS (SELECT * FROM d WHERE {_VALID}) "
    "SELECT *, clean_rows::DOUBLE / staged_rows AS kept_share FROM ("
    "SELECT Province, count(*) AS staged_rows, count(*) - (SELECT count(*) FROM d WHERE Province = s.Province) AS repeated_rows, "
    f"(SELECT count(*) FROM d WHERE Province = s.Province AND NOT coalesce({_VALID}, false)) AS invalid_rows, "
    "(SELECT count(*) FROM c WHERE Province = s.Province) AS clean_rows, "
    "CAST(coalesce(sum(Claim_Amount), 0) AS DECIMAL(28,2)) AS staged_amount, "
    "CAST(coalesce((SELECT sum(Claim_Amount) FROM c WHERE Province = s.Province), 0) AS DECIMAL(28,2)) AS clean_amount "
    "FROM s GROUP BY Province)")

# A report is a policy's most frequent status of one load; a period begins
# where the report before differs and ends where the next one begins.
POLICY_STATUS_HISTORY_SQL = (
    f"WITH l AS ({INCREMENTAL_CLEAN_LOAD_SQL}), r AS (SELECT * FROM (SELECT Policy_ID, first_loaded_at AS t, Policy_Status AS s, "
    "row_number() OVER (PARTITION BY Policy_ID, first_loaded_at ORDER BY count(*) DESC, Policy_Status) AS rn FROM l "
    "WHERE Policy_ID <> '' AND Policy_Status <> 'Unknown' GROUP BY 1, 2, 3) WHERE rn = 1), "
    "p AS (SELECT *, lag(s) OVER (PARTITION BY Policy_ID ORDER BY t) AS before FROM r) "
    "SELECT Policy_ID, t AS valid_from, lead(t) OVER (PARTITION BY Policy_ID ORDER BY t) AS valid_to, s AS Policy_Status "
    "FROM p WHERE before IS DISTINCT FROM s")

CLAIMS_ON_INACTIVE_POLICIES_SQL = (
    f"WITH c AS ({CURRENT_CLAIMS_SQL}), h AS ({POLICY_STATUS_HISTORY_SQL}) "
    "SELECT Claim_ID, c.Policy_ID, Customer_ID, Claim_Date, h.Policy_Status AS status_then, valid_from AS status_since, "
    "Claim_Amount FROM c JOIN h ON c.Policy_ID = h.Policy_ID AND CAST(valid_from AS DATE) <= Claim_Date "
    "AND (valid_to IS NULL OR CAST(valid_to AS DATE) > Claim_Date) "
    "WHERE Claim_Status = 'Approved' AND h.Policy_Status <> 'Active'")


def _drift_value(field: str) -> str:
    if field in ("Gender", "Province", "Policy_Type", "Policy_Status", "Claim_Status", "Fraud_Flag"):
        return field
    return f"regexp_replace(regexp_replace(regexp_replace({field}, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')"


FIELD_DRIFT_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS field, strftime(loaded_at, '%Y-%m') AS m, {_drift_value(f)} AS v FROM claim_feed" for f in _CLAIM_FIELDS)
    + "), n AS (SELECT field, m, v, count(*) AS n FROM v GROUP BY ALL), "
    "mm AS (SELECT m, lag(m) OVER (ORDER BY m) AS prev FROM (SELECT DISTINCT m FROM n)), "
    "t AS (SELECT field, m, sum(n) AS t FROM n GROUP BY ALL), s AS (SELECT n.*, n::DOUBLE / t AS share FROM n JOIN t USING (field, m)), "
    "pairs AS (SELECT field, mm.m, v, share AS now, 0 AS was FROM s JOIN mm ON s.m = mm.m WHERE prev IS NOT NULL "
    "UNION ALL SELECT field, mm.m, v, 0, share FROM s JOIN mm ON s.m = mm.prev), "
    "d AS (SELECT field, m, sum(abs(change)) / 2 AS drift FROM (SELECT field, m, v, sum(now) - sum(was) AS change FROM pairs "
    "GROUP BY ALL) GROUP BY ALL), "
    "f AS (SELECT *, min(m) OVER (PARTITION BY field, v) AS first_m FROM n), "
    "w AS (SELECT field, m, sum(n) AS new_rows, first(v ORDER BY v IS NULL, n DESC, v) AS new_value FROM f WHERE m = first_m GROUP BY ALL) "
    "SELECT field, m AS load_month, drift, coalesce(new_rows, 0) AS new_rows, new_value FROM d LEFT JOIN w USING (field, m)")

# Claims that came in twice, over any table of clean claims named `claims`.
DOUBLE_CLAIMS_SQL = (
    "WITH c AS (SELECT Customer_ID, Claim_Amount, Claim_Date, nullif(Claim_ID, '') AS id FROM claims "
    f"WHERE Claim_Amount > 0 AND {_KNOWN_CUSTOMER}) SELECT DISTINCT a.id AS Claim_ID, b.id AS copy_id, a.Customer_ID, "
    "a.Claim_Amount, CAST(levenshtein(a.id, b.id) AS INTEGER) AS id_edits FROM c a JOIN c b ON a.Customer_ID = b.Customer_ID "
    "AND a.Claim_Amount = b.Claim_Amount AND (a.Claim_Date = b.Claim_Date OR a.Claim_Date IS NULL OR b.Claim_Date IS NULL) "
    "WHERE a.id IS NOT NULL AND (b.id IS NULL OR a.id < b.id)")

# Claims of the extracts and of the broker files, the latter parsed into a
# table named `broker_claims`.
CLEAN_ALL_SOURCES_SQL = (
    f"WITH s AS (SELECT {_STAGED_COLUMNS}, 1 AS e, 0 AS b FROM claim_feed "
    f"UNION ALL SELECT {_STAGED_COLUMNS}, 0, 1 FROM broker_claims) "
    f"SELECT {_FIELDS}, sum(e) AS extract_rows, sum(b) AS broker_rows FROM s WHERE {_VALID} GROUP BY ALL")

# The chain ladder: growth from one age to the next over the months old enough
# to show it, multiplied from a month's own age on.
FINAL_CLAIMS_FORECAST_SQL = (
    f"WITH t AS ({CLAIM_DEVELOPMENT_TRIANGLE_SQL}), "
    "n AS (SELECT *, CAST(left(claim_month, 4) AS INTEGER) * 12 + CAST(right(claim_month, 2) AS INTEGER) AS m FROM t), "
    "a AS (SELECT *, CAST((SELECT max(m + dev_month) FROM n) - m AS INTEGER) AS age_months FROM n), "
    "c AS (SELECT * FROM a WHERE age_months >= 0), k AS (SELECT unnest(range((SELECT max(age_months) FROM c))) AS k), "
    "g AS (SELECT k, coalesce(sum(new_claims) FILTER (WHERE dev_month <= k + 1) / nullif(sum(new_claims) FILTER (WHERE dev_month <= k), 0), 1) AS gc, "
    "coalesce(sum(new_amount) FILTER (WHERE dev_month <= k + 1)::DOUBLE / nullif(sum(new_amount) FILTER (WHERE dev_month <= k), 0)::DOUBLE, 1) AS ga "
    "FROM k JOIN c ON age_months > k GROUP BY k) "
    "SELECT claim_month, age_months, sum(new_claims) AS claims_to_date, CAST(sum(new_amount) AS DECIMAL(28,2)) AS amount_to_date, "
    "sum(new_claims) * coalesce((SELECT product(gc ORDER BY k DESC) FROM g WHERE k >= age_months), 1) AS expected_claims, "
    "sum(new_amount)::DOUBLE * coalesce((SELECT product(ga ORDER BY k DESC) FROM g WHERE k >= age_months), 1) AS expected_amount "
    "FROM c GROUP BY claim_month, age_months")

# Verification's work list; double claims are read from the table `claims` of
# all sources' clean claims.
CLAIMS_TO_VERIFY_SQL = (
    f"WITH c AS ({CURRENT_CLAIMS_SQL}), b AS ({CLAIM_BURSTS_SQL}), d AS ({DOUBLE_CLAIMS_SQL}), s AS ({PROVINCE_CLAIM_SURGES_SQL}), "
    "f AS (SELECT Claim_ID, Policy_ID, Customer_ID, Province, Claim_Status, Claim_Date, Claim_Amount, "
    "coalesce(Fraud_Flag = 'Yes', false) AS flagged_fraud, "
    f"Claim_ID IN (SELECT Claim_ID FROM ({CLAIMS_BEFORE_COVER_SQL}) WHERE Claim_ID IS NOT NULL) AS before_cover, "
    f"Claim_ID IN (SELECT Claim_ID FROM ({CLAIMS_ON_INACTIVE_POLICIES_SQL}) WHERE Claim_ID IS NOT NULL) AS inactive_policy, "
    "EXISTS (SELECT 1 FROM b WHERE b.Customer_ID = c.Customer_ID AND c.Claim_Date BETWEEN burst_start AND burst_end) AS in_burst, "
    "Claim_ID IN (SELECT Claim_ID FROM d UNION SELECT copy_id FROM d WHERE copy_id IS NOT NULL) AS double_claim "
    "FROM c WHERE Claim_ID <> '') "
    "SELECT f.*, CAST(flagged_fraud AS INTEGER) + CAST(before_cover AS INTEGER) + CAST(inactive_policy AS INTEGER) "
    "+ CAST(in_burst AS INTEGER) + CAST(double_claim AS INTEGER) AS n_findings, surge_ratio "
    "FROM f LEFT JOIN s ON s.Province IS NOT DISTINCT FROM f.Province AND s.claim_month = strftime(f.Claim_Date, '%Y-%m') "
    "WHERE flagged_fraud OR before_cover OR inactive_policy OR in_burst OR double_claim")
