"""Edge cases of the column standardisers and of broker CSV parsing, on
small literal inputs.  Every value here is made up for the tests, dirt
included."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimkit.functions import parse, rules, standardize
from claimkit.sources import broker_csv

NBSP = " "


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r.value for r in df.select(fn(F.col("raw")).alias("value")).collect()]


def test_parse_int(spark):
    got = apply(spark, parse.parse_int, [None, "", "N/A", "42.0", " 42 ", "-7", "+5", "007",
                                         "99999999999", "\t42", "1e3", " 12"])
    assert got == [None, None, None, None, 42, -7, 5, 7, None, None, None, 12]


def test_parse_money(spark):
    got = apply(spark, parse.parse_money, [" R 1,234.50 ", "1234,50", "-R12", "r100", "1 234.50", "N/A",
                                           None, "", "R", "0", "12.345", "-12.345", "1e3", "12.",
                                           "99999999999999999.99", "R1,234"])
    assert got == [Decimal("1234.50"), Decimal("123450.00"), Decimal("-12.00"), None, None, None,
                   None, None, None, Decimal("0.00"), Decimal("12.35"), Decimal("-12.35"), None, None,
                   None, Decimal("1234.00")]


def test_parse_money_does_not_map_single_characters(spark):
    """`translate` looks up every character, which took most of the time of staging."""
    read = spark.range(1).select(parse.parse_money(F.lit("R 1,234.50")), parse.parse_money(F.col("id").cast("string")))
    assert "translate(" not in read._jdf.queryExecution().toString()


def test_parse_date(spark):
    got = apply(spark, parse.parse_date, ["2023-06-07", "2023/06/07", "07-Jun-2023", "07-JUN-2023",
                                          "07-jun-2023", " 2023-06-07", "2023-6-7", "07/06/2023",
                                          "07-June-2023", "2023-06-07 10:00", "2023-02-30", "30-Feb-2023",
                                          "", None, "2023-06-07\n", "07-Xyz-2023"])
    d = datetime.date(2023, 6, 7)
    assert got == [d, d, d, d, d] + [None] * 11


def test_listed_date_layouts_need_no_datetime_pattern(spark):
    """They read as a datetime pattern would, which takes several times longer."""
    days = spark.sql("SELECT explode(sequence(DATE'1899-12-01', DATE'2101-01-31', INTERVAL 9 DAYS)) AS day")
    for layout in rules.DATE_LAYOUTS:
        texts = days.select("day", F.date_format("day", layout[1]).alias("raw"))
        read = texts.select("day", parse.parse_date("raw").alias("value"))
        assert "gettimestamp" not in read._jdf.queryExecution().toString().lower()
        assert read.filter(~F.col("day").eqNullSafe(F.col("value"))).count() == 0
    other = ((r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),)
    assert apply(spark, lambda c: parse.parse_date(c, other), ["07/06/2023", "2023-06-07"]) == [datetime.date(2023, 6, 7), None]


def test_gender(spark):
    got = apply(spark, standardize.standardize_gender,
                [None, "", "  ", " male ", "M", "f", "FEMALE", "Other", "X", f"Male{NBSP}", "\tm"])
    assert got == [None, "Unknown", "Unknown", "Male", "Male", "Female", "Female", "Other", "X",
                   f"Male{NBSP}", "\tm"]


def test_province(spark):
    got = apply(spark, standardize.standardize_province,
                [None, "", " ", "KZN", "kwazulu natal", " w c", "WC", "NC", "north-west", "N/A", "\t",
                 "north west", "gauteng is big"])
    assert got == ["Unknown", "Unknown", "Unknown", "KwaZulu-Natal", "KwaZulu-Natal", "W C", "Western Cape",
                   "Nc", "North-west", "N/a", "\t", "North West", "Gauteng Is Big"]


def test_categories_and_flags(spark):
    assert apply(spark, standardize.standardize_title, [None, " ", " motor VEHICLE ", "Canceled"]) == \
        ["Unknown", "Unknown", "Motor Vehicle", "Canceled"]
    assert apply(spark, standardize.standardize_fraud_flag,
                 [None, "", " YES ", "y", "1", "No", "n", "0", "true", "?", "unknown"]) == \
        ["Unknown", "Unknown", "Yes", "Yes", "Yes", "No", "No", "No", "Unknown", "Unknown", "Unknown"]
    assert apply(spark, standardize.fill_blank, [None, "", "  ", " cus1 ", "CUS2"]) == \
        [None, "Unknown Customer", "Unknown Customer", "cus1", "CUS2"]
    assert apply(spark, standardize.trim_text, [None, "  ", " a b ", f"{NBSP}x "]) == \
        [None, "", "a b", f"{NBSP}x"]


# Made-up broker file lines for the parser tests.
HEADER = ("Claim_ID,Policy_ID,Age,Customer_ID,Gender,Province,Policy_Type,Policy_Status,"
          "Claim_Status,Claim_Date,Join_Date,Claim_Amount,Monthly_Income,Premium_Amount,Fraud_Flag")
GOOD = 'CLM1,POL1, 42 ,CUS1,M,"Cape, West",Life,Active,Approved,2023-01-01,,"R1,234.50","say ""hi""",10,No'


def lines_df(spark, rows):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f, n, line, t, 1) for f, n, line in rows],
                                 "source_file string, line_no bigint, line string, loaded_at timestamp_ntz, "
                                 "load_id bigint")


def test_ingest_and_quarantine(spark):
    rows = [
        ("a.csv", 1, "﻿" + HEADER.lower() + "\r"),
        ("a.csv", 2, GOOD + "\r"),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, HEADER),
        ("a.csv", 5, 'CLM2,POL2,1,"unterminated,x'),
        ("a.csv", 6, "CLM3,POL3"),
        ("a.csv", 7, GOOD.replace(",", ";")),
        ("a.csv", 8, GOOD + ",extra"),
        ("a.csv", 9, GOOD),
        ("b.csv", 1, HEADER),
        ("b.csv", 2, ""),
    ]
    df = lines_df(spark, rows)
    ingested = broker_csv.ingest_lines(df).orderBy("line_no").collect()
    assert [r.line_no for r in ingested] == [2, 9]
    r = ingested[0]
    assert (r.Claim_ID, r.Policy_ID, r.Age, r.Province, r.Join_Date, r.Claim_Amount, r.Monthly_Income,
            r.Fraud_Flag) == ("CLM1", "POL1", " 42 ", "Cape, West", None, "R1,234.50", 'say "hi"', "No")
    bad = {(x.source_file, x.line_no): x.reason for x in broker_csv.quarantine_lines(df).collect()}
    assert bad == {("a.csv", 3): "empty", ("a.csv", 4): "header", ("a.csv", 5): "unterminated_quote",
                   ("a.csv", 6): "field_count", ("a.csv", 7): "field_count", ("a.csv", 8): "field_count",
                   ("b.csv", 2): "empty"}


def test_headerless_fields(spark):
    rows = [("a.csv", 1, "﻿x,y"), ("a.csv", 2, ',"a,b",,"c""d"\r'), ("a.csv", 3, ""),
            ("a.csv", 4, 'p,"open, to end'), ("a.csv", 5, ",")]
    got = {r.line_no: r.fields for r in broker_csv.headerless_fields(lines_df(spark, rows)).collect()}
    assert got == {1: ["x", "y"], 2: [None, "a,b", None, 'c"d'], 4: ["p", "open, to end"], 5: [None, None]}


@pytest.mark.parametrize("n", [1, 5000])
def test_long_quoted_field(spark, n):
    note = "word, " * n
    rows = [("a.csv", 1, f'a,"{note}",b')]
    got = broker_csv.headerless_fields(lines_df(spark, rows)).first().fields
    assert got == ["a", note, "b"]


def test_strict_parsing_fails_on_malformed_values(spark):
    ok = spark.createDataFrame([(" 42 ",), (None,), ("",)], "raw string")
    assert [r[0] for r in ok.select(parse.parse_int("raw", strict=True)).collect()] == [42, None, None]
    bad = spark.createDataFrame([("42.0",)], "raw string")
    with pytest.raises(Exception, match="not a valid whole number"):
        bad.select(parse.parse_int("raw", strict=True)).collect()
    with pytest.raises(Exception, match="not a valid amount"):
        spark.createDataFrame([("r100",)], "raw string").select(parse.parse_money("raw", strict=True)).collect()
    with pytest.raises(Exception, match="not a valid date"):
        spark.createDataFrame([(" 2023-01-01",)], "raw string").select(parse.parse_date("raw", strict=True)).collect()
