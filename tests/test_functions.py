"""Column rules on small hand-built rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketplane.functions.columns import geo_hash, is_integer_text, parse_id, parse_number_as_id
from marketplane.plans.hiring import offer_terms_parsed, offer_terms_quarantine


def test_id_parsing(spark):
    df = spark.createDataFrame(
        [("12",), ("+12",), ("-7",), (" 12",), ("12.5",), ("x",), ("",), (None,), ("99999999999999999999",)], "s string"
    )
    got = [(r["s"], r["p"], r["n"], r["ok"]) for r in df.select("s", parse_id("s").alias("p"), parse_number_as_id("s").alias("n"), is_integer_text("s").alias("ok")).collect()]
    assert got == [
        ("12", 12, 12, True),
        ("+12", 12, 12, True),
        ("-7", -7, -7, True),
        (" 12", None, 12, False),
        ("12.5", None, 13, False),
        ("x", None, None, False),
        ("", None, None, False),
        (None, None, None, False),
        ("99999999999999999999", None, None, False),
    ]


def test_geo_hash_keeps_empty_parts(spark):
    import hashlib

    df = spark.createDataFrame([("US", None, "Austin ")], "c string, s string, city string")
    got = df.select(geo_hash("c", "s", "city").alias("h")).first()["h"]
    assert got == hashlib.md5("US~!~~!~Austin ".encode()).hexdigest()


def test_offer_terms_edge_cases(spark):
    # Terms texts below are made up for the test.
    rows = [
        (1, '{"milestoneTerms":null}'),
        (2, '{"hourlyTerms":{"rate":{"amount":12.345}},"milestoneTerms":{"budget":{"amount":900}}}'),
        (3, '{"HourlyTerms":{"rate":{"amount":5}}}'),
        (4, '{"hourlyTerms":{"rate":{"amount":1}},"hourlyTerms":{"rate":{"amount":2}}}'),
        (5, ""),
        (6, '{"hourlyTerms": {"rate": {"amount": 1}'),
        (7, None),
        (8, '{"stipendTerms":{"amount":{"amount":100.005}}}'),
        (9, "[1, 2]"),
        (10, "   "),
    ]
    df = spark.createDataFrame(rows, "instance_id long, offer_terms string")
    got = {r["offer_id"]: tuple(r)[1:] for r in offer_terms_parsed(df).collect()}
    zero = Decimal("0.00")
    assert got[1] == ("Fixed", None, None, zero)
    assert got[2] == ("Fixed", Decimal("12.35"), Decimal("900.00"), zero)
    assert got[3] == (None, None, None, zero)
    assert got[4] == (None, None, None, zero)
    assert got[5] == got[6] == got[7] == (None, None, None, zero)
    assert got[8] == ("Hourly", None, None, Decimal("100.01"))
    q = {r["offer_id"]: r["reason"] for r in offer_terms_quarantine(df).collect()}
    assert q == {5: "blank", 6: "malformed", 9: "not_object", 10: "blank"}
