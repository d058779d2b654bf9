"""Column expressions on small hand-made rows: rounding, money, flags,
bands, keys and masking."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsmith.functions import columns as C


def _one(spark, expr, schema="x int", rows=((1,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def _half_away(n: int, d: int, places: int) -> Decimal:
    q = Decimal(n) / Decimal(d)
    with_ctx = (Decimal(abs(n)) * (10 ** places) * 2 + abs(d)) // (2 * abs(d))
    sign = -1 if (n < 0) != (d < 0) else 1
    assert abs(q) >= 0
    return Decimal(sign * with_ctx).scaleb(-places)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9).filter(lambda v: v != 0)),
                min_size=1, max_size=30))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(C.round_ratio(F.col("n"), F.col("d"), 2, "decimal(38,2)")).collect()]
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want


def test_round_ratio_half_cases_and_zero_divisor(spark):
    rows = [(1, 8), (-1, 8), (5, 1000), (1, 3), (2, 3), (7, 0), (None, 3), (3, None)]
    got = _one(spark, C.round_ratio(F.col("n"), F.col("d"), 2), "n long, d long", rows)
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("0.33"), Decimal("0.67"),
                   None, None, None]


def test_money_round_trip_and_large_values(spark):
    rows = [(Decimal("0.29"),), (Decimal("-12.34"),), (Decimal("2147483648.00"),), (None,)]
    cents = _one(spark, C.to_cents("m"), "m decimal(12,2)", rows)
    assert cents == [29, -1234, 214748364800, None]
    back = _one(spark, C.cents_to_dollars(C.to_cents("m")), "m decimal(12,2)", rows)
    assert back == [Decimal("0.29"), Decimal("-12.34"), Decimal("2147483648.00"), None]


def test_payment_rate_only_for_positive_billed(spark):
    rows = [(80, 100), (1, 3), (50, 0), (50, -100), (None, 100), (10, None), (-50, 100)]
    got = _one(spark, C.payment_rate("p", "b"), "p long, b long", rows)
    assert got == [Decimal("80.00"), Decimal("33.33"), Decimal("0.00"), Decimal("0.00"), None,
                   Decimal("0.00"), Decimal("-50.00")]


def test_flag_spellings(spark):
    rows = [("true",), ("TRUE",), ("Yes",), ("1",), ("t",), (" true",), ("Y",), ("0",), (None,)]
    assert _one(spark, C.parse_flag("f"), "f string", rows) == [True, True, True, True, False, False,
                                                                 False, False, False]


def test_age_bands_at_boundaries(spark):
    ages = [(-1,), (0,), (1,), (4,), (5,), (17,), (18,), (25,), (26,), (34,), (35,), (49,), (50,),
            (64,), (65,), (84,), (85,), (None,)]
    detailed = _one(spark, C.age_band_detailed("a"), "a int", ages)
    assert detailed == ["Invalid", "Infant (<1)", "Early Childhood (1-4)", "Early Childhood (1-4)",
                        "Child (5-11)", "Adolescent (12-17)", "Young Adult (18-25)",
                        "Young Adult (18-25)", "Adult (26-34)", "Adult (26-34)", "Adult (35-44)",
                        "Adult (45-54)", "Adult (45-54)", "Adult (55-64)", "Senior (65-74)",
                        "Senior (75-84)", "Elderly (85+)", "Elderly (85+)"]
    groups = _one(spark, C.age_band("a"), "a int", ages)
    assert groups[:2] == ["Pediatric (0-17)", "Pediatric (0-17)"]
    assert groups[6] == "Young Adult (18-34)" and groups[10] == "Adult (35-49)"
    assert groups[12] == "Mature Adult (50-64)" and groups[14] == "Senior (65+)"
    assert groups[-1] == "Unknown"


def test_age_counts_calendar_years(spark):
    rows = [(dt.date(2000, 12, 31),), (dt.date(2031, 1, 1),), (None,)]
    assert _one(spark, C.age_years("d", "2025-01-01"), "d date", rows) == [25, -6, None]


def test_complexity_and_value_tiers(spark):
    rvus = [(Decimal("0"),), (Decimal("0.5"),), (Decimal("1"),), (Decimal("2.9999"),), (Decimal("3"),),
            (Decimal("5"),), (None,)]
    assert _one(spark, C.complexity_tier("r"), "r decimal(12,4)", rvus) == [
        "Lab/Ancillary", "Low Complexity", "Medium Complexity", "Medium Complexity",
        "High Complexity", "Very High Complexity", "Very High Complexity"]
    tiers = [(33.0, 50.0), (67.0, 50.0), (50.0, 24.9), (50.0, 25.0), (None, 10.0), (10.0, None)]
    assert _one(spark, C.value_tier("c", "v"), "c double, v double", tiers) == [
        "High Value", "High Cost", "Low Volume", "Standard", "Low Volume", "Standard"]


def test_specialty_and_chronic_groups(spark):
    rows = [("Cardiology",), ("cardiology",), ("Family Medicine",), ("Pediatrics",), (None,)]
    assert _one(spark, C.specialty_category("s"), "s string", rows) == [
        "Medical Specialty", "Other", "Primary Care", "Other", "Other"]
    codes = [("E119",), ("I110",), ("J45",), ("F33.1",), ("J440",), ("I251",), ("Z00",), (None,)]
    assert _one(spark, C.chronic_condition_group("c"), "c string", codes) == [
        "Diabetes", "Hypertension", "Asthma", "Depression", "COPD", "Coronary Artery Disease", None, None]


def test_keys(spark):
    rows = [("a", None)]
    got = spark.createDataFrame(rows, "a string, b string").select(
        C.surrogate_key("a", "b").alias("k"), C.unknown_member_key().alias("u")).first()
    import hashlib
    assert got["k"] == hashlib.md5(b"a-_dbt_utils_surrogate_key_null_").hexdigest()
    assert got["u"] == "696b031073e74bf2cb98e5ef201d4aa3"


def test_mask_keeps_last_four_code_points(spark):
    # Made-up member ids for the test.
    rows = [("MBR12345678",), ("abc",), ("MBRé1234",), (None,)]
    assert _one(spark, C.mask_text("m"), "m string", rows) == ["XXX-XX-5678", "XXX-XX-abc",
                                                                "XXX-XX-1234", None]


def test_payment_rate_of_ordinary_and_very_large_amounts(spark):
    # 1/32 is 3.125 %, half-way between two hundredths.
    rows = [(1, 32, "3.13"), (-1, 32, "-3.13"), (1, 3, "33.33"), (-2, 3, "-66.67"), (5, 0, "0.00"), (5, -10, "0.00"), (None, 10, None), (5, None, "0.00"),
            (0, 7, "0.00"), (2 * 10**12, 3 * 10**12, "66.67"), (-10**12, 32 * 10**12, "-3.13"), (99_999_999_999, 1, "9999999999900.00")]
    df = spark.createDataFrame([r[:2] for r in rows], "paid long, billed long")
    got = [r[0] for r in df.select(C.payment_rate("paid", "billed")).collect()]
    assert got == [None if r[2] is None else Decimal(r[2]) for r in rows]


def test_packed_text_is_short_and_exact(spark):
    key = "0123456789abcdef" * 2
    texts = [key, key.upper(), key + "\n", key[:16], key[:16] + "=", key[:15], "", "é" * 8, "0123456789ABCDEF", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", C.packed_text("t").alias("p"))
    found = df.select("t", "p", C.unpacked_text("p").alias("back")).collect()
    assert [r["back"] for r in found] == texts
    assert len({r["p"] and bytes(r["p"]) for r in found if r["t"] is not None}) == len(texts) - 1
    assert len(found[0]["p"]) == 16
