"""Column expressions shared by every job.

Each function returns a native ``Column`` so that Catalyst can fold, push down
and code-generate it; none of them evaluates Python per row.  Money stays in
exact decimals or integer cents throughout, and every rounding is done in
integer arithmetic so that results are exact and half away from zero.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a NULL part takes inside a surrogate key, and the key of the
# "unknown member" used when a lookup misses.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
UNKNOWN_MEMBER = "UNKNOWN"
# Timestamp layout used wherever a timestamp becomes part of a hashed key.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Spellings that count as a true flag after lower-casing (no trimming).
TRUE_FLAG_SPELLINGS = ("true", "1", "yes")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text

def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only (tabs, newlines stay)."""
    return F.trim(col(c))


def normalize_code(c: Column | str) -> Column:
    """Codes and enumerations: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(col(c)))


def join_text(sep: str, *cols: Column | str) -> Column:
    """Concatenate with a separator; any NULL part makes the result NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col(c).cast("string"))
    return F.concat(*parts)


def parse_flag(c: Column | str) -> Column:
    """True only for 'true', '1' or 'yes' in any case; no trim; NULL is false."""
    return F.coalesce(F.lower(col(c)).isin(*TRUE_FLAG_SPELLINGS), F.lit(False))


def code_prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters (ZIP3, ICD category, chapter letter)."""
    return F.substring(col(c), 1, n)


# ---------------------------------------------------------------- keys

def timestamp_text(c: Column | str) -> Column:
    return F.date_format(col(c), KEY_TIMESTAMP_FORMAT)


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic hash key: MD5 of the parts as text joined by '-',
    a NULL part written as a fixed marker."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def unknown_member_key() -> Column:
    return F.md5(F.lit(UNKNOWN_MEMBER))


def packed_text(c: Column | str) -> Column:
    """Text in a shorter form for grouping and joining, different for different texts.

    A hash key of 32 hex digits, which nothing else makes shorter, takes 16 bytes.
    No other text does: those of 16 bytes and more get one byte in addition."""
    c = col(c).cast("string")
    return (F.when(c.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(c))
            .when(F.octet_length(c) >= 16, F.concat(c.cast("binary"), F.lit(b"=")))
            .otherwise(c.cast("binary")))


def unpacked_text(c: Column | str) -> Column:
    """The text that :func:`packed_text` was given."""
    c = col(c)
    return (F.when(F.octet_length(c) == 16, F.lower(F.hex(c)))
            .when(F.octet_length(c) > 16, F.substring(c, 1, F.octet_length(c) - 1).cast("string"))
            .otherwise(c.cast("string")))


def version_id(key: Column | str, valid_from: Column | str) -> Column:
    """History row id: MD5 of the natural key and version start joined by '|'."""
    return F.md5(F.concat_ws("|", col(key).cast("string"), timestamp_text(valid_from)))


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Dimension key of one version: surrogate key of natural key and start."""
    return surrogate_key(col(key), timestamp_text(valid_from))


# ---------------------------------------------------------------- money

def to_cents(c: Column | str) -> Column:
    """Dollars (decimal) to exact integer cents as a 64-bit integer."""
    return (col(c).cast("decimal(20,2)") * F.lit(100)).cast("bigint")


def cents_to_dollars(c: Column | str) -> Column:
    """Integer cents to dollars as decimal(18,2), exactly."""
    return (col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def unscaled(c: Column | str, scale: int) -> Column:
    """Integer value of a decimal with ``scale`` places, as decimal(38,0)."""
    factor = F.lit(Decimal(10) ** scale)
    return (col(c) * factor).cast("decimal(38,0)")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative decimal(38,0) ``a`` and
    positive ``b``: the decimal quotient is off by at most one after
    flooring, and one exact multiplication each way corrects it."""
    q0 = F.floor(a / b).cast("decimal(38,0)")
    too_big = F.when(q0 * b > a, F.lit(1)).otherwise(F.lit(0))
    too_small = F.when((q0 + F.lit(1)) * b <= a, F.lit(1)).otherwise(F.lit(0))
    return (q0 - too_big + too_small).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int,
                out_type: str = "decimal(18,2)") -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    ``num`` and ``den`` must be integer valued (longs or decimal(38,0)); use
    :func:`unscaled` for decimals.  The quotient is formed by exact integer
    floor division of ``2 * |num| * 10^places + |den|`` by ``2 * |den|``, so
    there is no intermediate rounding.  NULL when the divisor is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale_up = F.lit(Decimal(2) * (Decimal(10) ** places))
    whole = _floor_div(F.abs(n) * scale_up + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    value = (signed / F.lit(Decimal(10) ** places)).cast(out_type)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(out_type)).otherwise(value)


def exact_mean(sum_col: Column, sum_scale: int, count_col: Column, places: int = 6,
               out_type: str = "decimal(22,6)") -> Column:
    """Mean ``sum / count`` rounded half away from zero; NULL for no values."""
    return round_ratio(unscaled(sum_col, sum_scale),
                       count_col.cast("decimal(38,0)") * F.lit(Decimal(10) ** sum_scale),
                       places, out_type)


def safe_ratio(num: Column, num_scale: int, den: Column, den_scale: int,
               factor: int = 1, places: int = 2,
               out_type: str = "decimal(18,2)") -> Column:
    """``factor * num / den`` at ``places``; NULL for a zero or NULL divisor."""
    n = unscaled(num, num_scale) * F.lit(Decimal(factor) * (Decimal(10) ** den_scale))
    d = unscaled(den, den_scale) * F.lit(Decimal(10) ** num_scale)
    return round_ratio(n, d, places, out_type)


#: A billion dollars.
ORDINARY_CENTS = 100_000_000_000


def payment_rate(paid_cents: Column | str, billed_cents: Column | str) -> Column:
    """Paid as a percentage of billed at 2 places, rounded half away from
    zero; 0 unless billed > 0.

    Amounts below ORDINARY_CENTS fit 64-bit integers throughout, which take a
    fraction of the time of exact decimals."""
    paid, billed = col(paid_cents), col(billed_cents)
    exact = round_ratio(paid * F.lit(100), billed, 2, "decimal(18,2)")
    hundredths = F.call_function("div", F.abs(paid) * F.lit(20_000) + billed, billed * F.lit(2))
    signed = F.when(paid < 0, -hundredths).otherwise(hundredths)
    quick = (signed.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
    ordinary = (F.abs(paid) < ORDINARY_CENTS) & (billed < ORDINARY_CENTS)
    rate = F.when(ordinary, quick).otherwise(exact)
    return F.when(billed > 0, rate).otherwise(F.lit(Decimal("0.00")).cast("decimal(18,2)"))


# ---------------------------------------------------------------- dates

def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(col(end), col(start))


def as_date(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def as_timestamp(value: _dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    # Through text, so the session time zone never shifts the value.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(c: Column | str) -> Column:
    """A date as a timestamp without zone at 00:00:00."""
    return col(c).cast("timestamp_ntz")


def age_years(dob: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Calendar-year difference; one too high before the birthday."""
    return (F.year(as_date(as_of)) - F.year(col(dob))).cast("int")


def coverage_status(term_date: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Covered when there is no end date or it is strictly after ``as_of``."""
    t = col(term_date)
    return t.isNull() | (t > as_date(as_of))


# ---------------------------------------------------------------- classifications

# Age groups: (exclusive upper bound, label); NULL age is 'Unknown'.
AGE_GROUPS = [
    (18, "Pediatric (0-17)"),
    (35, "Young Adult (18-34)"),
    (50, "Adult (35-49)"),
    (65, "Mature Adult (50-64)"),
]
AGE_GROUP_TOP = "Senior (65+)"


def age_band(age: Column | str) -> Column:
    a = col(age)
    expr = F.when(a.isNull(), F.lit("Unknown"))
    for bound, label in AGE_GROUPS:
        expr = expr.when(a < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_GROUP_TOP))


# Detailed age bands: (exclusive upper bound, label); beyond the last and NULL
# fall to the final label.
AGE_BANDS_DETAILED = [
    (0, "Invalid"),
    (1, "Infant (<1)"),
    (5, "Early Childhood (1-4)"),
    (12, "Child (5-11)"),
    (18, "Adolescent (12-17)"),
    (26, "Young Adult (18-25)"),
    (35, "Adult (26-34)"),
    (45, "Adult (35-44)"),
    (55, "Adult (45-54)"),
    (65, "Adult (55-64)"),
    (75, "Senior (65-74)"),
    (85, "Senior (75-84)"),
]
AGE_BAND_DETAILED_TOP = "Elderly (85+)"


def age_band_detailed(age: Column | str) -> Column:
    a = col(age)
    bound, label = AGE_BANDS_DETAILED[0]
    expr = F.when(a < bound, F.lit(label))
    for bound, label in AGE_BANDS_DETAILED[1:]:
        expr = expr.when(a < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_DETAILED_TOP))


# Specialty (exact, case-sensitive) to specialty category; anything else 'Other'.
SPECIALTY_CATEGORIES = {
    "Primary Care": ["Internal Medicine", "Family Medicine"],
    "Medical Specialty": ["Cardiology", "Neurology", "Gastroenterology", "Pulmonology"],
    "Surgical Specialty": ["Orthopedics"],
    "Behavioral Health": ["Psychiatry"],
    "Other Specialty": ["Dermatology"],
}


def specialty_category(specialty: Column | str) -> Column:
    s = col(specialty)
    expr = None
    for category, names in SPECIALTY_CATEGORIES.items():
        cond = s.isin(*names)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit("Other")), F.lit("Other"))


# Diagnosis-code prefixes of chronic condition groups, first match wins.
CHRONIC_CONDITION_GROUPS = [
    (("E11",), "Diabetes"),
    (("I10", "I11"), "Hypertension"),
    (("J45",), "Asthma"),
    (("F32", "F33"), "Depression"),
    (("J44",), "COPD"),
    (("I25",), "Coronary Artery Disease"),
]


def chronic_condition_group(code: Column | str) -> Column:
    c = col(code)
    expr = None
    for prefixes, group in CHRONIC_CONDITION_GROUPS:
        cond = None
        for p in prefixes:
            one = c.startswith(p)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr


# Complexity tiers by total RVU; NULL falls to the last tier.
def complexity_tier(rvu: Column | str) -> Column:
    r = col(rvu)
    return (F.when(r == 0, F.lit("Lab/Ancillary"))
            .when(r < 1, F.lit("Low Complexity"))
            .when(r < 3, F.lit("Medium Complexity"))
            .when(r < 5, F.lit("High Complexity"))
            .otherwise(F.lit("Very High Complexity")))


# Risk thresholds: chronic codes, claims in 12 months, paid in 12 months.
MULTI_CHRONIC_MIN = 2
HIGH_UTILIZER_MIN_CLAIMS = 12
HIGH_COST_MIN_PAID = 10000


def risk_flags(chronic: Column | str, claims_12m: Column | str,
               paid_12m: Column | str) -> dict[str, Column]:
    zero = F.lit(0)
    return {
        "has_multiple_chronic_conditions": F.coalesce(col(chronic), zero) >= MULTI_CHRONIC_MIN,
        "is_high_utilizer": F.coalesce(col(claims_12m), zero) >= HIGH_UTILIZER_MIN_CLAIMS,
        "is_high_cost": F.coalesce(col(paid_12m), zero) >= HIGH_COST_MIN_PAID,
    }


def value_tier(cost_pct: Column | str, volume_pct: Column | str) -> Column:
    """Provider value tier from unrounded cost and volume percentiles."""
    cost, vol = col(cost_pct), col(volume_pct)
    return (F.when((cost <= 33) & (vol >= 50), F.lit("High Value"))
            .when((cost >= 67) & (vol >= 50), F.lit("High Cost"))
            .when(vol < 25, F.lit("Low Volume"))
            .otherwise(F.lit("Standard")))


def audit_stamp(run_ts: _dt.datetime | str | None = None) -> Column:
    """Load or generation time stamped on every row."""
    if run_ts is None:
        return F.localtimestamp()
    return as_timestamp(run_ts)


def mask_text(c: Column | str, prefix: str = "XXX-XX-", keep: int = 4) -> Column:
    """A fixed prefix followed by the last ``keep`` characters (code points);
    a shorter value is kept whole and NULL stays NULL."""
    v = col(c)
    tail = F.when(F.length(v) <= keep, v).otherwise(F.substring(v, -keep, keep))
    return F.concat(F.lit(prefix), tail)
