"""Quality jobs: the declared data tests of the build, a report over all of
them, and the quarantine of claim lines that fail the claim checks.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions.columns import packed_text, surrogate_key
from claimsmith.operators import quality as Q
from claimsmith.plans.build import ClaimsBuild

# Columns declared NOT NULL on the inputs and the staged tables.
NOT_NULL_CHECKS = [
    ("raw_claims", ["claim_id", "line_number", "patient_id", "provider_npi"]),
    ("raw_patients", ["patient_id"]),
    ("raw_providers", ["npi"]),
    ("ref_icd10_codes", ["icd10_code"]),
    ("ref_cpt_codes", ["cpt_code"]),
    ("stg_claims", ["claim_line_id", "patient_id", "provider_npi"]),
    ("stg_patients", ["date_of_birth"]),
    ("stg_providers", ["specialty"]),
]

# Columns declared unique on inputs, staged tables and the fact.
UNIQUE_KEY_CHECKS = [
    ("ref_icd10_codes", "icd10_code"),
    ("ref_cpt_codes", "cpt_code"),
    ("stg_claims", "claim_line_id"),
    ("stg_diagnoses", "diagnosis_code"),
    ("stg_procedures", "procedure_code"),
    ("fact_claims", "claim_key"),
    ("fact_claims", "claim_line_id"),
]

ACCEPTED_GENDERS = ["M", "F", "U"]


def not_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [Q.null_counts(tables[t], t, cols) for t, cols in NOT_NULL_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")))


def unique_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated values of all declared unique columns.  Each table is read once:
    its rows give one (table, column, value) row per column."""
    columns: dict[str, list[str]] = {}
    for table, column in UNIQUE_KEY_CHECKS:
        columns.setdefault(table, []).append(column)
    values = reduce(DataFrame.unionByName, [
        tables[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in names])))
        for table, names in columns.items()])
    return Q.count_each(values.where("value is not null")).withColumnRenamed("count", "occurrences").where("occurrences > 1")


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the thirteen declared NOT NULL columns, one row each."""
    return not_null_report(build_tables(ClaimsBuild(spark, data_dir)))


def run_check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in the seven declared unique columns, with counts."""
    b = ClaimsBuild(spark, data_dir)
    # The fact's keys are those of the staged lines: no dimension is needed for them.
    keys = b.stg_claims.select(surrogate_key("claim_line_id").alias("claim_key"), "claim_line_id")
    return unique_key_report(build_tables(b, {"fact_claims": keys}))


def run_check_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged gender values outside M, F and U, with patient counts."""
    return Q.check_accepted_values(ClaimsBuild(spark, data_dir).stg_patients, "gender",
                                   ACCEPTED_GENDERS)


def fact_relationship_failures(fact: DataFrame, dim_patient: DataFrame,
                               dim_provider: DataFrame) -> DataFrame:
    """One row per missing key, from one pass over the fact."""
    failing = fact.select("claim_key", "claim_line_id", "patient_key", "provider_key")
    missing = []
    for column, dim in (("patient_key", dim_patient), ("provider_key", dim_provider)):
        failing = Q.mark_missing(failing, column, dim, column, f"_no_{column}")
        missing.append(F.when(F.col(f"_no_{column}"), F.struct(F.lit(column).alias("column_name"),
                                                               F.col(column).alias("key_value"))))
    return (failing.select("claim_key", "claim_line_id", F.explode(F.array_compact(F.array(*missing))).alias("failure"))
            .select("claim_key", "claim_line_id", "failure.*"))


def run_check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines whose patient or provider key is missing from its dimension."""
    b = ClaimsBuild(spark, data_dir)
    return fact_relationship_failures(b.fact_claims(), b.dim_patient, b.dim_provider)


def run_check_paid_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines with a negative paid amount."""
    fact = ClaimsBuild(spark, data_dir).fact_claims()
    return Q.check_accepted_range(fact, "paid_amount", min_value=0).select(
        "claim_key", "claim_line_id", "paid_amount")


def run_check_claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines with a negative paid or billed amount, one row per failure."""
    return Q.check_claim_amounts(ClaimsBuild(spark, data_dir).fact_claims())


def run_check_npi_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider dimension rows whose NPI is not exactly ten digits."""
    return Q.check_npi_format(ClaimsBuild(spark, data_dir).dim_provider)


# ---------------------------------------------------------------- full report

@dataclass(frozen=True)
class DeclaredTest:
    declared_on: str   # 'seed', 'source', 'staging', 'intermediate', 'core', 'feature', 'custom'
    table: str
    column: str | None
    test: str          # not_null, unique, accepted_values, relationships, accepted_range, custom
    argument: object = None

    @property
    def test_type(self) -> str:
        return "singular" if self.test == "custom" else "generic"

    @property
    def name(self) -> str:
        return f"assert_{self.argument}" if self.test == "custom" else f"{self.test}_{self.table}_{self.column}"


def _declared_tests() -> list[DeclaredTest]:
    t: list[DeclaredTest] = []

    def add(on, table, column, *tests):
        for test in tests:
            if isinstance(test, tuple):
                t.append(DeclaredTest(on, table, column, test[0], test[1]))
            else:
                t.append(DeclaredTest(on, table, column, test))

    for c in ["claim_id", "line_number", "patient_id", "provider_npi"]:
        add("seed", "raw_claims", c, "not_null")
    add("seed", "raw_patients", "patient_id", "not_null")
    add("seed", "raw_providers", "npi", "not_null")
    add("seed", "ref_icd10_codes", "icd10_code", "unique", "not_null")
    add("seed", "ref_cpt_codes", "cpt_code", "unique", "not_null")
    for c in ["claim_id", "line_number"]:
        add("source", "raw_claims", c, "not_null")
    add("source", "raw_patients", "patient_id", "not_null")
    add("source", "raw_providers", "npi", "not_null")
    add("staging", "stg_claims", "claim_id", "not_null")
    add("staging", "stg_claims", "line_number", "not_null")
    add("staging", "stg_claims", "claim_line_id", "unique", "not_null")
    add("staging", "stg_claims", "patient_id", "not_null")
    add("staging", "stg_claims", "provider_npi", "not_null")
    add("staging", "stg_patients", "patient_id", "unique", "not_null")
    add("staging", "stg_patients", "date_of_birth", "not_null")
    add("staging", "stg_patients", "gender", ("accepted_values", ACCEPTED_GENDERS))
    add("staging", "stg_providers", "npi", "unique", "not_null")
    add("staging", "stg_providers", "specialty", "not_null")
    add("staging", "stg_diagnoses", "diagnosis_code", "unique", "not_null")
    add("staging", "stg_procedures", "procedure_code", "unique", "not_null")
    add("intermediate", "claims_enriched", "claim_line_id", "unique", "not_null")
    add("intermediate", "patient_demographics", "patient_id", "unique", "not_null")
    add("intermediate", "provider_details", "npi", "unique", "not_null")
    add("core", "dim_date", "date_key", "unique", "not_null")
    add("core", "dim_date", "full_date", "unique", "not_null")
    add("core", "dim_patient", "patient_key", "unique", "not_null")
    add("core", "dim_patient", "patient_id", "not_null")
    add("core", "dim_provider", "provider_key", "unique", "not_null")
    add("core", "dim_provider", "npi", "not_null")
    add("core", "dim_procedure", "procedure_key", "unique", "not_null")
    add("core", "dim_procedure", "procedure_code", "unique", "not_null")
    add("core", "dim_diagnosis", "diagnosis_key", "unique", "not_null")
    add("core", "dim_diagnosis", "diagnosis_code", "unique", "not_null")
    add("core", "fact_claims", "claim_key", "unique", "not_null")
    add("core", "fact_claims", "claim_line_id", "unique", "not_null")
    add("core", "fact_claims", "patient_key", "not_null",
        ("relationships", ("dim_patient", "patient_key")))
    add("core", "fact_claims", "provider_key", "not_null",
        ("relationships", ("dim_provider", "provider_key")))
    add("core", "fact_claims", "paid_amount", "not_null", ("accepted_range", 0))
    add("feature", "patient_risk_profile", "patient_id", "unique", "not_null")
    add("feature", "provider_quality_metrics", "npi", "unique", "not_null")
    add("feature", "utilization_summary", "summary_key", "unique", "not_null")
    add("custom", "fact_claims", None, ("custom", "claim_amount_positive"))
    add("custom", "dim_provider", None, ("custom", "valid_npi"))
    return t


DECLARED_TESTS = _declared_tests()


class BuildTables(Mapping):
    """Every table the declared tests look at, made when it is first asked for;
    ``stored`` replaces computed ones with stored copies."""

    def __init__(self, build: ClaimsBuild, stored: Mapping[str, DataFrame] | None = None):
        self.build, self.known = build, dict(stored or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.known:
            b = self.build
            if name.startswith(("raw_", "ref_")):
                self.known[name] = getattr(b.inputs, name)
            elif name == "fact_claims":
                self.known[name] = b.stored_fact
            else:
                made = getattr(b, name)
                self.known[name] = made if isinstance(made, DataFrame) else made()
        return self.known[name]

    def __iter__(self):
        return iter(dict.fromkeys(t.table for t in DECLARED_TESTS))

    def __len__(self) -> int:
        return len(list(iter(self)))


def build_tables(b: ClaimsBuild, stored: Mapping[str, DataFrame] | None = None) -> BuildTables:
    return BuildTables(b, stored)


def _row_level_failures(t: DeclaredTest, df: DataFrame):
    """Failure count of a test that looks at one row at a time, as an
    aggregate expression, or None for tests that need a shuffle."""
    c = F.col(t.column) if t.column else None
    if t.test == "not_null":
        return F.count_if(c.isNull())
    if t.test == "accepted_range":
        return F.count_if(c.isNotNull() & (c < F.lit(t.argument)))
    if t.test == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*t.argument), c))
    if t.test == "custom" and t.argument == "claim_amount_positive":
        # One failure row per negative amount, so a line with both counts twice.
        return F.count_if(F.col("paid_amount") < 0) + F.count_if(F.col("billed_amount") < 0)
    if t.test == "custom" and t.argument == "valid_npi":
        return F.count_if(Q.npi_is_malformed(F.col("npi")))
    return None


def failures_per_test(tables: Mapping[str, DataFrame], tests: Collection[int]) -> DataFrame:
    """(test_id, failures) of the chosen tests, named by their place in ``DECLARED_TESTS``.

    Only tables that a chosen test needs are asked for.  Tests that look at one row
    at a time are folded into a single aggregation pass per table, with the
    relationship tests' keys marked in that pass; all uniqueness tests share one
    shuffle of (test, value) pairs, to which each table gives its columns at once.
    """
    by_table: dict[str, list[int]] = {}
    for i in tests:
        by_table.setdefault(DECLARED_TESTS[i].table, []).append(i)
    parts: list[DataFrame] = []
    values: list[DataFrame] = []
    for table, chosen in by_table.items():
        rows, counts = tables[table], {}
        for i in chosen:
            t = DECLARED_TESTS[i]
            if t.test == "relationships":
                parent, field = t.argument
                rows = Q.mark_missing(rows, t.column, tables[parent], field, f"_missing{i}")
                counts[i] = F.count_if(F.col(f"_missing{i}"))
            elif t.test != "unique":
                counts[i] = _row_level_failures(t, rows)
        if counts:
            totals = rows.agg(*[c.alias(f"_f{i}") for i, c in counts.items()])
            parts.append(totals.select(F.inline(F.array(*[
                F.struct(F.lit(i).alias("test_id"), F.col(f"_f{i}").cast("bigint").alias("failures")) for i in counts]))))
        if unique := [i for i in chosen if DECLARED_TESTS[i].test == "unique"]:
            values.append(tables[table].select(F.inline(F.array(*[
                F.struct(F.lit(i).alias("test_id"), packed_text(DECLARED_TESTS[i].column).alias("value")) for i in unique]))))
    if values:
        # A test without rows or repeated values must still be reported: a row without a count stands for each test.
        unique = [i for i in tests if DECLARED_TESTS[i].test == "unique"]
        every = values[0].sparkSession.range(1).select(
            F.explode(F.array(*map(F.lit, unique))).alias("test_id"), F.lit(0).cast("bigint").alias("count"))
        counted = Q.count_each(reduce(DataFrame.unionByName, values).where("value is not null"))
        parts.append(counted.select("test_id", "count").unionByName(every)
                     .groupBy("test_id").agg(F.count_if(F.col("count") > 1).alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def _labels(of, tests: Collection[int]) -> F.Column:
    """A text per test, looked up by test_id."""
    return F.create_map(*[x for i in tests for x in (F.lit(i), F.lit(of(DECLARED_TESTS[i])).cast("string"))])[F.col("test_id")]


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared test: where it is declared, the table, column and
    kind of test, the number of failures and a status ('pass' or 'warn').
    Failures only warn."""
    tests = range(len(DECLARED_TESTS))
    return failures_per_test(tables, tests).orderBy("test_id").select(
        _labels(lambda t: t.declared_on, tests).alias("declared_on"),
        _labels(lambda t: t.table, tests).alias("table_name"),
        _labels(lambda t: t.column, tests).alias("column_name"),
        _labels(lambda t: t.test, tests).alias("test"), "failures",
        F.lit("warn").alias("severity"), _status().alias("status"))


def _status() -> F.Column:
    return F.when(F.col("failures") == 0, "pass").otherwise("warn")


def select_tests(tables: Collection[str] | None = None, test_type: str | None = None) -> list[int]:
    """Places in ``DECLARED_TESTS`` of the tests on ``tables`` (all if None) of
    one type: 'generic' (a rule for a column), 'singular' (a query of its own) or None for both."""
    if test_type not in (None, "generic", "singular"):
        raise ValueError(f"unknown test type {test_type!r}")
    return [i for i, t in enumerate(DECLARED_TESTS)
            if (tables is None or t.table in tables) and test_type in (None, t.test_type)]


def selected_report(tables: Mapping[str, DataFrame], tests: Collection[int]) -> DataFrame:
    """One row per chosen test, failing or not: its name and type, failures and status."""
    if not tests:
        raise ValueError("no declared test fits the selection")
    return failures_per_test(tables, tests).select(
        _labels(lambda t: t.name, tests).alias("test_name"),
        _labels(lambda t: t.test_type, tests).alias("test_type"), "failures", _status().alias("status"))


def run_selected_data_tests(spark: SparkSession, data_dir: str, tables: Collection[str] = ("fact_claims",),
                            test_type: str | None = None) -> DataFrame:
    """Only the declared data tests of some tables or of one type; others are not run."""
    return selected_report(build_tables(ClaimsBuild(spark, data_dir)), select_tests(tables, test_type))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared data test over inputs, staged, dimension, fact and
    feature tables, reported per test as warnings."""
    return quality_report(build_tables(ClaimsBuild(spark, data_dir)))


# ---------------------------------------------------------------- quarantine

def quarantine_reasons() -> dict:
    """Claim checks by the reason a failing line is given."""
    return {
        "null claim_id": F.col("claim_id").isNull(),
        "null line_number": F.col("line_number").isNull(),
        "negative paid": F.col("paid_amount") < 0,
        "negative billed": F.col("billed_amount") < 0,
        "bad npi": Q.npi_is_malformed(F.col("provider_npi")),
    }


def split_claims(raw_claims: DataFrame) -> DataFrame:
    """Every raw line with ``reasons``, the sorted failed claim checks joined
    by ', ' (NULL when it passes them all).  A claim id and line number pair
    on more than one row fails as a duplicate on every copy; the repeated
    pairs are found by aggregation and joined back, so a pair with many
    copies is never gathered in one task."""
    pair = ["claim_id", "line_number"]
    repeated = (raw_claims.where(F.col("claim_id").isNotNull() & F.col("line_number").isNotNull())
                .groupBy(*pair).agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1).select(*pair, F.lit(True).alias("_dup")))
    lines = raw_claims.join(repeated, pair, "left")
    reasons = {**quarantine_reasons(), "duplicate line": F.coalesce(F.col("_dup"), F.lit(False))}
    failed = F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()]),
                                   lambda x: x.isNotNull()))
    return (lines.withColumn("reasons", F.when(F.size(failed) > 0, F.array_join(failed, ", ")))
            .select(*raw_claims.columns, "reasons"))


def run_quarantine_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw claim lines into accepted and quarantined lines, each kind
    stored as a table of its own; returns the quarantined lines' ids and reasons."""
    b = ClaimsBuild(spark, data_dir)
    lines = split_claims(b.inputs.raw_claims)
    # Both tables come from one computation of the split.
    lines.persist(StorageLevel.DISK_ONLY)
    b.store(lines.where("reasons is null").drop("reasons"), "quarantine_claims", "accepted_lines")
    quarantined = b.store(lines.where("reasons is not null"), "quarantine_claims", "quarantined_lines")
    lines.unpersist()
    return quarantined.select("claim_id", "line_number", "received_at", "reasons")
