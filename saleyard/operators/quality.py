"""Data-quality checks: required columns, lookup uniqueness, types, business rules, coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saleyard.operators.parse import positional_fields, sale_record_filter
from saleyard.functions import coerce_number, parse_compact_date
from saleyard.sources.lookups import complete_coordinates, normalize_name, state_filter

# The columns each input must carry, by table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dat_lines": ("source_file", "line_no", "value"),
    "dat_archives": ("archive_name", "content"),
    "gazetteer": ("postcode", "place_name", "latitude", "longitude"),
    "locality_aliases": ("locality", "postcode", "canonical_locality"),
}

COVERAGE_PASS = (995, 1000)  # at least 99.5% of rows with both coordinates
COVERAGE_WARN = (980, 1000)  # at least 98%; below that the run fails


class CoverageGateError(RuntimeError):
    """Geocode coverage fell below the failure threshold."""


def required_columns_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                            required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per (table, required column) saying whether the table has it.

    Built from the schemas alone; no data is read.
    """
    rows = []
    for table, cols in required.items():
        present = {normalize_name(c) for c in tables[table].columns}
        rows += [(table, c, c in present) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def assert_required_columns(tables: Mapping[str, DataFrame],
                            required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> None:
    """Stop before any work when an input lacks a required column."""
    from saleyard.sources.lookups import require_columns
    for table, cols in required.items():
        require_columns(tables[table], cols, table)


def duplicate_lookup_keys(scanned_aliases: DataFrame, scanned_gazetteer: DataFrame,
                          state: str = "NSW") -> DataFrame:
    """Join keys occurring more than once on the lookup side of the alias and place joins."""
    aliases = (scanned_aliases.select("locality_key", "postcode_key", "canonical_key").distinct()
               .groupBy(F.col("locality_key").alias("name_key"), "postcode_key")
               .agg(F.count(F.lit(1)).alias("occurrences"),
                    F.count_distinct("canonical_key").alias("distinct_targets"))
               .withColumn("lookup", F.lit("aliases")))
    places = (complete_coordinates(state_filter(scanned_gazetteer, state))
              .groupBy(F.col("place_key").alias("name_key"), "postcode_key")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.count_distinct("latitude", "longitude").alias("distinct_targets"))
              .withColumn("lookup", F.lit("places")))
    return (aliases.unionByName(places).where(F.col("occurrences") > 1)
            .select("lookup", "name_key", "postcode_key", "occurrences", "distinct_targets"))


def _type_rules() -> list[tuple[str, str, Column]]:
    """(rule, checked column, whether its value fails); a null value isn't checked."""
    return [("price_numeric", "purchase_price_raw", coerce_number("purchase_price_raw").isNull()),
            ("contract_date_valid", "contract_date_raw", parse_compact_date("contract_date_raw").isNull()),
            ("postcode_four_digits", "postcode", ~F.col("postcode").rlike(r"^[0-9]{4}\z"))]


def type_checks(lines: DataFrame, failures_path: str) -> DataFrame:
    """Checked and failed counts per type rule; all three rules are there even without sale lines.

    The failing values are written to ``failures_path`` for review, one row per
    (line, rule).  The counts are gathered during that write, so each line is
    parsed once.
    """
    rules, seen = _type_rules(), Observation("type_checks")
    fields = positional_fields(sale_record_filter(lines)).observe(
        seen, *[F.count(raw).alias(f"{rule}_checked") for rule, raw, _ in rules],
        *[F.count_if(F.col(raw).isNotNull() & fails).alias(f"{rule}_failed") for rule, raw, fails in rules])
    failed = F.filter(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(raw).alias("raw"), (F.col(raw).isNotNull() & fails).alias("failed"))
        for rule, raw, fails in rules]), lambda r: r.failed)
    (fields.select("source_file", "line_no", F.explode(failed).alias("r"))
     .select("source_file", "line_no", "r.rule", "r.raw").write.parquet(failures_path))
    counts = seen.get  # empty when the plan was found to have no rows
    return lines.sparkSession.createDataFrame(
        [(rule, counts.get(f"{rule}_checked", 0), counts.get(f"{rule}_failed", 0)) for rule, _, _ in rules],
        "rule string, checked bigint, failed bigint")


def business_rules(clean: DataFrame) -> DataFrame:
    """Checked and failed counts for price > 0, area >= 0 and contract <= settlement.

    A rule checks only rows where all its values are present.  One aggregate,
    reshaped into one row per rule.
    """
    p, a = F.col("purchase_price"), F.col("area_sqm")
    c, s = F.col("contract_date"), F.col("settlement_date")
    agg = clean.agg(
        F.count_if(p.isNotNull()).alias("c1"), F.count_if(p.isNotNull() & (p <= 0)).alias("f1"),
        F.count_if(a.isNotNull()).alias("c2"), F.count_if(a.isNotNull() & (a < 0)).alias("f2"),
        F.count_if(c.isNotNull() & s.isNotNull()).alias("c3"),
        F.count_if(c.isNotNull() & s.isNotNull() & (c > s)).alias("f3"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("price_positive").alias("rule"), F.col("c1").alias("checked"), F.col("f1").alias("failed")),
        F.struct(F.lit("area_non_negative").alias("rule"), F.col("c2").alias("checked"), F.col("f2").alias("failed")),
        F.struct(F.lit("contract_before_settlement").alias("rule"), F.col("c3").alias("checked"),
                 F.col("f3").alias("failed")))).alias("r")).select("r.*")


def coverage_gate(geocoded: DataFrame, sales: str | None = None) -> DataFrame:
    """Coverage of rows with both coordinates, graded pass / warn / fail by exact integer comparison.

    Where rows stand for several sales each, ``sales`` names the column that
    counts them.  No rows gives a null rate and 'fail'.
    """
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    n = F.col(sales) if sales else F.lit(1)
    agg = geocoded.agg(F.coalesce(F.sum(F.when(both, n)), F.lit(0)).alias("matched"),
                       F.coalesce(F.sum(n), F.lit(0)).alias("total"))
    m, t = F.col("matched"), F.col("total")
    status = (F.when(t == 0, "fail")
              .when(m * COVERAGE_PASS[1] >= t * COVERAGE_PASS[0], "pass")
              .when(m * COVERAGE_WARN[1] >= t * COVERAGE_WARN[0], "warn")
              .otherwise("fail"))
    return agg.select("matched", "total", F.when(t > 0, m / t).cast("double").alias("rate"),
                      status.alias("status"))


def enforce_coverage(gate: DataFrame) -> dict:
    """Raise when the graded coverage is 'fail'; return the one-row grade otherwise."""
    row = gate.first().asDict()
    if row["status"] == "fail":
        raise CoverageGateError(f"geocode coverage failed: {row}")
    return row


def duplicate_kinds(parsed: DataFrame) -> DataFrame:
    """How the duplicates that the per-row dedupe removes split into resends and corrections.

    A dedupe group (the dealing number, else property, contract date and
    price) with more than one parsed row is ``resent`` when all its rows
    carry the same staging values (only the file and position differ) and
    ``corrected`` when they differ.  One row per kind, both always present:
    kind, groups, rows, removed_rows (all rows but the one kept per group).

    Distinct value sets per group come from one aggregate and the per-group
    counts from a second, both combined map-side, so a hot group never
    reaches one task whole.
    """
    from saleyard.operators.dedupe import per_row_group
    from saleyard.operators.parse import STAGING_COLUMNS
    keys = [f"_g{i}" for i in range(len(per_row_group()))]
    group = [g.alias(k) for g, k in zip(per_row_group(), keys)]
    versions = (parsed.groupBy(*group, F.struct(*STAGING_COLUMNS).alias("_values"))
                .agg(F.count(F.lit(1)).alias("_rows")))
    groups = (versions.groupBy(*keys).agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
              .where(F.col("rows") > 1))
    resent = F.col("versions") == 1

    def totals(kind: str, cond) -> list:
        return [F.count(F.when(cond, 1)).alias(f"{kind}_groups"),
                F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).alias(f"{kind}_rows")]

    agg = groups.agg(*totals("resent", resent), *totals("corrected", ~resent))
    kinds = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"{k}_groups").alias("groups"), F.col(f"{k}_rows").alias("rows"))
        for k in ("resent", "corrected")]))
    return (agg.select(kinds.alias("k"))
            .select("k.kind", "k.groups", "k.rows", (F.col("k.rows") - F.col("k.groups")).alias("removed_rows")))
