"""Jobs on what was delivered when: complete files and months, dealings, and the history of published sales.

Every function takes a Spark session and the folder of input tables, as in ``plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleyard.operators import completeness, dedupe, history, repair
from saleyard.operators.parse import parse_sales
from saleyard.plans import tables
from saleyard.plans.clean import enrich
from saleyard.plans.geocoded import match_rate, publish_with_rate
from saleyard.plans.inputs import SalesInputs
from saleyard.session import materialize, run_folder
from saleyard.sources import registry
from saleyard.sources.archives import winning_members


def file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale file with its lines counted and as its trailer states them."""
    inp = SalesInputs(spark, folder)
    return completeness.file_completeness(inp.all_lines(), winning_members(inp.archives))


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How many sales of each contract month are known, out of those to expect."""
    return completeness.month_completeness(parse_sales(SalesInputs(spark, folder).dated_lines(), ("received_at",)))


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each clean sale with the time it was published; the history is a table of its own."""
    inp = SalesInputs(spark, folder)
    parsed = parse_sales(history.dated_lines(inp.lines, inp.archives), ("since", "until"))
    versions = enrich(history.sale_periods(parsed), carry=("valid_from", "valid_to"))
    return tables.published(spark, versions, "sales_history").select(
        "source_file", "line_no", "dealing_number", "property_id", "contract_date", "purchase_price", "region", "valid_from", "valid_to")


def postcode_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Where misplaced sales belong.  The repaired table is published, with the coverage before and after."""
    inp = SalesInputs(spark, folder)
    sales = materialize(tables.cascade(inp))
    repairs = materialize(repair.find_places(sales, inp.gazetteer))
    path = run_folder(spark, "repaired_sales")
    before = match_rate(sales).first()
    _, after = publish_with_rate(repair.apply_repairs(sales, repairs), path)
    registry.record(spark, "repaired_sales", path, {**after, "matched_before": before.matched, "rate_before": before.rate})
    return repairs


def dealing_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Every property that each dealing covers."""
    return dedupe.dealing_properties(SalesInputs(spark, folder).parsed())
