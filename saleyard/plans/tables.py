"""The tables that the jobs start from, as plans over one folder of inputs, and how a result is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleyard.functions import display_name
from saleyard.operators import geocode as geo
from saleyard.operators.aliases import apply_aliases
from saleyard.operators.parse import positional_fields, sale_record_filter
from saleyard.plans.clean import clean_sales, publish
from saleyard.plans.inputs import SalesInputs
from saleyard.session import run_folder
from saleyard.sources import registry


def clean(inp: SalesInputs) -> DataFrame:
    """One row per sale (see ``plans.clean``)."""
    return clean_sales(inp.parsed())


def aliased(inp: SalesInputs) -> DataFrame:
    """The clean sales under their canonical localities."""
    return apply_aliases(clean(inp), inp.aliases)


def places(inp: SalesInputs) -> DataFrame:
    """Every (locality, postcode) that a sale line may end up with after aliases, each once.

    It comes from the lines before they are deduplicated, so sales can be geocoded by it
    in the pass that writes them, instead of being stored first to list their places.  Each
    spelling is normalised once, not each line.
    """
    spellings = positional_fields(sale_record_filter(inp.all_lines())).select("locality", "postcode").distinct()
    return apply_aliases(spellings.withColumn("locality", display_name("locality")), inp.aliases).distinct()


def cascade(inp: SalesInputs) -> DataFrame:
    """The clean sales with aliases, coordinates and geocode method."""
    return geo.geocode_cascade(aliased(inp), inp.gazetteer, places=places(inp))


def published(spark: SparkSession, table: DataFrame, name: str, report: dict[str, float | None] | None = None) -> DataFrame:
    """Write a table, make it the current copy under its name and read it back."""
    path = run_folder(spark, name)
    stored = publish(table, path)
    registry.record(spark, name, path, report)
    return stored
