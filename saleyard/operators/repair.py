"""Find the true place of sales whose locality and postcode don't fit together or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.operators.geocode import DEFAULT_THRESHOLD, METHOD_CENTROID, METHOD_EXACT, place_coordinates
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.similarity import score_pairs
from saleyard.session import materialize

_PLACE = ["place_name", "postcode", "latitude", "longitude"]


def _only_one(evidence: DataFrame, keys: list[str], basis: str) -> DataFrame:
    """Per key the place that the evidence names, or 'ambiguous' where it names several."""
    found = evidence.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_PLACE)).alias("place"))
    return found.select(*keys, F.when(F.col("n") == 1, basis).otherwise("ambiguous").alias("basis"),
                        F.when(F.col("n") == 1, F.col("place")).alias("place"))


def find_places(geocoded: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every misplaced sale with its ``basis``, new_locality, new_postcode, latitude and longitude.

    Sales that an exact name places are witnesses.  They tell where a property lies; failing that, which postcodes a
    district covers, whose places are then compared with the sale's locality.  Names are compared once per district
    and spelling, and only within the district.
    """
    places = materialize(place_coordinates(gazetteer))
    listed = checked_broadcast(gazetteer.select("place_key", "postcode_key").distinct())
    witnesses = geocoded.where(F.col("geocode_method") == METHOD_EXACT)
    unsure = geocoded.where(F.col("geocode_method").isNull() | (F.col("geocode_method") == METHOD_CENTROID))
    lost = materialize(unsure.join(listed, (F.col("locality") == F.col("place_key")) & (F.col("postcode") == F.col("postcode_key")), "left_anti")
                       .select("source_file", "line_no", "locality", "postcode", "property_id", "district_code"))

    owners = checked_broadcast(lost.where("property_id is not null").select("property_id").distinct())
    homes = (witnesses.join(owners, "property_id", "left_semi")
             .select("property_id", F.col("locality").alias("place_name"), "postcode").distinct())
    by_property = _only_one(homes.join(checked_broadcast(places), ["place_name", "postcode"]), ["property_id"], "property")
    first = materialize(lost.where("property_id is not null").join(by_property, "property_id").select("source_file", "line_no", "basis", "place"))

    rest = lost.join(first, ["source_file", "line_no"], "left_anti")
    spellings = rest.where("locality is not null and district_code is not null").select("district_code", "locality").distinct()
    districts = witnesses.where("district_code is not null").select("district_code", "postcode").distinct()
    nearby = districts.join(checked_broadcast(places), "postcode")
    scored = score_pairs(spellings.join(nearby, "district_code"), "locality", "place_name", min_score=threshold).where(F.col("score") >= threshold)
    best = scored.groupBy("district_code", "locality").agg(F.max("score").alias("best"))
    by_name = _only_one(scored.join(best, ["district_code", "locality"]).where(F.col("score") == F.col("best")), ["district_code", "locality"], "name")
    second = rest.join(checked_broadcast(materialize(by_name)), ["district_code", "locality"]).select("source_file", "line_no", "basis", "place")

    return (lost.join(first.unionByName(second), ["source_file", "line_no"], "left")
            .select("source_file", "line_no", "locality", "postcode", F.coalesce("basis", F.lit("none")).alias("basis"),
                    F.col("place.place_name").alias("new_locality"), F.col("place.postcode").alias("new_postcode"),
                    "place.latitude", "place.longitude"))


def apply_repairs(geocoded: DataFrame, repairs: DataFrame) -> DataFrame:
    """The geocoded sales with the repaired ones moved to their true place; ``geocode_method`` tells the basis."""
    moved = repairs.where("new_locality is not null").select("source_file", "line_no", F.struct(
        F.col("new_locality").alias("locality"), F.col("new_postcode").alias("postcode"), "latitude", "longitude",
        F.concat(F.lit("repaired_by_"), "basis").alias("geocode_method")).alias("moved"))
    changed = ("locality", "postcode", "latitude", "longitude", "geocode_method")
    return geocoded.join(checked_broadcast(moved), ["source_file", "line_no"], "left").select(*[
        F.coalesce(f"moved.{c}", c).alias(c) if c in changed else F.col(c) for c in geocoded.columns])
