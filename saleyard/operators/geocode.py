"""Geocoding sales from the postcode gazetteer: exact, fuzzy and centroid tiers.

The gazetteer is reference data (thousands of rows) and every lookup built
from it is broadcast after a size check.  Fuzzy matching works on the
distinct unmatched (locality, postcode) keys, never on sale rows, and is
blocked by postcode: a miss is only compared with its own postcode's names,
an equi-join rather than a Cartesian product.  The cascade resolves each
distinct key once and joins the small key table back to the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleyard.functions import locality_key, postcode_key
from saleyard.operators.joins import checked_broadcast
from saleyard.operators.similarity import score_pairs
from saleyard.session import materialize
from saleyard.sources.lookups import complete_coordinates, state_filter

DEFAULT_STATE = "NSW"
DEFAULT_THRESHOLD = 90.0
METHOD_EXACT = "exact"
METHOD_FUZZY = "fuzzy"
METHOD_CENTROID = "postcode_centroid"


def in_state(gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    return state_filter(gazetteer, state)


def place_coordinates(gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Mean coordinates per (place_key, postcode_key) over complete in-state rows.

    Repeated rows each count; rows with a null key part are dropped.
    Columns: place_name, postcode, latitude, longitude (keys normalised).
    """
    rows = complete_coordinates(in_state(gazetteer, state)).where(
        F.col("place_key").isNotNull() & F.col("postcode_key").isNotNull())
    return (rows.groupBy(F.col("place_key").alias("place_name"), F.col("postcode_key").alias("postcode"))
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


def postcode_centroids(gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Mean coordinates per postcode over its raw complete in-state rows (duplicates count each time)."""
    rows = complete_coordinates(in_state(gazetteer, state)).where(F.col("postcode_key").isNotNull())
    return (rows.groupBy(F.col("postcode_key").alias("postcode"))
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


def candidate_pools(gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Place names of each in-state postcode, sorted, duplicates kept, rows without coordinates included."""
    rows = in_state(gazetteer, state).where(F.col("postcode_key").isNotNull())
    return (rows.groupBy(F.col("postcode_key").alias("postcode"))
            .agg(F.array_sort(F.collect_list("place_key")).alias("places"))
            .withColumn("n_places", F.size("places")))


def candidate_names(gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Distinct (postcode, place_name) candidates for fuzzy matching."""
    return (in_state(gazetteer, state)
            .where(F.col("postcode_key").isNotNull() & F.col("place_key").isNotNull())
            .select(F.col("postcode_key").alias("postcode"), F.col("place_key").alias("place_name"))
            .distinct())


def with_keys(sales: DataFrame) -> DataFrame:
    """Add locality_key and postcode_key computed from the sale's own locality and postcode."""
    return (sales.withColumn("locality_key", locality_key("locality"))
            .withColumn("postcode_key", postcode_key("postcode")))


def _places(gazetteer: DataFrame, state: str, prefix: str) -> DataFrame:
    return checked_broadcast(place_coordinates(gazetteer, state).select(
        F.col("place_name").alias(f"{prefix}place"), F.col("postcode").alias(f"{prefix}postcode"),
        F.col("latitude").alias(f"{prefix}lat"), F.col("longitude").alias(f"{prefix}lon")))


def geocode_exact(sales: DataFrame, gazetteer: DataFrame, locality: str = "locality",
                  postcode: str = "postcode", state: str = DEFAULT_STATE) -> DataFrame:
    """Left join to the averaged places on (locality, postcode); adds latitude and longitude.

    The key columns must already be normalised.  Null keys match nothing and
    the row count is unchanged, because the places are unique on their key.
    """
    places = _places(gazetteer, state, "_x_")
    cond = (F.col(locality) == F.col("_x_place")) & (F.col(postcode) == F.col("_x_postcode"))
    return (sales.join(places, cond, "left")
            .withColumnRenamed("_x_lat", "latitude").withColumnRenamed("_x_lon", "longitude")
            .drop("_x_place", "_x_postcode"))


def geocode_all_matches(sales: DataFrame, gazetteer: DataFrame, locality: str = "locality_key",
                        postcode: str = "postcode_key", state: str = DEFAULT_STATE) -> DataFrame:
    """Left join to every raw in-state gazetteer row with the same keys, so duplicate places repeat a sale."""
    raw = checked_broadcast(in_state(gazetteer, state).where(
        F.col("place_key").isNotNull() & F.col("postcode_key").isNotNull()).select(
        F.col("place_key").alias("_g_place"), F.col("postcode_key").alias("_g_postcode"),
        "latitude", "longitude"))
    cond = (F.col(locality) == F.col("_g_place")) & (F.col(postcode) == F.col("_g_postcode"))
    return sales.join(raw, cond, "left").drop("_g_place", "_g_postcode")


def unmatched_keys(aliased: DataFrame, gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Distinct non-null (locality, postcode) keys without exact coordinates, with their sale counts."""
    keys = (aliased.where(F.col("locality").isNotNull() & F.col("postcode").isNotNull())
            .groupBy("locality", "postcode").agg(F.count(F.lit(1)).alias("sales")))
    places = _places(gazetteer, state, "_x_")
    cond = (F.col("locality") == F.col("_x_place")) & (F.col("postcode") == F.col("_x_postcode"))
    return keys.join(places, cond, "left_anti")


def fuzzy_candidates(misses: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     state: str = DEFAULT_STATE) -> DataFrame:
    """Pairs of a missed (locality, postcode) and a same-postcode place name scoring at least ``threshold``.

    Only thresholds of 90 or more are supported.
    """
    if threshold < 90:
        raise ValueError("fuzzy matching supports thresholds of 90 or more")
    names = checked_broadcast(candidate_names(gazetteer, state))
    # Scoring costs CPU per pair while the misses are few bytes, so adaptive
    # execution would pack them into one task.  Hash-partitioning the misses
    # keeps every core busy; the broadcast join keeps that partitioning, and
    # the score filter, which reads candidate names, stays above the join.
    n = int(misses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (misses.select("locality", "postcode").repartition(n, "locality", "postcode")
             .join(names, "postcode"))
    scored = score_pairs(pairs, "locality", "place_name", min_score=threshold)
    return scored.where(F.col("score") >= threshold).select("locality", "postcode", "place_name", "score")


def best_fuzzy_match(candidates: DataFrame) -> DataFrame:
    """The top-scoring candidate per (locality, postcode); ties go to the first name in binary order."""
    best = F.min(F.struct((F.lit(0.0) - F.col("score")).alias("neg"), "place_name", "score"))
    return (candidates.groupBy("locality", "postcode").agg(best.alias("b"))
            .select("locality", "postcode", "b.place_name", "b.score"))


def resolve_keys(keys: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 state: str = DEFAULT_STATE) -> DataFrame:
    """Geocode each distinct (locality, postcode) through all three tiers.

    Columns: locality, postcode, exact_lat, exact_lon, fuzzy_place,
    fuzzy_lat, fuzzy_lon, centroid_lat, centroid_lon, matched_place,
    latitude, longitude, geocode_method.  A null locality skips the name
    tiers but can still take a centroid.
    """
    exact = geocode_exact(keys.select("locality", "postcode"), gazetteer, state=state).select(
        "locality", "postcode", F.col("latitude").alias("exact_lat"), F.col("longitude").alias("exact_lon"))
    misses = exact.where(F.col("exact_lat").isNull() & F.col("locality").isNotNull()
                         & F.col("postcode").isNotNull())
    best = best_fuzzy_match(fuzzy_candidates(misses, gazetteer, threshold, state))
    places = _places(gazetteer, state, "_f_")
    fixes = (best.join(places, (F.col("place_name") == F.col("_f_place"))
                       & (F.col("postcode") == F.col("_f_postcode")), "left")
             .select("locality", "postcode", F.col("place_name").alias("fuzzy_place"),
                     F.col("_f_lat").alias("fuzzy_lat"), F.col("_f_lon").alias("fuzzy_lon")))
    centroids = checked_broadcast(postcode_centroids(gazetteer, state).select(
        F.col("postcode").alias("_c_postcode"), F.col("latitude").alias("centroid_lat"),
        F.col("longitude").alias("centroid_lon")))
    table = (exact.join(fixes, ["locality", "postcode"], "left")
             .join(centroids, F.col("postcode") == F.col("_c_postcode"), "left").drop("_c_postcode"))
    has_exact = F.col("exact_lat").isNotNull()
    has_fuzzy = F.col("fuzzy_lat").isNotNull()
    has_centroid = F.col("centroid_lat").isNotNull()
    return table.select(
        "locality", "postcode", "exact_lat", "exact_lon", "fuzzy_place", "fuzzy_lat", "fuzzy_lon",
        "centroid_lat", "centroid_lon",
        F.when(has_exact, F.col("locality")).otherwise(F.col("fuzzy_place")).alias("matched_place"),
        F.when(has_exact, F.col("exact_lat")).when(has_fuzzy, F.col("fuzzy_lat"))
         .otherwise(F.col("centroid_lat")).alias("latitude"),
        F.when(has_exact, F.col("exact_lon")).when(has_fuzzy, F.col("fuzzy_lon"))
         .otherwise(F.col("centroid_lon")).alias("longitude"),
        F.when(has_exact, METHOD_EXACT).when(has_fuzzy, METHOD_FUZZY)
         .when(has_centroid, METHOD_CENTROID).alias("geocode_method"),
    )


def key_table(aliased: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD,
              state: str = DEFAULT_STATE) -> DataFrame:
    """``resolve_keys`` over the distinct (locality, postcode) of the sales with a non-null postcode.

    The distinct keys and the resolved table are checkpointed: both are small
    next to the sales, the table's size is checked before it is broadcast,
    and the distinct over all sales runs once although the tiers read the
    keys twice.
    """
    keys = materialize(aliased.where(F.col("postcode").isNotNull()).select("locality", "postcode").distinct())
    return materialize(resolve_keys(keys, gazetteer, threshold, state))


def join_key_table(sales: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Left join resolved keys back to the sales, null locality matching null locality.

    One row per sale, because the key table is unique on its key.
    """
    right = checked_broadcast(table.select(
        F.col("locality").alias("_k_locality"), F.col("postcode").alias("_k_postcode"), *columns))
    cond = (F.col("locality").eqNullSafe(F.col("_k_locality"))) & (F.col("postcode") == F.col("_k_postcode"))
    return sales.join(right, cond, "left").drop("_k_locality", "_k_postcode")


def geocode_cascade(aliased: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    state: str = DEFAULT_STATE, places: DataFrame | None = None) -> DataFrame:
    """Aliased sales with latitude, longitude and geocode_method from the exact, fuzzy and centroid tiers.

    The locality stays the aliased one, never the fuzzy fix.  Row count equals the input.
    ``places`` holds at least the sales' (locality, postcode) keys.  Without it they are
    listed from the sales, which are then read twice: pass a stored table.
    """
    table = key_table(aliased if places is None else places, gazetteer, threshold, state)
    return join_key_table(aliased, table, ["latitude", "longitude", "geocode_method"])


def geocode_fuzzy(aliased: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  state: str = DEFAULT_STATE, places: DataFrame | None = None) -> DataFrame:
    """Coordinates by exact name, else by the best fuzzy name in the postcode; adds matched_place.

    ``places`` as in ``geocode_cascade``.
    """
    table = key_table(aliased if places is None else places, gazetteer, threshold, state).select(
        "locality", "postcode", "matched_place",
        F.coalesce("exact_lat", "fuzzy_lat").alias("latitude"),
        F.coalesce("exact_lon", "fuzzy_lon").alias("longitude"))
    return join_key_table(aliased, table, ["matched_place", "latitude", "longitude"])


def centroid_fallback(geocoded: DataFrame, gazetteer: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Fill missing coordinates from the postcode centroid; ``from_centroid`` marks the filled rows."""
    centroids = checked_broadcast(postcode_centroids(gazetteer, state).select(
        F.col("postcode").alias("_c_postcode"), F.col("latitude").alias("_c_lat"),
        F.col("longitude").alias("_c_lon")))
    joined = geocoded.join(centroids, F.col("postcode") == F.col("_c_postcode"), "left")
    missing = F.col("latitude").isNull()
    return (joined
            .withColumn("from_centroid", missing & F.col("_c_lat").isNotNull())
            .withColumn("latitude", F.when(missing, F.col("_c_lat")).otherwise(F.col("latitude")))
            .withColumn("longitude", F.when(missing, F.col("_c_lon")).otherwise(F.col("longitude")))
            .drop("_c_postcode", "_c_lat", "_c_lon"))


def alias_suggestions(aliased: DataFrame, gazetteer: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                      state: str = DEFAULT_STATE) -> DataFrame:
    """Keys that neither the exact nor the fuzzy tier names, with their closest same-postcode place.

    One row per distinct non-null (locality, postcode) of the sales that has
    no exact place and no fuzzy candidate scoring at least ``threshold``,
    with its sale count, the best-scoring place name of its postcode (ties to
    the first name in binary order) and that score, which lies below the
    threshold.  A postcode without candidate names gives a null suggestion.
    Rows come ordered by sales, most first, then locality and postcode: the
    order in which adding an alias or a gazetteer entry helps most.

    Scores here are exact at every level (no pruning), since the point is
    the near misses the fuzzy tier rejects.  The candidates are the
    postcode's own names, a blocked equi-join as in the fuzzy tier.
    """
    misses = materialize(unmatched_keys(aliased, gazetteer, state))
    matched = fuzzy_candidates(misses, gazetteer, threshold, state).select("locality", "postcode").distinct()
    rest = misses.join(matched, ["locality", "postcode"], "left_anti")
    names = checked_broadcast(candidate_names(gazetteer, state))
    n = int(aliased.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = rest.select("locality", "postcode").repartition(n, "locality", "postcode").join(names, "postcode")
    best = best_fuzzy_match(score_pairs(pairs, "locality", "place_name"))
    return (rest.join(best, ["locality", "postcode"], "left")
            .select("locality", "postcode", "sales", F.col("place_name").alias("suggested_place"), "score")
            .orderBy(F.desc("sales"), "locality", "postcode"))
