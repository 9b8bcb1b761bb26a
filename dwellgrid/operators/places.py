"""Side tables joined to stays and regions: points of interest, notes, towns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellgrid.functions.geo import footprint_columns
from dwellgrid.functions.parsing import normalise_tag
from dwellgrid.operators.spatial import pairs_within, points_in_boxes


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, trimmed, inner white space runs made one space."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return names.map(one)


def dedupe_pois(pois: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """One canonical id per place: connected groups of POIs with equal name keys
    whose positions lie within `radius_m`.  Columns: poi_id, canonical_id, group_size.

    Candidate pairs come from a bucketed proximity join restricted to equal
    name keys; groups are found by minimum-label propagation in rounds, each
    round checkpointed, until no label changes.
    """
    keyed = pois.select("poi_id", "lat", "lon", name_key("name").alias("nk"))
    located = keyed.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pairs = (pairs_within(located, located, radius_m, ["poi_id"], ["poi_id"], same=[("nk", "nk")])
             .filter(F.col("poi_id") != F.col("other_poi_id"))
             .select(F.col("poi_id").alias("a"), F.col("other_poi_id").alias("b"))
             .checkpoint(eager=True))
    label = keyed.select("poi_id", F.col("poi_id").alias("label"))
    while True:
        nb = (pairs.join(label.withColumnsRenamed({"poi_id": "b", "label": "nb_label"}), "b")
              .groupBy("a").agg(F.min("nb_label").alias("nb_min")))
        new = (label.join(nb.withColumnRenamed("a", "poi_id"), "poi_id", "left")
               .select("poi_id", F.least("label", F.coalesce("nb_min", "label")).alias("label"),
                       (F.col("nb_min") < F.col("label")).alias("moved")))
        new = new.checkpoint(eager=True)
        if new.filter("moved").isEmpty():
            label = new.drop("moved")
            break
        label = new.drop("moved")
    size = label.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return label.join(size, "label").select("poi_id", F.col("label").alias("canonical_id"), "group_size")


def canonical_pois(pois: DataFrame, deduped: DataFrame) -> DataFrame:
    """POIs that are canonical ids and have coordinates."""
    canon = deduped.filter(F.col("poi_id") == F.col("canonical_id")).select("poi_id")
    return (pois.join(canon, "poi_id", "left_semi")
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def nearest_poi(stays: DataFrame, candidates: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Each stay with its nearest candidate POI within `radius_m` (ties to the
    smaller poi_id), or nulls.  Columns: user_id, arrival, poi_id, dist_m."""
    near = pairs_within(stays, candidates, radius_m, ["user_id", "arrival"], ["poi_id"])
    best = (near.groupBy("user_id", "arrival")
            .agg(F.min(F.struct("dist_m", "poi_id")).alias("b"))
            .select("user_id", "arrival", F.col("b.poi_id").alias("poi_id"), F.col("b.dist_m").alias("dist_m")))
    return stays.select("user_id", "arrival").join(best, ["user_id", "arrival"], "left")


def region_boxes(regions: DataFrame, key: list[str]) -> DataFrame:
    return regions.select(*key, *[v.alias(k) for k, v in footprint_columns().items()])


def region_poi_profile(regions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Canonical POIs per category inside each region's footprint."""
    boxes = region_boxes(regions, ["seed_x", "seed_y"])
    pts = candidates.select("poi_id", "lat", "lon",
                            F.coalesce(normalise_tag("category"), F.lit("unknown")).alias("category"))
    inside = points_in_boxes(pts, boxes, ["seed_x", "seed_y"], 0.01)
    return inside.groupBy("seed_x", "seed_y", "category").agg(F.count(F.lit(1)).alias("n_pois"))


def clean_notes(notes: DataFrame) -> DataFrame:
    """Notes once each (copies share note_id), activity tag normalised."""
    return (notes.dropDuplicates(["note_id"])
            .select("note_id", "user_id", "noted_at", "lat", "lon",
                    normalise_tag("activity").alias("activity"), "rating", "body"))


def region_activity_profile(regions: DataFrame, notes: DataFrame) -> DataFrame:
    """Activities noted inside each region's footprint."""
    boxes = region_boxes(regions, ["seed_x", "seed_y"])
    pts = notes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("activity").isNotNull())
    inside = points_in_boxes(pts.select("note_id", "user_id", "lat", "lon", "activity", "rating"),
                             boxes, ["seed_x", "seed_y"], 0.01)
    return inside.groupBy("seed_x", "seed_y", "activity").agg(
        F.count(F.lit(1)).alias("n_notes"), F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))


def notes_at_stays(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Each note with the arrival of its author's stay covering the note time
    (earliest when two do), else null.

    A range join on time: stays are exploded into the UTC days they cover and
    meet notes on (user, day), so no note is compared with all of a user's stays.
    """
    days = stays.select("user_id", "arrival", "leave",
                        F.explode(F.sequence(F.to_date("arrival"), F.to_date("leave"))).alias("day"))
    n = notes.select("note_id", "user_id", "noted_at", F.to_date("noted_at").alias("day"))
    hit = (n.join(days, ["user_id", "day"])
           .filter((F.col("arrival") <= F.col("noted_at")) & (F.col("noted_at") <= F.col("leave")))
           .groupBy("note_id").agg(F.min("arrival").alias("arrival")))
    return notes.select("note_id", "user_id").join(hit, "note_id", "left")


def town_boxes(towns: DataFrame) -> DataFrame:
    return towns.select("town_id", "min_lat", "max_lat", "min_lon", "max_lon")


def in_towns(points: DataFrame, towns: DataFrame) -> DataFrame:
    """Points paired with each town whose box holds them (1-degree buckets)."""
    return points_in_boxes(points, town_boxes(towns), ["town_id"], 1.0)


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str) -> DataFrame:
    """The first `k` rows of each group in `order` (a top-k report)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
