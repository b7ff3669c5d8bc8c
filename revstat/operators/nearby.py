"""The nearest places of the same kind, by a search in cells of growing size.

Places are points on the unit sphere in x, y and z, so neither the poles nor
longitude 180 need special care.  Cubes of 2/2^level divide the space around
it.  For every category of a place the search takes three steps:

1. It starts in the smallest cube around the place that holds more than k
   places of the category.
2. The k-th distance found there bounds the search: no farther place can be
   among the k nearest.
3. All cubes of that size within the bound are searched.

A place is thus compared with a few dozen others, in a crowded city as in the
open country, and never with a whole category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.operators.categories import distinct_business_categories
from revstat.operators.ranking import top_k_per_group
from revstat.sources.storage import stored

EARTH_RADIUS_M = 6_371_000
# Cubes from the whole sphere down to about a centimetre.
LEVELS = range(0, 31, 2)
CUBE = ["category", "level", "cx", "cy", "cz"]


def open_places(business: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open businesses with one valid location, and the categories of their open rows."""
    rows = business.where("is_open = 1 and latitude between -90 and 90 and longitude between -180 and 180")
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("latitude", "longitude") for f in (F.min, F.max)]
    places = rows.groupBy("business_id").agg(*ends).where("min_latitude = max_latitude and min_longitude = max_longitude")
    places = places.select("business_id", F.col("min_latitude").alias("latitude"), F.col("min_longitude").alias("longitude"))
    return places, distinct_business_categories(rows, keep_empty=False)


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * EARTH_RADIUS_M * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))).cast("bigint")


def cube_index(x: Column, level: Column) -> Column:
    """The index along one axis of the cube that holds ``x``; values outside the sphere give the outermost cube."""
    cubes = F.pow(F.lit(2.0), level)
    return F.greatest(F.least(F.floor((x + 1) / 2 * cubes), cubes - 1), F.lit(0)).cast("int")


def _others(searches: DataFrame, cubes: DataFrame, k: int) -> DataFrame:
    """The k nearest others of each search among the places in the cubes it names."""
    pairs = searches.join(cubes, CUBE).where("business_id <> other_id")
    far = distance_m(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    pairs = pairs.select("business_id", "category", "other_id", far.alias("distance_m"))
    return top_k_per_group(pairs, ["business_id", "category"], [F.col("distance_m"), F.col("other_id")], k)


def nearby_alternatives(business: DataFrame, k: int = 5) -> DataFrame:
    """For each open business, the k nearest others that share a category: ``business_id, rank, other_id, distance_m``.

    Equal distances, in whole metres, go by id.  A business whose open rows
    give different locations is left out.
    """
    places, categories = open_places(business)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    members = stored(places.select("*", *(c.alias(a) for a, c in axes.items())).join(categories, "business_id"), "places")

    # Of many places at one spot only the first k + 1 ids can be among anyone's k nearest.
    spots = top_k_per_group(members, ["category", "latitude", "longitude"], [F.col("business_id")], k + 1, "place")
    level = F.explode(F.lit(list(LEVELS))).alias("level")
    index = [cube_index(F.col(a), F.col("level")).alias(f"c{a}") for a in axes]
    cubes = stored(
        spots.select("*", level).select("category", "level", *index, F.col("business_id").alias("other_id"), F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude")),
        "cubes",
    )
    full = cubes.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).drop("n")
    around = members.select("*", level).select("*", *index).join(full, CUBE)
    starts = around.groupBy("business_id", "category").agg(F.max("level").alias("level"))
    # A category with up to k places is searched as a whole.
    starts = stored(members.join(starts, ["business_id", "category"], "left").withColumn("level", F.coalesce("level", F.lit(0))), "starts")

    first = _others(starts.select("*", *index), cubes, k).where(F.col("rank") == k)
    # Half a metre more covers rounding.  The straight line through the sphere is never longer than the way over it.
    reach = F.coalesce((F.col("distance_m") + 1) / EARTH_RADIUS_M, F.lit(2.0))
    bounded = starts.join(first.select("business_id", "category", "distance_m"), ["business_id", "category"], "left").withColumn("reach", reach)
    for a in axes:
        near = F.sequence(cube_index(F.col(a) - F.col("reach"), F.col("level")), cube_index(F.col(a) + F.col("reach"), F.col("level")))
        bounded = bounded.withColumn(f"c{a}", F.explode(near))
    found = _others(bounded, cubes, k).select("business_id", "other_id", "distance_m").distinct()
    return top_k_per_group(found, ["business_id"], [F.col("distance_m"), F.col("other_id")], k).select("business_id", "rank", "other_id", "distance_m")
