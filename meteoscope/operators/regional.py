"""Heat waves of neighbouring cities joined into regional events."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoscope.operators.components import connected_components
from meteoscope.scratch import stored

EARTH_KM = 6371.0


def city_positions(cities: DataFrame) -> DataFrame:
    """(ville, latitude, longitude) of each city name whose place is known, the lowest city_id
    first."""
    return (cities.where("ville is not null and latitude is not null and longitude is not null")
            .groupBy("ville").agg(F.min_by(F.struct("latitude", "longitude"), "city_id").alias("p"))
            .select("ville", "p.*"))


def regional_events(waves: DataFrame, cities: DataFrame, rayon_km: float = 1000.0) -> DataFrame:
    """Heat waves that reach each other through shared days and near cities, as one event each.

    Two waves link when they share a day and their cities lie within ``rayon_km`` of each other
    on a sphere.  Space is cut into cubes whose diagonal is that distance, so waves of one day
    and cube are linked in a chain, without comparing them; only waves of cubes near each other
    are compared, and each pair of cubes passes on one link a day.
    """
    angle = min(rayon_km / EARTH_KM, math.pi)
    chord = 2 * math.sin(angle / 2)
    side = max(chord, 1e-9) / math.sqrt(3) * (1 - 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = stored(waves.join(city_positions(cities), "ville").select(
        F.monotonically_increasing_id().alias("id"), "ville", "debut", "fin", "jours", "temp_max_pic",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z")))
    cube = F.struct(*[F.floor(F.col(c) / side).alias(c) for c in "xyz"])
    days = placed.select("id", "x", "y", "z", cube.alias("cube"),
                         F.explode(F.sequence("debut", "fin")).alias("jour"))
    first = days.groupBy("jour", "cube").agg(F.min("id").alias("first"))
    within = days.join(first, ["jour", "cube"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    # Half of the neighbours is enough: the other half meets this cube from its own side.
    steps = [s for s in itertools.product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    near = F.explode(F.array(*[F.struct(*[(F.col(f"cube.{c}") + d).alias(c) for c, d in zip("xyz", s)])
                               for s in steps]))
    apart = sum(((F.col(f"m.{c}") - F.col(f"n.{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    across = (days.withColumn("near", near).alias("m").join(
        days.alias("n"), (F.col("m.jour") == F.col("n.jour")) & (F.col("m.near") == F.col("n.cube"))
        & (apart <= chord ** 2 * (1 + 1e-12)))
        .groupBy("m.jour", F.col("m.cube").alias("from"), F.col("n.cube").alias("to"))
        .agg(F.min(F.struct(F.col("m.id").alias("a"), F.col("n.id").alias("b"))).alias("link"))
        .select("link.*"))
    links = within.unionByName(across)
    events = connected_components(links).withColumnRenamed("component", "event")
    return (placed.join(events, "id", "left").groupBy(F.coalesce("event", "id").alias("event")).agg(
        F.min(F.struct("debut", "ville")).alias("first"), F.max("fin").alias("fin"),
        F.count_distinct("ville").alias("villes"), F.count("*").alias("vagues"),
        F.sum("jours").alias("jours_ville"), F.max("temp_max_pic").alias("temp_max_pic"))
        .select("first.ville", "first.debut", "fin", "villes", "vagues", "jours_ville", "temp_max_pic"))
