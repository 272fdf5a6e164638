"""The nearest site to each place on the globe, without comparing all with all.

Places and sites are dealt into cubes of space. A place is compared with the sites in its
own and the neighbouring cubes only; if one of them lies no farther away than a cube is
wide, no other can be nearer. Places without such a site try again with larger cubes, and
the last ones hold the whole globe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import materialize, run_dir

EARTH_KM = 6371.0
# Widths of the cubes in radii of the earth: about 100, 400 and 1,600 km, then everything.
WIDTHS = (1 / 64, 1 / 16, 1 / 4, 2.0)
AXES = ("x", "y", "z")


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two places in degrees along the surface of the globe."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_space(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def nearest_site(places: DataFrame, sites: DataFrame, alike: Sequence[str] = ()) -> DataFrame:
    """Add ``site_id`` and ``distance_km`` of the nearest site to ``places`` (place_id, lat, lon).

    ``sites`` has ``site_id, lat, lon``. Both sides may have further columns ``alike`` in
    which a place and its site must agree; a place is known by its id and these. Ties go to
    the smallest ``site_id``. Places without a site to agree with, and places or sites
    without a position, are left out.
    """
    spark, out = places.sparkSession, run_dir(places.sparkSession, "nearest_site")
    key, positioned = ["place_id", *alike], "lat is not null and lon is not null"
    left = _in_space(places.where(positioned).select(*key, "lat", "lon"))
    targets = _in_space(sites.where(positioned).select("site_id", *alike, F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    targets = targets.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})
    found = None
    for step, width in enumerate(WIDTHS):
        cube = [F.floor(F.col(axis) / width).cast("int").alias(f"cube_{axis}") for axis in AXES]
        around = left.select("*", *cube)
        for axis in AXES:
            near = F.array(*[F.col(f"cube_{axis}") + d for d in (-1, 0, 1)])
            around = around.withColumn(f"cube_{axis}", F.explode(near))
        met = around.drop(*AXES).join(targets.select("*", *cube).drop(*AXES), [*alike, *[f"cube_{axis}" for axis in AXES]])
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
        best = met.groupBy(*key).agg(F.min(F.struct(km.alias("distance_km"), "site_id")).alias("best"))
        # The surface is longer than the straight line, so this bound is on the safe side.
        sure = best if width == WIDTHS[-1] else best.where(F.col("best.distance_km") <= width * EARTH_KM)
        sure = materialize(sure.select(*key, "best.site_id", "best.distance_km"), f"{out}/{step}")
        found = sure if found is None else found.unionByName(sure)
        left = left.join(sure.select(*key), key, "left_anti")
    return found
