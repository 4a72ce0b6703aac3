"""Data model: the geometry type and the geography descriptor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import remember

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
POLYGON = T.ArrayType(RING)
# Polygons, each a list of rings (first the shell, then holes), each a list of vertices.
GEOMETRY = T.ArrayType(POLYGON)

GRID_SRID = 27700
LONLAT_SRID = 4326


@dataclass(frozen=True)
class Geography:
    """A set of zones: a DataFrame with columns ``id`` and ``geometry`` plus its CRS.

    ``alias`` is the name the zone column takes in outputs (for example
    ``parl10``).  The frame is never modified; operators return new frames.
    """

    df: DataFrame
    alias: str
    srid: int = GRID_SRID

    def zones(self) -> DataFrame:
        """``id`` and ``geometry``; always the same object, which carries the tables derived from it."""
        return remember(self.df, "zones", lambda: self.df.select("id", "geometry"))
