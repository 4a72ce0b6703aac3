"""Boundary layers as geographies.

The data folder holds four kinds of zone layer:

* ``PARL10`` and ``LAD23``: rows of ``boundary_layers`` with that layer,
  identified by ``zone_code``.  Exactly repeated rows are read once.
* ``SA``: ``small_areas``, identified by ``area_code``.
* ``PARL25``: the four national ``bounds_*`` tables, identified by the
  constituency name each publisher uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import GRID_SRID, Geography
from tessera.sources.tables import read_table

# National sources of the 2025 constituencies: table, nation, name column.
NATIONAL_SOURCES = [
    ("bounds_england", "England", "Constituen"),
    ("bounds_scotland", "Scotland", "NAME"),
    ("bounds_wales", "Wales", "Official_N"),
    ("bounds_nireland", "Northern Ireland", "Constituen"),
]

LAYER_NAMES = ("SA", "PARL10", "LAD23", "PARL25")


def read_boundaries(df: DataFrame, id_col: str, alias: str | None = None, srid: int | None = None) -> Geography:
    """Wrap a boundary table as a geography; fails at once if the ID column is missing."""
    if id_col not in df.columns:
        raise ValueError(f"boundary table has no ID column {id_col!r}; columns are {df.columns}")
    if "geometry" not in df.columns:
        raise ValueError("boundary table has no geometry column")
    srid_col = F.col("srid").cast("int") if "srid" in df.columns else F.lit(srid or GRID_SRID)
    out = df.select(F.col(id_col).cast("string").alias("id"), "geometry", srid_col.alias("srid"))
    return Geography(out, alias or id_col.lower(), srid or GRID_SRID)


def boundary_layer(spark: SparkSession, root: str, layer: str, distinct: bool = True) -> DataFrame:
    """Rows of ``boundary_layers`` for one layer; exact repeats once when ``distinct``."""
    df = read_table(spark, root, "boundary_layers").filter(F.col("layer") == layer)
    # Rows that agree on the zone code are copies of each other.
    return df.dropDuplicates(["layer", "zone_code"]) if distinct else df


def parl25_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The four national sources as ``name, nation, geometry``."""
    frames = [
        read_table(spark, root, table).select(
            F.col(name_col).alias("name"), F.lit(nation).alias("nation"), "geometry"
        )
        for table, nation, name_col in NATIONAL_SOURCES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_layer(spark: SparkSession, root: str, layer: str) -> Geography:
    """One of the named layers ``SA``, ``PARL10``, ``LAD23`` or ``PARL25``."""
    if layer == "SA":
        return read_boundaries(read_table(spark, root, "small_areas"), "area_code", "sa")
    if layer in ("PARL10", "LAD23"):
        return read_boundaries(boundary_layer(spark, root, layer), "zone_code", layer.lower())
    if layer == "PARL25":
        return read_boundaries(parl25_bounds(spark, root), "name", "parl25")
    raise ValueError(f"unknown layer {layer!r}; expected one of {LAYER_NAMES}")
