"""Boundary files: GeoJSON ingestion, conversion to Parquet and the Parquet boundary sink.

GeoJSON feature collections are read with Spark's JSON reader (one file or
a folder of files, in parallel by file) and their ``Polygon`` and
``MultiPolygon`` coordinates become the nested vertex arrays used
everywhere else.  Spark's Parquet writer cannot set the GeoParquet footer,
so the CRS is kept in a small JSON record beside the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model import GRID_SRID
from tessera.session import path_state

_COORDS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
                        ),
                    ]
                )
            ),
        ),
        T.StructField("crs", T.StructType([T.StructField("properties", T.MapType(T.StringType(), T.StringType()))])),
    ]
)
# Ending of the JSON record of a boundary table's CRS, which lies beside the table.
CRS_SUFFIX = ".crs.json"


def _vertex_arrays(coords: str, kind: str):
    """Parse GeoJSON coordinates text into polygons of rings of ``struct(x, y)``."""
    multi = F.from_json(F.col(coords), _COORDS)
    single = F.from_json(F.col(coords), T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
    polys = F.when(F.col(kind) == "MultiPolygon", multi).when(F.col(kind) == "Polygon", F.array(single))
    return F.transform(
        polys,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))
        ),
    )


def read_geojson(spark: SparkSession, path: str, id_property: str) -> DataFrame:
    """Polygon features of GeoJSON files as ``id, properties, geometry, srid, source_file``."""
    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    raw = raw.withColumn("source_file", F.col("_metadata.file_name"))
    srid = F.coalesce(
        F.regexp_extract(F.col("crs.properties")["name"], r"(\d+)$", 1).try_cast("int"), F.lit(4326)
    )
    feats = raw.select("source_file", srid.alias("srid"), F.explode("features").alias("f"))
    feats = feats.select(
        "source_file",
        "srid",
        F.col("f.properties").alias("properties"),
        F.col("f.geometry.type").alias("_kind"),
        F.col("f.geometry.coordinates").alias("_coords"),
    )
    out = feats.select(
        F.col("properties")[id_property].alias("id"),
        "properties",
        _vertex_arrays("_coords", "_kind").alias("geometry"),
        "srid",
        "source_file",
    )
    return out.filter(F.col("geometry").isNotNull())


def ingest_boundary_files(spark: SparkSession, paths: list[str], id_property: str) -> DataFrame:
    """Load several GeoJSON layers (files or folders) into one boundary table."""
    frames = [read_geojson(spark, p, id_property) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_crs(spark: SparkSession, path: str, srid: int) -> None:
    """Record the CRS of a boundary table beside it, on the same file system."""
    spark.createDataFrame([(srid, f"EPSG:{srid}")], "srid int, crs string").coalesce(1).write.mode("overwrite").json(f"{path}{CRS_SUFFIX}")


def write_boundaries(df: DataFrame, path: str, srid: int = GRID_SRID, max_rows: int | None = None, compression: str = "snappy") -> None:
    """Write a boundary table as Parquet parts of at most ``max_rows`` rows, with its CRS beside it."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", int(max_rows))
    writer.parquet(path)
    write_crs(df.sparkSession, path, srid)


def convert_boundary_files(spark: SparkSession, layers: dict[str, tuple[str, str]], dest: str) -> DataFrame:
    """Convert raw GeoJSON layers to Parquet; use an existing Parquet copy when the raw file is gone.

    ``layers`` maps a layer name to ``(raw GeoJSON path, ID property)``.
    Returns ``layer, status, rows`` with status ``converted``, ``copy`` or
    ``skipped``.
    """
    results = []
    for name, (raw_path, id_property) in layers.items():
        target = f"{dest.rstrip('/')}/{name}.parquet"
        if path_state(spark, raw_path):
            df = read_geojson(spark, raw_path, id_property)
            srid = df.select(F.max("srid")).first()[0] or GRID_SRID
            write_boundaries(df.drop("srid"), target, srid)
            results.append((name, "converted", spark.read.parquet(target).count()))
        elif path_state(spark, target):
            results.append((name, "copy", spark.read.parquet(target).count()))
        else:
            results.append((name, "skipped", 0))
    return spark.createDataFrame(results, "layer string, status string, rows bigint")
