"""Hand-worked shapes used by several tests."""

from pyspark.sql import types as T

from tessera.model import GEOMETRY


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQ = [[ring((0, 0), (10, 0), (10, 10), (0, 10))]]
TRI = [[ring((0, 0), (20, 0), (0, 15))]]
ELL = [[ring((0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10))]]
DONUT = [[ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))]]
TWO = [[ring((0, 0), (2, 0), (2, 2), (0, 2))], [ring((8, 8), (12, 8), (12, 12), (8, 12))]]
TOUCH = [[ring((10, 0), (20, 0), (20, 10), (10, 10))]]
BOWTIE = [[ring((0, 0), (10, 10), (10, 0), (0, 10))]]

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("geometry", GEOMETRY)])


def zones(spark, **named):
    return spark.createDataFrame([(k, v) for k, v in named.items()], SCHEMA)
