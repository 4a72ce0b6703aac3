"""Point, population and dictionary sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.postcodes import WHITESPACE
from tessera.sources.tables import read_table

# The ten columns of a postcode point file, in file order, and their types.
POINT_COLUMNS = [
    ("postcode", T.StringType()),
    ("positional_quality_indicator", T.IntegerType()),
    ("eastings", T.LongType()),
    ("northings", T.LongType()),
    ("country_code", T.StringType()),
    ("nhs_regional_ha_code", T.StringType()),
    ("nhs_ha_code", T.StringType()),
    ("admin_county_code", T.StringType()),
    ("admin_district_code", T.StringType()),
    ("admin_ward_code", T.StringType()),
]
POINT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in POINT_COLUMNS])

# Text that never occurs in a point file, used as the CSV null marker so that a
# quoted empty field reads as an empty string and an unquoted empty one as NULL.
CSV_NULL = "\u0000"


def header_names(spark: SparkSession, header_path: str) -> list[str]:
    """Column names from a one-line header file, lower-cased."""
    line = spark.read.text(header_path).first().value
    names = [n.strip().strip('"').lower() for n in line.split(",")]
    expected = [n for n, _ in POINT_COLUMNS]
    if names != expected:
        raise ValueError(f"header {names} does not match the declared point columns {expected}")
    return names


def read_point_files(spark: SparkSession, folder: str, header_path: str) -> DataFrame:
    """Read a folder of headerless point CSVs with the declared schema (no inference).

    Values that do not parse as their column type become NULL; the file each
    row came from is kept as ``source_file``.
    """
    header_names(spark, header_path)
    df = (
        spark.read.schema(POINT_SCHEMA)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("nullValue", CSV_NULL)
        .csv(f"{folder.rstrip('/')}/*.csv")
    )
    return df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))


def conform_points(df: DataFrame) -> DataFrame:
    """Cast a point table to the declared ten columns (unparseable values NULL)."""
    cols = []
    for name, dtype in POINT_COLUMNS:
        src = next((c for c in df.columns if c.lower() == name), None)
        if src is None:
            raise ValueError(f"point table lacks column {name!r}")
        cols.append(F.col(src).cast("string").try_cast(dtype).alias(name))
    return df.select(*cols)


def parse_count(text, strip_all_space: bool = False):
    """Integer from text with thousands separators; blank or unparseable is NULL.

    Commas and surrounding white space are removed; with ``strip_all_space``
    every white-space character is removed.
    """
    s = F.regexp_replace(text, ",", "")
    if strip_all_space:
        s = F.regexp_replace(s, WHITESPACE, "")
    else:
        s = F.regexp_replace(s, f"^{WHITESPACE}+|{WHITESPACE}+$", "")
    return F.when(s == "", F.lit(None).cast("long")).otherwise(s.try_cast("long"))


def read_population(df: DataFrame) -> DataFrame:
    """``lsoa, pop``: population text parsed to integers, one row per input row."""
    return df.select("lsoa", parse_count(F.col("pop")).alias("pop"))


def population_rows(df: DataFrame) -> DataFrame:
    """Usable population rows: parsed, NULL dropped, identical repeats once."""
    parsed = df.select("lsoa", parse_count(F.col("pop"), strip_all_space=True).alias("pop"))
    return parsed.filter(F.col("pop").isNotNull()).dropDuplicates(["lsoa", "pop"])


def with_file_ordinal(df: DataFrame) -> DataFrame:
    """Add ``ordinal``: 0-based row position across the files in path order.

    Row positions come from Parquet's per-file row index; per-file row counts
    (one small row per file) give each file its offset, so no global sort or
    single-partition window over the data is needed.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = meta.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    out = meta.join(F.broadcast(offsets), "_file")
    return out.withColumn("ordinal", (F.col("_off") + F.col("_row")).cast("long")).drop("_file", "_row", "_off")


def read_code_dictionary(spark: SparkSession, root: str, name: str = "code_names") -> DataFrame:
    """``pcon25nm, pcon25cd, ordinal`` in file order, values untouched."""
    return with_file_ordinal(read_table(spark, root, name)).select("pcon25nm", "pcon25cd", "ordinal")
