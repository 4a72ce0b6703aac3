"""Zone catalogue jobs: conform the national sources, code and measure the zones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.measures import mint_codes as mint
from tessera.operators import catalogue as C
from tessera.operators.geometry import geometry_area, geometry_moments
from tessera.operators.projection import with_lonlat
from tessera.operators.quality import check_counts as counts_check
from tessera.operators.quality import check_required as required_check
from tessera.operators.quality import check_unique_columns, run_checks
from tessera.sources.points import read_code_dictionary
from tessera.sources.tables import read_table
from tessera.session import cut_lineage, work_dir

log = logging.getLogger(__name__)

# Expected constituencies per nation in the 2025 catalogue.
EXPECTED_BY_NATION = {"England": 543, "Scotland": 57, "Wales": 32, "Northern Ireland": 18}


def conformed_sources(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_national_sources(
        read_table(spark, root, "bounds_england"),
        read_table(spark, root, "bounds_scotland"),
        read_table(spark, root, "bounds_wales"),
        read_table(spark, root, "bounds_nireland"),
    )


def conform_national_sources(spark: SparkSession, root: str) -> DataFrame:
    """The four national sources on one schema, one row per source row."""
    return conformed_sources(spark, root)


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The 15-column constituency catalogue (not published), materialised since its checks read it several times."""
    sources = conformed_sources(spark, root)
    dictionary = read_code_dictionary(spark, root)
    three = read_table(spark, root, "three_codes")
    return cut_lineage(C.build_catalogue(sources, dictionary, three))


def build_zone_catalogue(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build, check and write the catalogue; returns it as read back.

    The acceptance checks (row counts by nation, codes present, identifiers
    unique) run on the written table; failures are logged with the rows that
    failed, and ``check_catalogue`` returns the full check table.
    """
    cat = catalogue(spark, root)
    path = output or f"{work_dir(spark, 'catalogue')}/catalogue.parquet"
    cat.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if not run_checks(catalogue_checks(written), raise_on_failure=False):
        failed = catalogue_checks(written).filter(~F.col("passed")).collect()
        log.warning("catalogue checks failed: %s", [r.asDict() for r in failed])
    return written


def catalogue_checks(cat: DataFrame) -> DataFrame:
    """``check, expected, observed, passed`` for the published catalogue."""
    counts = counts_check(cat, "nation", EXPECTED_BY_NATION).select(
        F.when(F.col("group").isNull(), F.lit("rows_total")).otherwise(F.concat(F.lit("rows_"), F.col("group"))).alias("check"),
        "expected",
        "observed",
    )
    missing = required_check(cat, "gss_code").agg(F.count("*").alias("observed")).select(
        F.lit("gss_code_present").alias("check"), F.lit(0).cast("long").alias("expected"), "observed"
    )
    uniq = check_unique_columns(cat, ["short_code", "full_code"]).select(
        F.concat(F.col("column"), F.lit("_unique")).alias("check"),
        F.lit(0).cast("long").alias("expected"),
        (F.col("rows") - F.col("distinct_non_null")).alias("observed"),
    )
    out = counts.unionByName(missing).unionByName(uniq)
    return out.withColumn("passed", F.col("expected") == F.col("observed"))


def check_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's acceptance checks as a table."""
    return catalogue_checks(catalogue(spark, root))


def check_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per nation of the four sources against the expected counts, with the total."""
    return counts_check(conformed_sources(spark, root), "nation", EXPECTED_BY_NATION)


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows without an official code."""
    return required_check(catalogue(spark, root), "gss_code").select("name", "nation")


def attach_codes(spark: SparkSession, root: str) -> DataFrame:
    """Official code for every source name (corrections and overrides applied)."""
    names = conformed_sources(spark, root).select(C.correct_values(F.col("name"), C.WELSH_NAME_FIXES).alias("name"))
    return C.attach_codes(names, "name", read_code_dictionary(spark, root)).select("name", "gss_code")


def correct_names(spark: SparkSession, root: str) -> DataFrame:
    """Welsh source names with whole-value corrections applied."""
    wales = read_table(spark, root, "bounds_wales")
    return wales.select(
        F.col("Official_N").alias("original"), C.correct_values(F.col("Official_N"), C.WELSH_NAME_FIXES).alias("name")
    )


def normalise_constituency_type(spark: SparkSession, root: str) -> DataFrame:
    """England and Scotland designations reduced to borough or county."""
    e = read_table(spark, root, "bounds_england").select(
        F.col("Constituen").alias("name"), F.col("Designatio").alias("raw"), C.england_type(F.col("Designatio")).alias("con_type")
    )
    s = read_table(spark, root, "bounds_scotland").select(
        F.col("NAME").alias("name"), F.col("Designatio").alias("raw"), C.scotland_type(F.col("Designatio")).alias("con_type")
    )
    return e.unionByName(s)


def classify_by_list(spark: SparkSession, root: str) -> DataFrame:
    """Welsh and Northern Irish constituencies labelled borough or county by list."""
    w = read_table(spark, root, "bounds_wales").select(
        F.col("Official_N").alias("name"), C.classify_by_list(F.col("Official_N"), C.WALES_BOROUGHS).alias("con_type")
    )
    n = read_table(spark, root, "bounds_nireland").select(
        F.col("Constituen").alias("name"), C.classify_by_list(F.col("Constituen"), C.NI_BOROUGHS).alias("con_type")
    )
    return w.unionByName(n)


def mint_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short and full identifiers from the three-letter codes."""
    return mint(read_table(spark, root, "three_codes"), "code3").select("bc_name", "short_code", "full_code")


def read_code_dictionary_table(spark: SparkSession, root: str) -> DataFrame:
    """The name-to-code dictionary with file positions."""
    return read_code_dictionary(spark, root)


def zone_area(spark: SparkSession, root: str) -> DataFrame:
    """Area (km²) from the grid geometry and electorate density of each English constituency."""
    e = read_table(spark, root, "bounds_england")
    area = geometry_area(F.col("geometry")) / 1e6
    return e.select(F.col("Constituen").alias("name"), area.alias("area_km2"), "Electorate").select(
        "name", "area_km2", F.try_divide(F.col("Electorate").cast("double"), F.when(F.col("area_km2") != 0, F.col("area_km2"))).alias("density")
    )


def zone_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centre of every distinct boundary-layer zone, in grid and WGS84."""
    df = read_table(spark, root, "boundary_layers").dropDuplicates(["layer", "zone_code"])
    df = df.select("zone_code", "layer", geometry_moments(F.col("geometry")).alias("m"))
    df = df.select("zone_code", "layer", F.col("m.cx").alias("cx"), F.col("m.cy").alias("cy"))
    return with_lonlat(df, "cx", "cy", "lon", "lat").select("zone_code", "layer", "cx", "cy", "lon", "lat")


def diff_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Which constituency names were kept, added or removed between 2010 and 2025."""
    old = (
        read_table(spark, root, "boundary_layers")
        .filter(F.col("layer") == "PARL10")
        .groupBy(F.col("zone_name").alias("name"))
        .agg(F.min("zone_code").alias("old_code"))
    )
    new = conformed_sources(spark, root).select("name").distinct().withColumn("in_new", F.lit(True))
    j = old.join(new, "name", "full")
    status = F.when(F.col("old_code").isNotNull() & F.col("in_new").isNotNull(), "kept").when(
        F.col("in_new").isNotNull(), "added"
    ).otherwise("removed")
    return j.select("name", status.alias("status"), "old_code")


# Independent statements of some results in DuckDB SQL over the same tables.
MINT_CODES_SQL = """
SELECT bc_name, 'UKPARL.2025.' || code3 AS short_code, lower('uk.parl.cons.' || 'UKPARL.2025.' || code3) AS full_code
FROM three_codes
"""

CORRECT_NAMES_SQL = """
SELECT Official_N AS original,
       CASE Official_N WHEN 'Cwmafon' THEN 'Cŵmafon' WHEN 'Glynfawr' THEN 'Glynfâwr' ELSE Official_N END AS name
FROM bounds_wales
"""

NORMALISE_CONSTITUENCY_TYPE_SQL = """
SELECT Constituen AS name, Designatio AS raw, lower(replace(Designatio, ' Constituency', '')) AS con_type FROM bounds_england
UNION ALL
SELECT NAME AS name, Designatio AS raw, replace(lower(Designatio), 'burgh', 'borough') AS con_type FROM bounds_scotland
"""

CLASSIFY_BY_LIST_SQL = """
SELECT Official_N AS name,
       CASE WHEN Official_N IN ('Caerwen East', 'Caerwen North', 'Caerwen South and Penlan', 'Caerwen West')
            THEN 'borough' ELSE 'county' END AS con_type
FROM bounds_wales
UNION ALL
SELECT Constituen AS name,
       CASE WHEN Constituen IN ('Dunmore East', 'Dunmore North', 'Dunmore South and Mid Carrow', 'Dunmore West')
            THEN 'borough' ELSE 'county' END AS con_type
FROM bounds_nireland
"""

DIFF_ZONE_NAMES_SQL = """
WITH old AS (SELECT zone_name AS name, min(zone_code) AS old_code FROM boundary_layers WHERE layer = 'PARL10' GROUP BY zone_name),
new AS (
  SELECT DISTINCT name FROM (
    SELECT Constituen AS name FROM bounds_england UNION ALL SELECT NAME FROM bounds_scotland
    UNION ALL SELECT Official_N FROM bounds_wales UNION ALL SELECT Constituen FROM bounds_nireland)
)
SELECT coalesce(old.name, new.name) AS name,
       CASE WHEN old.name IS NOT NULL AND new.name IS NOT NULL THEN 'kept'
            WHEN new.name IS NOT NULL THEN 'added' ELSE 'removed' END AS status,
       old.old_code
FROM old FULL OUTER JOIN new ON old.name = new.name
"""

CHECK_COUNTS_SQL = """
WITH s AS (
  SELECT 'England' AS g FROM bounds_england UNION ALL SELECT 'Scotland' FROM bounds_scotland
  UNION ALL SELECT 'Wales' FROM bounds_wales UNION ALL SELECT 'Northern Ireland' FROM bounds_nireland
), e(g, expected) AS (
  VALUES ('England', 543), ('Scotland', 57), ('Wales', 32), ('Northern Ireland', 18), (NULL, 650)
), o AS (
  SELECT g, count(*) AS observed FROM s GROUP BY g UNION ALL SELECT NULL, count(*) FROM s
)
SELECT e.g AS "group", CAST(e.expected AS BIGINT) AS expected, CAST(coalesce(o.observed, 0) AS BIGINT) AS observed,
       e.expected = coalesce(o.observed, 0) AS passed
FROM e LEFT JOIN o ON e.g IS NOT DISTINCT FROM o.g
"""
