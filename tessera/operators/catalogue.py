"""Zone catalogue: conforming unlike boundary sources and coding their zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import full_code, short_code
from tessera.operators.geometry import geometry_moments
from tessera.operators.projection import with_lonlat
from tessera.session import broadcast_limit

# Welsh names whose accents the publisher dropped, and their dictionary spellings.
WELSH_NAME_FIXES = {"Cwmafon": "Cŵmafon", "Glynfawr": "Glynfâwr"}
# Codes that replace the dictionary's answer for a name.
CODE_OVERRIDES = {"Glynfâwr": "W07001232"}
# Constituencies without a designation in their source that are boroughs.
WALES_BOROUGHS = ["Caerwen East", "Caerwen North", "Caerwen South and Penlan", "Caerwen West"]
NI_BOROUGHS = ["Dunmore East", "Dunmore North", "Dunmore South and Mid Carrow", "Dunmore West"]

# Column order and types of the published catalogue.
CATALOGUE_COLUMNS = [
    "full_code", "short_code", "name", "name_cy", "gss_code", "three_code", "nation", "region",
    "con_type", "electorate", "area", "density", "center_lat", "center_lon", "geometry",
]

_DICT_ROW_BYTES = 128


def conform_source(df: DataFrame, rename: dict[str, str], keep: list[str], constants: dict[str, object]) -> DataFrame:
    """Map one publisher's columns onto common names; other columns are dropped."""
    out = df.withColumnsRenamed(rename)
    cols = [F.col(c) for c in list(rename.values()) + keep]
    cols += [F.lit(v).alias(k) for k, v in constants.items()]
    return out.select(*cols)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; duplicates kept, absent columns NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def correct_values(c: Column, fixes: dict[str, str]) -> Column:
    """Replace whole values found in ``fixes``; everything else unchanged."""
    expr = c
    for old, new in fixes.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def england_type(designation: Column) -> Column:
    """England: remove ' Constituency', then lower-case."""
    return F.lower(F.replace(designation, F.lit(" Constituency"), F.lit("")))


def scotland_type(designation: Column) -> Column:
    """Scotland: lower-case, then 'burgh' becomes 'borough'."""
    return F.replace(F.lower(designation), F.lit("burgh"), F.lit("borough"))


def classify_by_list(c: Column, members: list[str], yes: str = "borough", no: str = "county") -> Column:
    """``yes`` when the value is exactly one of ``members``, else ``no`` (NULL too)."""
    return F.when(c.isin(members), F.lit(yes)).otherwise(F.lit(no))


def _small(df: DataFrame) -> DataFrame:
    n = df.count()
    return F.broadcast(df) if n * _DICT_ROW_BYTES <= broadcast_limit(df.sparkSession) else df


def last_code_per_name(dictionary: DataFrame, name: str = "pcon25nm", code: str = "pcon25cd", order: str = "ordinal") -> DataFrame:
    """One code per name: the one on the last row in file order."""
    return dictionary.groupBy(name).agg(F.max_by(code, order).alias("_code"))


def attach_codes(df: DataFrame, name_col: str, dictionary: DataFrame, overrides: dict[str, str] = CODE_OVERRIDES,
                 out: str = "gss_code") -> DataFrame:
    """Exact-name left lookup: override, else last dictionary entry, else NULL."""
    codes = _small(last_code_per_name(dictionary).withColumnRenamed("pcon25nm", "_name"))
    joined = df.join(codes, df[name_col] == codes["_name"], "left").drop("_name")
    ov = F.lit(None).cast("string")
    for k, v in overrides.items():
        ov = F.when(F.col(name_col) == F.lit(k), F.lit(v)).otherwise(ov)
    return joined.withColumn(out, F.coalesce(ov, F.col("_code"))).drop("_code")


def attach_three_codes(df: DataFrame, name_col: str, three_codes: DataFrame) -> DataFrame:
    t = _small(three_codes.select(F.col("bc_name").alias("_bc"), F.col("code3").alias("three_code")))
    return df.join(t, df[name_col] == t["_bc"], "left").drop("_bc")


def conform_national_sources(england: DataFrame, scotland: DataFrame, wales: DataFrame, nireland: DataFrame) -> DataFrame:
    """The four national layouts on one schema, unioned by name."""
    e = conform_source(
        england,
        {"Constituen": "name", "Electorate": "electorate", "Designatio": "type", "Region": "region"},
        ["sub_region", "geometry"],
        {"nation": "England"},
    )
    s = conform_source(
        scotland,
        {"NAME": "name", "Electors": "electorate", "Designatio": "type"},
        ["geometry"],
        {"region": "Scotland", "sub_region": "", "nation": "Scotland"},
    )
    w = conform_source(
        wales,
        {"Official_N": "name", "Alternativ": "name_cy", "Electors": "electorate"},
        ["geometry"],
        {"region": "Wales", "sub_region": "", "nation": "Wales"},
    )
    n = conform_source(
        nireland,
        {"Constituen": "name", "Electorate": "electorate"},
        ["geometry"],
        {"region": "Northern Ireland", "nation": "Northern Ireland"},
    )
    out = union_sources([e, s, w, n]).withColumn("electorate", F.col("electorate").cast("double"))
    return out.select("name", "name_cy", "electorate", "type", "region", "sub_region", "nation", "geometry")


def constituency_type(nation: Column, name: Column, raw: Column) -> Column:
    return (
        F.when(nation == "England", england_type(raw))
        .when(nation == "Scotland", scotland_type(raw))
        .when(nation == "Wales", classify_by_list(name, WALES_BOROUGHS))
        .when(nation == "Northern Ireland", classify_by_list(name, NI_BOROUGHS))
    )


def build_catalogue(conformed: DataFrame, dictionary: DataFrame, three_codes: DataFrame) -> DataFrame:
    """The 15-column catalogue: codes, names, type, electorate, area, density, centre, geometry."""
    df = conformed.withColumn("name", correct_values(F.col("name"), WELSH_NAME_FIXES))
    df = df.withColumn("con_type", constituency_type(F.col("nation"), F.col("name"), F.col("type")))
    df = df.withColumn("region", F.when(F.col("nation") == "England", F.col("region")).otherwise(F.col("nation")))
    df = attach_codes(df, "name", dictionary)
    df = attach_three_codes(df, "name", three_codes)
    df = df.withColumn("short_code", short_code(F.col("three_code"))).withColumn("full_code", full_code(F.col("short_code")))
    df = df.withColumn("_m", geometry_moments(F.col("geometry")))
    df = df.withColumn("area", F.col("_m.area") / 1e6)
    df = df.withColumn("density", F.try_divide(F.col("electorate"), F.when(F.col("area") != 0, F.col("area"))))
    df = df.withColumn("_cx", F.col("_m.cx")).withColumn("_cy", F.col("_m.cy"))
    df = with_lonlat(df, "_cx", "_cy", "center_lon", "center_lat")
    return df.select(*CATALOGUE_COLUMNS)
