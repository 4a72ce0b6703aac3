"""Publishing a release of all tables, and comparing one release of the catalogue with the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import crosswalk as X
from tessera.operators.quality import distinct_counts, row_digest_sum, version_changes
from tessera.operators.ranges import decode_ranges
from tessera.plans.catalogue import build_zone_catalogue, catalogue, catalogue_checks
from tessera.plans.converter import convert_postcodes, publish_postcode_lookup, published_lookup
from tessera.plans.crosswalks import DEFAULT_PAIRS, build_combined_crosswalks
from tessera.plans.io import CSV_TEXT
from tessera.session import work_dir
from tessera.sources.tables import read_table

CHANGE_COLUMNS = ("short_code", "field", "old_value", "new_value")


def plain_text(df: DataFrame, field: str) -> Column:
    """A value as text; numbers in plain digits without needless decimals."""
    if isinstance(df.schema[field].dataType, T.NumericType):
        return F.regexp_replace(F.col(field).cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return F.col(field).cast("string")


def change_rows(df: DataFrame, change: str, **values: Column) -> DataFrame:
    return df.select(F.lit(change).alias("change"), *[values.get(c, F.lit(None)).cast("string").alias(c) for c in CHANGE_COLUMNS])


def catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``change, short_code, field, old_value, new_value``: one row per difference between two catalogues.

    Zones match by ``short_code``.  New rows without a code, or sharing one,
    are listed as unmatched and not compared.
    """
    spark = new.sparkSession
    fields = [("field_added", c) for c in new.columns if c not in old.columns] + [("field_removed", c) for c in old.columns if c not in new.columns]
    listed = spark.createDataFrame(fields, "change string, field string").select(
        "change", *[(F.col(c) if c == "field" else F.lit(None).cast("string")).alias(c) for c in CHANGE_COLUMNS]
    )
    code = F.col("short_code")
    per_code = new.groupBy("short_code").agg(F.count("*").alias("_rows"))
    old_codes, new_codes = old.select("short_code").distinct(), per_code.select("short_code").filter(code.isNotNull())
    single = per_code.filter(code.isNotNull() & (F.col("_rows") == 1)).select("short_code")
    shared = [c for c in new.columns if c in old.columns and c != "short_code"]

    def values(df: DataFrame, out: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("field"), plain_text(df, c).alias(out)) for c in shared])
        return df.select("short_code", F.explode(pairs).alias("_v")).select("short_code", "_v.*")

    both = values(old, "old_value").join(values(new.join(single, "short_code", "left_semi"), "new_value"), ["short_code", "field"])
    changed = both.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    unmatched = new.join(single, "short_code", "left_anti")
    return reduce(DataFrame.unionByName, [
        listed,
        change_rows(new_codes.join(old_codes, "short_code", "left_anti"), "zone_added", short_code=code),
        change_rows(old_codes.join(new_codes, "short_code", "left_anti"), "zone_removed", short_code=code),
        change_rows(changed, "value_changed", **{c: F.col(c) for c in CHANGE_COLUMNS}),
        change_rows(unmatched, "zone_unmatched", short_code=code, new_value=F.col("name")),
    ])


def diff_catalogue_versions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Differences between the earlier release of the zone catalogue and today's, with a change log beside them."""
    base = output or work_dir(spark, "catalogue-changes")
    catalogue_changes(read_table(spark, root, "zone_catalogue_old"), catalogue(spark, root)).write.mode("overwrite").parquet(f"{base}/changes.parquet")
    changes = spark.read.parquet(f"{base}/changes.parquet")
    log = changes.groupBy("change", "field").agg(F.count("*").alias("differences")).orderBy("change", "field")
    log.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{base}/change_log.csv")
    return changes


def diff_postcode_lookup_versions(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes whose constituency differs between the range index in use, built from earlier boundaries, and today's lookup."""
    today = published_lookup(spark, root)
    earlier = convert_postcodes(today.select("postcode"), decode_ranges(read_table(spark, root, "range_index")), None, "postcode")
    return version_changes(earlier.select("postcode", F.col("value").alias("short_code")), today, ["postcode"])


def publish_resource(df: DataFrame, name: str, base: str) -> tuple[DataFrame, tuple[str, str]]:
    """Write one resource as Parquet and headed CSV; its field descriptions and content hash, taken from what was written."""
    spark = df.sparkSession
    path = f"{base}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    flat = [F.to_json(c).alias(c) if isinstance(written.schema[c].dataType, (T.ArrayType, T.StructType)) else F.col(c) for c in written.columns]
    written.select(*flat).write.mode("overwrite").options(header=True, **CSV_TEXT).csv(f"{base}/{name}.csv")
    distinct, stats = distinct_counts(written, F.count("*").alias("rows"), row_digest_sum(written).alias("hash"))
    fields = [
        (name, c, i, "number" if isinstance(written.schema[c].dataType, T.NumericType) else "string", stats["rows"], distinct[c] == stats["rows"])
        for i, c in enumerate(written.columns, 1)
    ]
    described = spark.createDataFrame(fields, "resource string, field string, position int, type string, row_count long, is_unique boolean")
    return described, (name, stats["hash"])


def publish_release(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the catalogue, the postcode lookup and the default crosswalks; one row per field of each.

    Beside the tables lie the field descriptions, a content hash per resource
    and the results of the catalogue's acceptance checks, which do not stop
    the release.
    """
    base = output or work_dir(spark, "release")
    zones = build_zone_catalogue(spark, root)
    catalogue_checks(zones).write.mode("overwrite").parquet(f"{base}/catalogue_checks.parquet")
    resources = {"catalogue": zones, "postcode_lookup": publish_postcode_lookup(spark, root)}
    crosswalks = build_combined_crosswalks(spark, root)
    for a, b in DEFAULT_PAIRS:
        rows = crosswalks.filter(F.col("pair") == f"{a}_{b}")
        resources[f"{a}_{b}"] = rows.select(F.col("a").alias(a), F.col("b").alias(b), *X.MEASURES)
    published = [publish_resource(df, name, base) for name, df in resources.items()]
    hashes = spark.createDataFrame([h for _, h in published], "resource string, content_hash string")
    hashes.write.mode("overwrite").parquet(f"{base}/content_hashes.parquet")
    reduce(DataFrame.unionByName, [d for d, _ in published]).coalesce(1).write.mode("overwrite").parquet(f"{base}/fields.parquet")
    return spark.read.parquet(f"{base}/fields.parquet")
