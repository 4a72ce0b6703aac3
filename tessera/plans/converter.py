"""Postcode converter jobs: typed postcodes to constituency attributes via the range index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.measures import SHORT_CODE_PREFIX
from tessera.functions.postcodes import (
    base36_key,
    clean_postcode,
    is_excluded,
    is_valid_postcode,
    normalise_postcode,
    postcode_district,
    screen_status,
)
from tessera.operators import ranges as R
from tessera.operators.lookups import located_postcodes
from tessera.operators.quality import CheckFailed
from tessera.plans.catalogue import catalogue
from tessera.sources.layers import LAYER_NAMES, load_layer
from tessera.sources.tables import read_table
from tessera.session import keep_table, work_dir

OUTPUT_TYPES = ("short_code", "name", "name_cy", "gss_code", "three_code")


def typed_postcodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "typed_postcodes")


def screen_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every typed row with its cleaned text and status."""
    t = typed_postcodes(spark, root)
    return t.select("request_id", clean_postcode(F.col("raw_text")).alias("clean"), screen_status(F.col("raw_text")).alias("status"))


def postcode_keys(spark: SparkSession, root: str) -> DataFrame:
    """Base-36 key of every valid postcode point row."""
    p = read_table(spark, root, "postcode_points").select("postcode", clean_postcode(F.col("postcode")).alias("_c"))
    return p.filter(is_valid_postcode(F.col("_c"))).select("postcode", base36_key(F.col("_c")).alias("key"))


def range_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "range_index")


def expand_range_keys(spark: SparkSession, root: str) -> DataFrame:
    """Range starts of every block of the range index."""
    return R.expand_range_keys(range_index(spark, root))


def expand_range_values(spark: SparkSession, root: str) -> DataFrame:
    """Decoded zone values of every slot of the range index."""
    return R.expand_range_values(range_index(spark, root))


def decode_range_index(spark: SparkSession, root: str) -> DataFrame:
    """The range index as ``lo, hi, value`` rows over all blocks."""
    return R.decode_ranges(range_index(spark, root))


def range_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Range value of every typed row whose cleaned text is 1-7 letters or digits."""
    t = typed_postcodes(spark, root).select("request_id", clean_postcode(F.col("raw_text")).alias("clean"))
    keyed = t.filter(F.col("clean").rlike("^[A-Z0-9]{1,7}$")).select("request_id", base36_key(F.col("clean")).alias("key"))
    return R.range_lookup(keyed, "key", R.decode_ranges(range_index(spark, root)))


def attribute_table(cat: DataFrame, output_type: str) -> DataFrame:
    if output_type not in OUTPUT_TYPES:
        raise ValueError(f"output_type must be one of {OUTPUT_TYPES}")
    return cat.filter(F.col("short_code").isNotNull()).select(
        F.col("short_code").alias("_sc"), F.col(output_type).alias("_attr")
    ).dropDuplicates(["_sc"])


def attach_attribute(df: DataFrame, col: str, cat: DataFrame, output_type: str, out: str = "value") -> DataFrame:
    """Swap a short code for a catalogue attribute; unmatched or NULL gives NULL."""
    attrs = attribute_table(cat, output_type)
    j = df.join(attrs, df[col] == attrs["_sc"], "left")
    return j.select(*[df[c] for c in df.columns if c != out], F.col("_attr").alias(out))


def attach_attribute_query(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue attributes of every distinct zone value in the range index."""
    values = range_index(spark, root).select(F.explode("value_values").alias("short_code")).distinct()
    cat = catalogue(spark, root).filter(F.col("short_code").isNotNull()).dropDuplicates(["short_code"])
    attrs = cat.select("short_code", "name", "name_cy", "gss_code", "three_code")
    return values.join(attrs, "short_code", "left")


def convert_postcodes(typed: DataFrame, ranges: DataFrame, attrs: DataFrame | None, text_col: str = "raw_text") -> DataFrame:
    """``value`` for each typed row: screened, keyed, range-looked-up, relabelled.

    ``attrs`` maps short codes to the output attribute (``_sc``, ``_attr``);
    invalid, missing and excluded postcodes give NULL.  One row out per row in.
    """
    clean = clean_postcode(F.col(text_col))
    ok = is_valid_postcode(clean) & ~is_excluded(clean)
    keyed = typed.withColumn("_key", F.when(ok, base36_key(clean)))
    looked = R.range_lookup(keyed, "_key", ranges, "_sc")
    if attrs is None:
        return looked.withColumnRenamed("_sc", "value").drop("_key")
    j = looked.join(attrs, looked["_sc"] == attrs["_sc"], "left")
    return j.select(*[looked[c] for c in typed.columns], F.col("_attr").alias("value"))


def convert_typed_postcodes(spark: SparkSession, root: str, output_type: str = "short_code") -> DataFrame:
    """Constituency attribute of every typed postcode row (NULL when not found)."""
    typed = typed_postcodes(spark, root).select("request_id", "raw_text")
    ranges = R.decode_ranges(range_index(spark, root))
    attrs = attribute_table(catalogue(spark, root), output_type)
    return convert_postcodes(typed, ranges, attrs).select("request_id", "raw_text", "value")


def published_codes(spark: SparkSession, root: str, points: DataFrame) -> DataFrame:
    """Distinct postcodes of ``points`` lying in exactly one 2025 constituency, with its short code."""
    zones = load_layer(spark, root, "PARL25")
    # Points named after a zone of any layer stand in for missing postcodes and are never published.
    names = reduce(DataFrame.unionByName, [load_layer(spark, root, layer).df.select(F.col("id").alias("postcode")) for layer in LAYER_NAMES])
    located = located_postcodes(points.join(names, "postcode", "left_anti"), [zones])
    single = located.where(F.size("parl25") == 1).select("postcode", F.get("parl25", F.lit(0)).alias("parl25"))
    codes = read_table(spark, root, "three_codes").select(F.col("bc_name").alias("parl25"), "code3")
    return single.join(codes, "parl25").select(
        "postcode", F.concat(F.lit(SHORT_CODE_PREFIX), F.col("code3")).alias("short_code")
    )


def published_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The postcode to short code table over all postcode points."""
    return published_codes(spark, root, read_table(spark, root, "postcode_points"))


def resolve_prefixes(typed: DataFrame, lookup: DataFrame) -> DataFrame:
    """``clean, requests, postcodes, constituencies, short_code`` of typed texts with which known postcodes begin.

    ``typed`` holds ``request_id, raw_text``, ``lookup`` holds ``postcode,
    short_code``.  Every known postcode is counted once under each of its
    beginnings, so texts meet finished counts and never the postcodes.
    """
    clean, status = clean_postcode(F.col("raw_text")), screen_status(F.col("raw_text"))
    texts = typed.where((status == "malformed") & (clean != "") & ~is_excluded(clean))
    texts = texts.groupBy(clean.alias("clean")).agg(F.count_distinct("request_id").alias("requests"))
    known = lookup.select("short_code", F.regexp_replace("postcode", " ", "").alias("_p")).where("_p <> ''")
    beginnings = known.select("short_code", F.explode(F.transform(F.sequence(F.lit(1), F.length("_p")), lambda n: F.substring(F.col("_p"), F.lit(1), n))).alias("clean"))
    counted = beginnings.groupBy("clean", "short_code").agg(F.count("*").alias("postcodes"))
    met = counted.groupBy("clean").agg(F.sum("postcodes").alias("postcodes"), F.count("*").alias("constituencies"), F.min("short_code").alias("_code"))
    found = texts.join(met, "clean")
    return found.select("clean", "requests", "postcodes", "constituencies", F.when(F.col("constituencies") == 1, F.col("_code")).alias("short_code"))


def resolve_partial_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Constituency of typed texts that are only the beginning of a postcode, where all postcodes that begin so share it."""
    return resolve_prefixes(typed_postcodes(spark, root), published_lookup(spark, root))


def lookup_keys(lookup: DataFrame) -> DataFrame:
    """Base-36 key of each published postcode; NULL unless it is 1-7 letters or digits."""
    c = F.regexp_replace("postcode", " ", "")
    return lookup.withColumn("key", F.when(c.rlike("^[A-Z0-9]{1,7}$"), base36_key(c)))


def publish_postcode_lookup(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the unique postcode to short code table after checking uniqueness."""
    out = published_lookup(spark, root)
    path = output or f"{work_dir(spark, 'published-lookup')}/postcodes.parquet"
    out.orderBy("postcode").write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    dup = written.groupBy("postcode").count().filter("count > 1").limit(1).count()
    if dup:
        raise CheckFailed("published postcode lookup has repeated postcodes")
    return written


def publish_range_index(spark: SparkSession, root: str, output: str | None = None, block_size: int = 1024) -> DataFrame:
    """Compress the published lookup into range index blocks and check the round trip.

    Postcodes that are not 1-7 letters or digits have no key; they are listed
    in a table ``without_key`` beside the index.
    """
    base = output or work_dir(spark, "range-index")
    # Stored once: the index, its check and the list of postcodes without key all read it.
    lookup = keep_table(lookup_keys(published_lookup(spark, root)), "lookup-keys")
    lookup.filter(F.col("key").isNull()).select("postcode", "short_code").write.mode("overwrite").parquet(f"{base}/without_key.parquet")
    keyed = lookup.filter(F.col("key").isNotNull()).select("key", "short_code")
    index = R.compress_lookup(keyed, "key", "short_code", block_size)
    path = f"{base}/index.parquet"
    index.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    back = R.range_lookup(keyed, "key", R.decode_ranges(written), "back")
    bad = back.filter(~F.col("back").eqNullSafe(F.col("short_code"))).limit(1).count()
    if bad:
        raise CheckFailed("range index round trip lost lookup rows")
    return written


def range_index_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the published range index gives the same constituency as the spatial lookup."""
    lookup = published_lookup(spark, root)
    keyed = lookup_keys(lookup)
    got = R.range_lookup(keyed, "key", R.decode_ranges(range_index(spark, root)), "index_value")
    outcome = (
        F.when(F.col("index_value").isNull(), "index_null")
        .when(F.col("index_value") == F.col("short_code"), "agree")
        .otherwise("differ")
    )
    counts = got.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("postcodes"))
    return counts.select("outcome", "postcodes", (F.col("postcodes") / F.sum("postcodes").over(Window.partitionBy())).alias("share"))


def valid_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows, duplicate deliveries once, with cleaned text, valid and not excluded."""
    t = typed_postcodes(spark, root).dropDuplicates(["request_id"])
    t = t.select(clean_postcode(F.col("raw_text")).alias("clean"))
    return t.filter(is_valid_postcode(F.col("clean")) & ~is_excluded(F.col("clean")))


def top_typed_postcodes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most often typed valid postcodes, ties broken by text."""
    counts = valid_typed(spark, root).groupBy("clean").agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("clean").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("clean").asc())).cast("int"))


def approx_typed_postcode_share(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Share of valid typed rows (well formed, not excluded) per postcode district above ``min_share``.

    Districts are few compared with rows, so an exact grouped count with
    map-side partial aggregation is as cheap as a sketch and has no error.
    """
    t = typed_postcodes(spark, root).select(clean_postcode(F.col("raw_text")).alias("clean"))
    t = t.filter(is_valid_postcode(F.col("clean")) & ~is_excluded(F.col("clean")))
    counts = t.groupBy(postcode_district(F.col("clean")).alias("district")).agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select("district", share.alias("share")).filter(F.col("share") >= min_share)


def approx_postcodes_per_district(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised postcodes per administrative district code (HyperLogLog++)."""
    p = read_table(spark, root, "postcode_points")
    return p.groupBy("admin_district_code").agg(
        F.approx_count_distinct(normalise_postcode(F.col("postcode")), rsd).alias("postcodes")
    )


def requests_by_constituency(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests and paste sessions per 2025 constituency, with requests per 1,000 electors.

    Of several deliveries of a request the first to arrive counts.  A row
    without code and name holds the requests that lead to no constituency.
    """
    firsts = typed_postcodes(spark, root).groupBy("request_id").agg(
        F.min_by(F.struct("session_id", "raw_text"), "received_at").alias("_first")
    ).select("request_id", "_first.*")
    cat = catalogue(spark, root).select("short_code", "name", "electorate")
    codes = cat.filter(F.col("short_code").isNotNull()).select(F.col("short_code").alias("_sc"), F.col("short_code").alias("_attr")).distinct()
    placed = convert_postcodes(firsts, R.decode_ranges(range_index(spark, root)), codes)
    # Per session first, so that a constituency typed very often is counted in many tasks.
    per_session = placed.groupBy(F.col("value").alias("_code"), "session_id").agg(F.count("*").alias("n"))
    counts = per_session.groupBy("_code").agg(F.sum("n").alias("requests"), F.count("session_id").alias("sessions"))
    known = cat.join(counts, cat["short_code"] == counts["_code"], "left").select(
        "short_code", "name", F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.try_divide(1000.0 * F.coalesce("requests", F.lit(0)), F.col("electorate")).alias("per_1000"),
    )
    unplaced = counts.filter(F.col("_code").isNull()).agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"), F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions")
    )
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("short_code", "string"), ("name", "string"), ("per_1000", "double"))]
    return known.unionByName(unplaced.select("*", *nothing))


# Independent statements of some results in DuckDB SQL over the same tables.
# Unicode white space as RE2 sees it (the same set Java's Unicode \s matches).
_SQL_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}\x{FEFF}]"
_SQL_VALID = r"([A-Z]{2}[0-9][A-Z]|[A-Z][0-9][A-Z]|[A-Z][0-9]|[A-Z][0-9]{2}|[A-Z]{2}[0-9]|[A-Z]{2}[0-9]{2})[0-9][A-Z]{2}"

SCREEN_POSTCODES_SQL = f"""
WITH t AS (
  SELECT request_id, raw_text, upper(regexp_replace(raw_text, '{_SQL_WS}', '', 'g')) AS clean
  FROM typed_postcodes
)
SELECT request_id, clean,
       CASE WHEN raw_text IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(clean, '{_SQL_VALID}') THEN 'malformed'
            WHEN starts_with(clean, 'BT') THEN 'excluded'
            ELSE 'valid' END AS status
FROM t
"""

TOP_TYPED_POSTCODES_SQL = f"""
WITH firsts AS (
  SELECT request_id, any_value(raw_text) AS raw_text FROM typed_postcodes GROUP BY request_id
), c AS (
  SELECT upper(regexp_replace(raw_text, '{_SQL_WS}', '', 'g')) AS clean FROM firsts
), v AS (
  SELECT clean, count(*) AS rows FROM c
  WHERE regexp_full_match(clean, '{_SQL_VALID}') AND NOT starts_with(clean, 'BT')
  GROUP BY clean
)
SELECT clean, rows, CAST(row_number() OVER (ORDER BY rows DESC, clean ASC) AS INTEGER) AS rank
FROM v QUALIFY rank <= 20
"""

EXPAND_RANGE_KEYS_SQL = """
WITH e AS (
  SELECT block_id, CAST(generate_subscripts(postcode_keys, 1) - 1 AS INTEGER) AS pos, unnest(postcode_keys) AS d
  FROM range_index
)
SELECT block_id, pos, CAST(sum(d) OVER (PARTITION BY block_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS start
FROM e
"""

EXPAND_RANGE_VALUES_SQL = """
WITH e AS (
  SELECT block_id, value_values, CAST(generate_subscripts(value_key, 1) - 1 AS INTEGER) AS pos, unnest(value_key) AS vk
  FROM range_index
), d AS (
  SELECT block_id, value_values, pos,
         last_value(CASE WHEN pos < 2 OR vk <> 0 THEN vk END IGNORE NULLS)
           OVER (PARTITION BY block_id, pos % 2 ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dv
  FROM e
)
SELECT block_id, pos,
       CASE WHEN dv - 1 >= 0 AND dv - 1 < len(value_values) THEN value_values[dv] END AS value
FROM d
"""

DECODE_RANGE_INDEX_SQL = f"""
WITH k AS ({EXPAND_RANGE_KEYS_SQL}), v AS ({EXPAND_RANGE_VALUES_SQL}),
s AS (
  SELECT k.start AS lo, arg_max_null(v.value, k.block_id * 1000000000 + k.pos) AS value
  FROM k JOIN v USING (block_id, pos) GROUP BY k.start
)
SELECT lo, lead(lo) OVER (ORDER BY lo) AS hi, value FROM s
"""

APPROX_TYPED_POSTCODE_SHARE_SQL = f"""
WITH c AS (SELECT upper(regexp_replace(raw_text, '{_SQL_WS}', '', 'g')) AS clean FROM typed_postcodes),
v AS (SELECT clean FROM c WHERE regexp_full_match(clean, '{_SQL_VALID}') AND NOT starts_with(clean, 'BT')),
d AS (SELECT left(clean, length(clean) - 3) AS district, count(*) AS n FROM v GROUP BY 1)
SELECT district, CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS share FROM d
QUALIFY share >= 0.01
"""
