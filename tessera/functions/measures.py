"""Rounding, labels and identifier minting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round2(c: Column, digits: int = 2) -> Column:
    """Round the binary value times 10^digits half to even, as the published tables do.

    ``rint`` works on the scaled double, so 1.015 (stored just below) gives
    1.01 and 0.545 (stored just above) gives 0.55.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_measures(df: DataFrame, keys: list[str], digits: int = 2) -> DataFrame:
    """Round every column not in ``keys``; NULL stays NULL."""
    return df.select(*[F.col(c) if c in keys else round2(F.col(c), digits).alias(c) for c in df.columns])


def percent_label(count: Column, total) -> Column:
    """Whole-percent text such as ``74%``, ties to even."""
    pct = F.rint(count.cast("double") / F.lit(float(total)) * F.lit(100.0))
    return F.concat(pct.cast("long").cast("string"), F.lit("%"))


# Namespace and prefix of the 2025 constituency identifiers.
SHORT_CODE_PREFIX = "UKPARL.2025."
FULL_CODE_NAMESPACE = "uk.parl.cons."


def short_code(code3: Column, prefix: str = SHORT_CODE_PREFIX) -> Column:
    """Prefix plus three-letter code; NULL stays NULL (``concat`` propagates it)."""
    return F.concat(F.lit(prefix), code3)


def full_code(short: Column, namespace: str = FULL_CODE_NAMESPACE) -> Column:
    return F.lower(F.concat(F.lit(namespace), short))


def mint_codes(df: DataFrame, code_col: str, prefix: str = SHORT_CODE_PREFIX, namespace: str = FULL_CODE_NAMESPACE) -> DataFrame:
    """Add ``short_code`` and ``full_code`` from a three-letter code column."""
    s = short_code(F.col(code_col), prefix)
    return df.withColumn("short_code", s).withColumn("full_code", full_code(F.col("short_code"), namespace))
