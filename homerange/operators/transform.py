"""Typing, band selection, noise removal and country enrichment of lake rows.

Every operator is a plain DataFrame-to-DataFrame function built from
Spark's own expressions, so Catalyst merges the filters, pushes the
equality and range predicates into the Parquet scan and keeps the whole
chain in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homerange.functions.columns import (
    LONG_BAND,
    polygon_level_int,
    positive_fraction,
    strict_date,
    usable_fraction,
)
from homerange.operators.joins import broadcast_if_small
from homerange.sources.country_codes import COUNTRY_CODE_COLUMNS

BAND = "home_to_ping_distance_category"
FRACTION = "distance_category_ping_fraction"
FACT_COLUMNS = (
    "gadm_id",
    "gadm_name",
    "country",
    "polygon_level",
    BAND,
    FRACTION,
    "ds",
)
# Non-null columns of the declared schema, in the order a row is checked.
REQUIRED_COLUMNS = ("gadm_id", "gadm_name", "polygon_level", BAND, FRACTION, "ds")


def cast_polygon_level(df: DataFrame) -> DataFrame:
    """Replace the text polygon level with an int, tolerating decimal forms."""
    return df.withColumn("polygon_level", polygon_level_int("polygon_level"))


def filter_band(df: DataFrame, band: str = LONG_BAND) -> DataFrame:
    """Keep the rows of one band; the label must match exactly, spaces and case included."""
    return df.filter(F.col(BAND) == F.lit(band))


def drop_noise(df: DataFrame, floor: float = 0.0) -> DataFrame:
    """Keep rows whose fraction is strictly above ``floor``; NaN and null are noise."""
    return df.filter(positive_fraction(FRACTION, floor))


def join_countries(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Inner join of fact rows to the country dimension on the alpha-3 code.

    The comparison is exact text equality, so null, unknown and
    differently cased codes drop out, and a code present twice in the
    dimension would double its facts. Both join keys are kept. The
    dimension is broadcast after its size is checked, so the fact side is
    never shuffled for the join.
    """
    codes = broadcast_if_small(codes.select(*COUNTRY_CODE_COLUMNS))
    joined = facts.join(codes, facts["country"] == codes["alpha_3_code"], "inner")
    return joined.select(*[facts[c] for c in facts.columns], *[codes[c] for c in COUNTRY_CODE_COLUMNS])


def typed_with_reason(df: DataFrame) -> DataFrame:
    """Type the lake columns and name the first declared column each row violates.

    ``reject_reason`` is null for rows that satisfy the declared schema;
    ``polygon_level`` and ``ds`` are typed (int and date), the original
    texts are kept as ``polygon_level_text`` and ``ds_text``.
    """
    typed = (
        df.withColumn("polygon_level_text", F.col("polygon_level"))
        .withColumn("ds_text", F.col("ds"))
        .withColumn("polygon_level", polygon_level_int("polygon_level"))
        .withColumn("ds", strict_date("ds"))
    )
    checks = [F.col(c).isNull() for c in ("gadm_id", "gadm_name", "polygon_level", BAND)]
    checks.append(~usable_fraction(FRACTION))
    checks.append(F.col("ds").isNull())
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(zip(REQUIRED_COLUMNS, checks))):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return typed.withColumn("reject_reason", reason)


def conform_schema(df: DataFrame) -> DataFrame:
    """Rows that satisfy the declared schema, typed; country may be null.

    Texts keep their case and spaces, negative and zero fractions are
    accepted, and repeated rows stay. Any extra input columns (such as
    ``file_name``) are carried along after the typed ones.
    """
    extra = [c for c in df.columns if c not in FACT_COLUMNS]
    typed = (
        df.withColumn("polygon_level", polygon_level_int("polygon_level"))
        .withColumn("ds", strict_date("ds"))
    )
    accepted = typed.filter(
        F.col("gadm_id").isNotNull()
        & F.col("gadm_name").isNotNull()
        & F.col("polygon_level").isNotNull()
        & F.col(BAND).isNotNull()
        & usable_fraction(FRACTION)
        & F.col("ds").isNotNull()
    )
    return accepted.select(*FACT_COLUMNS, *extra)


def quarantine_rejects(df: DataFrame) -> DataFrame:
    """Rows that fail the declared schema, with their original texts and the first failing column.

    Together with :func:`conform_schema` this partitions the input: the two
    row counts add up to the input's.
    """
    extra = [c for c in df.columns if c not in FACT_COLUMNS]
    typed = typed_with_reason(df).filter(F.col("reject_reason").isNotNull())
    return typed.select(
        "gadm_id",
        "gadm_name",
        "country",
        F.col("polygon_level_text").alias("polygon_level"),
        BAND,
        FRACTION,
        F.col("ds_text").alias("ds"),
        *extra,
        "reject_reason",
    )


def long_distance(movement: DataFrame, codes: DataFrame) -> DataFrame:
    """Region-days in the longest band with a positive fraction, enriched with country data.

    One plan: exact band match and the noise filter (both pushed into the
    scan), strict date typing with invalid days dropped, the polygon level
    cast (null levels stay), then the broadcast join to the dimension. Every
    matching fact row is kept, repeats and restatements included; the
    release file name is not part of the result.
    """
    facts = drop_noise(filter_band(movement.select(*FACT_COLUMNS)))
    facts = facts.withColumn("ds", strict_date("ds")).filter(F.col("ds").isNotNull())
    facts = cast_polygon_level(facts)
    return join_countries(facts, codes)


# Reference SQL (DuckDB dialect) over tables registered under their own
# names; tests compare the operators above with it.

# movement_lake typed by the declared schema, with the first failing column.
TYPED_LAKE_SQL = r"""
SELECT gadm_id, gadm_name, country, polygon_level AS polygon_level_text,
       CASE WHEN regexp_full_match(trim(polygon_level), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(trim(polygon_level) AS DOUBLE) > -2147483649
             AND TRY_CAST(trim(polygon_level) AS DOUBLE) < 2147483648
            THEN CAST(trunc(TRY_CAST(trim(polygon_level) AS DOUBLE)) AS INTEGER) END AS polygon_level,
       home_to_ping_distance_category, distance_category_ping_fraction,
       ds AS ds_text,
       CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(ds, '%Y-%m-%d') AS DATE) END AS ds,
       file_name
FROM movement_lake
"""

REASONED_LAKE_SQL = (
    "SELECT *, CASE WHEN gadm_id IS NULL THEN 'gadm_id' "
    "WHEN gadm_name IS NULL THEN 'gadm_name' "
    "WHEN polygon_level IS NULL THEN 'polygon_level' "
    "WHEN home_to_ping_distance_category IS NULL THEN 'home_to_ping_distance_category' "
    "WHEN distance_category_ping_fraction IS NULL OR isnan(distance_category_ping_fraction) "
    "THEN 'distance_category_ping_fraction' "
    "WHEN ds IS NULL THEN 'ds' END AS reject_reason FROM (" + TYPED_LAKE_SQL + ")"
)

# Rows accepted by the declared schema, typed, with their release file.
CONFORMED_LAKE_SQL = (
    "SELECT gadm_id, gadm_name, country, polygon_level, home_to_ping_distance_category, "
    "distance_category_ping_fraction, ds, file_name FROM (" + REASONED_LAKE_SQL + ") "
    "WHERE reject_reason IS NULL"
)

REJECTED_LAKE_SQL = (
    "SELECT gadm_id, gadm_name, country, polygon_level_text AS polygon_level, "
    "home_to_ping_distance_category, distance_category_ping_fraction, ds_text AS ds, "
    "file_name, reject_reason FROM (" + REASONED_LAKE_SQL + ") WHERE reject_reason IS NOT NULL"
)

CAST_POLYGON_LEVEL_SQL = (
    "SELECT gadm_id, gadm_name, country, polygon_level, home_to_ping_distance_category, "
    "distance_category_ping_fraction, ds_text AS ds, file_name FROM (" + TYPED_LAKE_SQL + ")"
)

FILTER_BAND_SQL = "SELECT * FROM movement_lake WHERE home_to_ping_distance_category = '100+'"

DROP_NOISE_SQL = (
    "SELECT * FROM movement_lake WHERE distance_category_ping_fraction > 0 "
    "AND NOT isnan(distance_category_ping_fraction)"
)

JOIN_COUNTRIES_SQL = (
    "SELECT m.*, c.country_name, c.alpha_2_code, c.alpha_3_code "
    "FROM movement_lake m JOIN country_codes c ON c.alpha_3_code = m.country"
)

# The flagship result.
LONG_DISTANCE_SQL = (
    "SELECT t.gadm_id, t.gadm_name, t.country, t.polygon_level, t.home_to_ping_distance_category, "
    "t.distance_category_ping_fraction, t.ds, c.country_name, c.alpha_2_code, c.alpha_3_code "
    "FROM (" + TYPED_LAKE_SQL + ") t JOIN country_codes c ON c.alpha_3_code = t.country "
    "WHERE t.home_to_ping_distance_category = '100+' AND t.distance_category_ping_fraction > 0 "
    "AND NOT isnan(t.distance_category_ping_fraction) AND t.ds IS NOT NULL"
)
