"""Data-quality audits of the lake and the dimension, and derived region facts.

These jobs help operators check each load: repeated keys, unknown codes,
incomplete band sets, reporting gaps, late rows, type drift between
files. They are aggregations and windows keyed by file, region or
country; none gathers a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homerange.functions.columns import BANDS, release_date, strict_date
from homerange.operators.joins import broadcast_if_small
from homerange.operators.transform import (
    BAND,
    CONFORMED_LAKE_SQL,
    FACT_COLUMNS,
    FRACTION,
    REASONED_LAKE_SQL,
    typed_with_reason,
)

_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def duplicate_keys_report(conformed: DataFrame) -> DataFrame:
    """Region-day-band keys with more than one row; one distinct fraction means exact repeats.

    Keys are counted first, with little more than the keys shuffled. Only the rows of repeated keys, mostly a small
    part of the lake, are then counted per (key, fraction, file) for the distinct counts.
    """
    keys = ["gadm_id", "ds", BAND]
    repeated = conformed.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    rows = conformed.select(*keys, FRACTION, "file_name").join(repeated.hint("shuffle_hash"), keys, "left_semi")
    counted = rows.groupBy(*keys, FRACTION, "file_name").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.countDistinct(FRACTION).alias("distinct_fractions"),
        F.countDistinct("file_name").alias("files"),
    )


def unmatched_countries(movement: DataFrame, codes: DataFrame) -> DataFrame:
    """Country values that join no dimension code, their volume and a case-insensitive candidate."""
    codes = codes.select("alpha_3_code")
    exact = broadcast_if_small(codes.select(F.col("alpha_3_code").alias("country")).distinct())
    upper = broadcast_if_small(
        codes.groupBy(F.upper("alpha_3_code").alias("upper_code")).agg(F.min("alpha_3_code").alias("candidate"))
    )
    volume = movement.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("gadm_id").alias("regions")
    )
    unmatched = volume.join(exact, volume["country"].eqNullSafe(exact["country"]), "left_anti")
    with_candidate = unmatched.join(upper, F.upper(unmatched["country"]) == upper["upper_code"], "left")
    return with_candidate.select("country", "rows", "regions", "candidate")


def band_sum_check(conformed: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Region-days of a release whose band set is incomplete or whose fractions do not sum to one.

    Rows are shuffled once, by file, region and day. Exact repeats are then
    removed and the distinct rows summed where they are.
    """
    keys = ["file_name", "gadm_id", "ds"]
    rows = conformed.filter(F.col(BAND).isin(*BANDS)).repartition(*keys).dropDuplicates()
    grouped = rows.groupBy(*keys).agg(
        F.countDistinct(BAND).cast("int").alias("bands"),
        F.sum(FRACTION).alias("fraction_sum"),
    )
    issue = F.when(F.col("bands") < len(BANDS), F.lit("missing_band")).when(
        F.abs(F.col("fraction_sum") - 1.0) > tolerance, F.lit("sum_off")
    )
    return grouped.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def region_day_gaps(conformed: DataFrame) -> DataFrame:
    """Days strictly inside a region's reporting span on which it sent no accepted row.

    Consecutive reported days are paired with ``lead``; only the missing
    days between a pair are generated, so the work follows the size of the
    answer, not of each region's whole span.
    """
    days = conformed.select("gadm_id", "ds").distinct()
    w = Window.partitionBy("gadm_id").orderBy("ds")
    pairs = days.withColumn("next_ds", F.lead("ds").over(w)).filter(F.datediff("next_ds", "ds") > 1)
    missing = F.explode(F.sequence(F.date_add("ds", 1), F.date_sub("next_ds", 1), F.expr("INTERVAL 1 DAY")))
    return pairs.select("gadm_id", missing.alias("ds"))


def country_coverage_daily(conformed: DataFrame) -> DataFrame:
    """Per (country, day): reporting regions, split by polygon level 2 and 1."""
    per_region = conformed.groupBy("country", "ds", "gadm_id").agg(
        F.max((F.col("polygon_level") == 2).cast("int")).alias("has2"),
        F.max((F.col("polygon_level") == 1).cast("int")).alias("has1"),
    )
    return per_region.groupBy("country", "ds").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("has2").cast("long").alias("level2_regions"),
        F.sum("has1").cast("long").alias("level1_regions"),
    )


def level_fallback_share(conformed: DataFrame, codes: DataFrame) -> DataFrame:
    """Per known country: share of regions with some row at the coarser polygon level 1."""
    known = broadcast_if_small(codes.select(F.col("alpha_3_code").alias("country")).distinct())
    rows = conformed.join(known, "country", "left_semi")
    per_region = rows.groupBy("country", "gadm_id").agg(
        F.max((F.col("polygon_level") == 1).cast("int")).alias("has1")
    )
    counted = per_region.groupBy("country").agg(
        F.count(F.lit(1)).alias("regions"), F.sum("has1").cast("long").alias("level1_regions")
    )
    return counted.withColumn("share", F.col("level1_regions") / F.col("regions"))


def file_audit(movement: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per release file: rows, rejected rows, regions, valid day range and late accepted rows."""
    typed = typed_with_reason(movement)
    accepted = F.col("reject_reason").isNull()
    late = accepted & (F.col("ds") < F.date_sub(release_date("file_name"), late_after_days))
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("reject_reason")).alias("rejected"),
        F.countDistinct("gadm_id").alias("regions"),
        F.min("ds").alias("min_ds"),
        F.max("ds").alias("max_ds"),
        F.sum(late.cast("long")).alias("late_rows"),
    ).withColumn("late_rows", F.coalesce("late_rows", F.lit(0).cast("long")))


def schema_drift_report(movement: DataFrame) -> DataFrame:
    """How a per-file type inference would type each file's polygon level.

    'integer' when every non-blank text is digits with an optional sign and
    nothing is blank; else 'double' when every non-blank text is a number;
    else 'string'. White space around a number is ignored; a text of white
    space alone is no number. Files typed differently cannot be read together
    with a merged schema.
    """
    blank = F.col("polygon_level").isNull() | (F.col("polygon_level") == "")
    text = F.btrim("polygon_level", F.lit(" \t\r\n"))
    number = F.when(~blank & text.rlike(_NUMBER_PATTERN), text.cast("double"))
    grouped = movement.groupBy("file_name").agg(
        F.sum(blank.cast("long")).alias("blanks"),
        F.min(F.when(~blank, text.rlike(_INTEGER_PATTERN))).alias("all_integer"),
        F.min(F.when(~blank, text.rlike(_NUMBER_PATTERN))).alias("all_numeric"),
        F.count(F.when(number.isNotNull() & (number % 1 != 0), F.lit(1))).alias("non_integer"),
    )
    inferred = (
        F.when(F.coalesce("all_integer", F.lit(True)) & (F.col("blanks") == 0), F.lit("integer"))
        .when(F.coalesce("all_numeric", F.lit(True)), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return grouped.select("file_name", inferred.alias("inferred"), "blanks", "non_integer")


def late_rows_report(conformed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per (file, day): accepted rows that arrived more than ``late_after_days`` after their day."""
    released = conformed.withColumn("release", release_date("file_name"))
    late = released.filter(F.col("ds") < F.date_sub("release", late_after_days))
    return late.groupBy("file_name", "ds").agg(
        F.first(F.datediff("release", "ds")).cast("int").alias("lag_days"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("gadm_id").alias("regions"),
    ).select("file_name", "ds", "lag_days", "rows", "regions")


def stale_regions(conformed: DataFrame, days: int = 7) -> DataFrame:
    """Regions whose last day is more than ``days`` before the latest day in the lake.

    The latest day is a single aggregated value; it reaches the Spark
    driver as one scalar and is applied as a literal.
    """
    last = conformed.groupBy("gadm_id").agg(F.max("ds").alias("last_ds"))
    latest = last.agg(F.max("last_ds")).first()[0]
    if latest is None:
        return last.select("gadm_id", "last_ds", F.lit(None).cast("int").alias("days_silent")).limit(0)
    silent = F.datediff(F.lit(latest), F.col("last_ds"))
    return last.select("gadm_id", "last_ds", silent.cast("int").alias("days_silent")).filter(
        F.col("days_silent") > days
    )


def region_directory(conformed: DataFrame) -> DataFrame:
    """Current attributes of each region, taken from its latest release (then latest day).

    One aggregation per region: for each attribute the minimum of
    (later release first, later day first, non-null first, value) picks the
    value from the winning rows, smallest first when they disagree.
    """
    never = F.lit(2**31 - 1)
    newest_first = [
        F.coalesce(-F.unix_date(release_date("file_name")), never),
        F.coalesce(-F.unix_date("ds"), never),
    ]

    def current(name: str):
        return F.min(F.struct(*newest_first, F.col(name).isNull(), F.col(name)))[name].alias(name)

    return conformed.groupBy("gadm_id").agg(
        current("gadm_name"),
        current("country"),
        current("polygon_level"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.countDistinct("file_name").alias("releases"),
    )


def restatement_changes(conformed: DataFrame) -> DataFrame:
    """How later releases changed earlier values, per region-day-band key.

    A release's value for a key is the mean of its rows for that key. Keys
    present in at least two releases whose values differ are reported with
    the first and the latest release, their values and the change. Both
    aggregations are partial-aggregated; the second runs on one row per key
    and release.
    """
    keys = ["gadm_id", "ds", BAND]
    per_release = conformed.withColumn("release", release_date("file_name")).groupBy(*keys, "release").agg(
        F.avg(FRACTION).alias("value")
    )
    summary = per_release.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("releases"),
        F.min_by(F.struct("release", "value"), "release").alias("first"),
        F.max_by(F.struct("release", "value"), "release").alias("latest"),
        F.countDistinct("value").alias("values"),
    )
    changed = summary.filter((F.col("releases") > 1) & (F.col("values") > 1))
    return changed.select(
        *keys,
        "releases",
        F.col("first.release").alias("first_release"),
        F.col("first.value").alias("first_value"),
        F.col("latest.release").alias("latest_release"),
        F.col("latest.value").alias("latest_value"),
        (F.col("latest.value") - F.col("first.value")).alias("change"),
    )


def dedupe_facts(conformed: DataFrame) -> DataFrame:
    """One row per distinct combination of the seven typed columns.

    Most rows are distinct, so collapsing them before the shuffle would only
    fill a task's memory with its whole share of the lake.
    """
    return conformed.select(*FACT_COLUMNS).repartition(*FACT_COLUMNS).distinct()


def validate_country_codes(codes: DataFrame) -> DataFrame:
    """Failed checks of the dimension, one row per (rule, value) with the rows involved."""
    nulls = codes.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("value"), F.col(c).isNull().cast("long").alias("bad"))
                    for c in codes.columns
                ]
            )
        ).alias("n")
    )
    null_field = (
        nulls.groupBy(F.col("n.value").alias("value"))
        .agg(F.sum("n.bad").alias("rows"))
        .filter(F.col("rows") > 0)
        .select(F.lit("null_field").alias("rule"), "value", "rows")
    )

    def malformed(column: str, size: int, rule: str) -> DataFrame:
        bad = codes.filter(F.col(column).isNotNull() & ~F.col(column).rlike(f"^[A-Z]{{{size}}}\\z"))
        return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(rule).alias("rule"), "value", "rows"
        )

    def duplicated(column: str, rule: str) -> DataFrame:
        grouped = codes.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
        return (
            grouped.agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(rule).alias("rule"), "value", "rows")
        )

    return (
        null_field.unionByName(malformed("alpha_3_code", 3, "bad_alpha_3"))
        .unionByName(malformed("alpha_2_code", 2, "bad_alpha_2"))
        .unionByName(duplicated("alpha_3_code", "duplicate_alpha_3"))
        .unionByName(duplicated("alpha_2_code", "duplicate_alpha_2"))
    )


# Reference SQL (DuckDB dialect).
def _with_conformed(body: str) -> str:
    return "WITH cf AS (" + CONFORMED_LAKE_SQL + ") " + body


_RELEASE_SQL = (
    "CAST(try_strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)"
)

DUPLICATE_KEYS_SQL = _with_conformed(
    "SELECT gadm_id, ds, home_to_ping_distance_category, count(*) AS rows, "
    "count(DISTINCT distance_category_ping_fraction) AS distinct_fractions, count(DISTINCT file_name) AS files "
    "FROM cf GROUP BY 1, 2, 3 HAVING count(*) > 1"
)

UNMATCHED_COUNTRIES_SQL = (
    "SELECT m.country, count(*) AS rows, count(DISTINCT m.gadm_id) AS regions, "
    "(SELECT min(alpha_3_code) FROM country_codes c WHERE upper(c.alpha_3_code) = upper(m.country)) AS candidate "
    "FROM movement_lake m WHERE m.country IS NULL OR m.country NOT IN (SELECT alpha_3_code FROM country_codes) "
    "GROUP BY m.country"
)

BAND_SUM_CHECK_SQL = _with_conformed(
    "SELECT file_name, gadm_id, ds, bands, fraction_sum, CASE WHEN bands < 4 THEN 'missing_band' "
    "WHEN abs(fraction_sum - 1.0) > 0.001 THEN 'sum_off' END AS issue FROM (SELECT file_name, gadm_id, ds, "
    "CAST(count(DISTINCT home_to_ping_distance_category) AS INTEGER) AS bands, "
    "sum(distance_category_ping_fraction) AS fraction_sum FROM (SELECT DISTINCT * FROM cf "
    "WHERE home_to_ping_distance_category IN ('0', '(0, 10)', '[10, 100)', '100+')) GROUP BY 1, 2, 3) "
    "WHERE bands < 4 OR abs(fraction_sum - 1.0) > 0.001"
)

REGION_DAY_GAPS_SQL = _with_conformed(
    "SELECT s.gadm_id, CAST(d.ds AS DATE) AS ds FROM (SELECT gadm_id, min(ds) AS lo, max(ds) AS hi FROM cf "
    "GROUP BY 1) s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS ds) d "
    "WHERE CAST(d.ds AS DATE) > s.lo AND CAST(d.ds AS DATE) < s.hi AND NOT EXISTS "
    "(SELECT 1 FROM cf WHERE cf.gadm_id = s.gadm_id AND cf.ds = CAST(d.ds AS DATE))"
)

COUNTRY_COVERAGE_SQL = _with_conformed(
    "SELECT country, ds, count(DISTINCT gadm_id) AS regions, "
    "count(DISTINCT CASE WHEN polygon_level = 2 THEN gadm_id END) AS level2_regions, "
    "count(DISTINCT CASE WHEN polygon_level = 1 THEN gadm_id END) AS level1_regions FROM cf GROUP BY 1, 2"
)

LEVEL_FALLBACK_SQL = _with_conformed(
    "SELECT country, count(DISTINCT gadm_id) AS regions, "
    "count(DISTINCT CASE WHEN polygon_level = 1 THEN gadm_id END) AS level1_regions, "
    "count(DISTINCT CASE WHEN polygon_level = 1 THEN gadm_id END) / count(DISTINCT gadm_id) AS share "
    "FROM cf WHERE country IN (SELECT alpha_3_code FROM country_codes) GROUP BY 1"
)

FILE_AUDIT_SQL = (
    "WITH r AS (SELECT * FROM (" + REASONED_LAKE_SQL + ")) SELECT file_name, count(*) AS rows, count(reject_reason) AS rejected, count(DISTINCT gadm_id) AS regions, "
    "min(ds) AS min_ds, max(ds) AS max_ds, count(CASE WHEN reject_reason IS NULL AND ds < " + _RELEASE_SQL
    + " - INTERVAL 7 DAY THEN 1 END) AS late_rows FROM r GROUP BY file_name"
)

SCHEMA_DRIFT_SQL = (
    "SELECT file_name, CASE WHEN coalesce(bool_and(regexp_full_match(polygon_level, '\\s*[+-]?[0-9]+\\s*')) "
    "FILTER (WHERE polygon_level IS NOT NULL AND polygon_level <> ''), true) "
    "AND count(*) FILTER (WHERE polygon_level IS NULL OR polygon_level = '') = 0 THEN 'integer' "
    "WHEN coalesce(bool_and(regexp_full_match(polygon_level, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')) "
    "FILTER (WHERE polygon_level IS NOT NULL AND polygon_level <> ''), true) THEN 'double' ELSE 'string' END "
    "AS inferred, count(*) FILTER (WHERE polygon_level IS NULL OR polygon_level = '') AS blanks, "
    "count(*) FILTER (WHERE regexp_full_match(polygon_level, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "AND TRY_CAST(polygon_level AS DOUBLE) <> floor(TRY_CAST(polygon_level AS DOUBLE))) AS non_integer "
    "FROM movement_lake GROUP BY file_name"
)

LATE_ROWS_SQL = _with_conformed(
    "SELECT file_name, ds, CAST(" + _RELEASE_SQL + " - ds AS INTEGER) AS lag_days, count(*) AS rows, "
    "count(DISTINCT gadm_id) AS regions FROM cf WHERE ds < " + _RELEASE_SQL + " - INTERVAL 7 DAY GROUP BY 1, 2, 3"
)

STALE_REGIONS_SQL = _with_conformed(
    "SELECT gadm_id, last_ds, CAST((SELECT max(ds) FROM cf) - last_ds AS INTEGER) AS days_silent "
    "FROM (SELECT gadm_id, max(ds) AS last_ds FROM cf GROUP BY 1) WHERE (SELECT max(ds) FROM cf) - last_ds > 7"
)

REGION_DIRECTORY_SQL = _with_conformed(
    "SELECT s.gadm_id, w.gadm_name, w.country, w.polygon_level, s.first_ds, s.last_ds, s.releases FROM "
    "(SELECT gadm_id, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT file_name) AS releases "
    "FROM cf GROUP BY 1) s JOIN (SELECT gadm_id, min(gadm_name) AS gadm_name, min(country) AS country, "
    "min(polygon_level) AS polygon_level FROM (SELECT *, rank() OVER (PARTITION BY gadm_id ORDER BY "
    + _RELEASE_SQL + " DESC NULLS LAST, ds DESC) AS rk FROM cf) WHERE rk = 1 GROUP BY 1) w ON w.gadm_id = s.gadm_id"
)

DEDUPE_FACTS_SQL = _with_conformed(
    "SELECT DISTINCT gadm_id, gadm_name, country, polygon_level, home_to_ping_distance_category, "
    "distance_category_ping_fraction, ds FROM cf"
)

VALIDATE_COUNTRY_CODES_SQL = (
    "SELECT 'null_field' AS rule, 'country_name' AS value, count(*) AS rows FROM country_codes "
    "WHERE country_name IS NULL HAVING count(*) > 0 "
    "UNION ALL SELECT 'null_field', 'alpha_2_code', count(*) FROM country_codes WHERE alpha_2_code IS NULL "
    "HAVING count(*) > 0 "
    "UNION ALL SELECT 'null_field', 'alpha_3_code', count(*) FROM country_codes WHERE alpha_3_code IS NULL "
    "HAVING count(*) > 0 "
    "UNION ALL SELECT 'bad_alpha_3', alpha_3_code, count(*) FROM country_codes WHERE alpha_3_code IS NOT NULL "
    "AND NOT regexp_full_match(alpha_3_code, '[A-Z]{3}') GROUP BY 2 "
    "UNION ALL SELECT 'bad_alpha_2', alpha_2_code, count(*) FROM country_codes WHERE alpha_2_code IS NOT NULL "
    "AND NOT regexp_full_match(alpha_2_code, '[A-Z]{2}') GROUP BY 2 "
    "UNION ALL SELECT 'duplicate_alpha_3', alpha_3_code, count(*) FROM country_codes WHERE alpha_3_code IS NOT NULL "
    "GROUP BY 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'duplicate_alpha_2', alpha_2_code, count(*) FROM country_codes WHERE alpha_2_code IS NOT NULL "
    "GROUP BY 2 HAVING count(*) > 1"
)

RESTATEMENT_CHANGES_SQL = _with_conformed(
    "SELECT gadm_id, ds, home_to_ping_distance_category, count(*) AS releases, min(release) AS first_release, "
    "arg_min(value, release) AS first_value, max(release) AS latest_release, arg_max(value, release) AS latest_value, "
    "arg_max(value, release) - arg_min(value, release) AS change FROM (SELECT gadm_id, ds, "
    "home_to_ping_distance_category, " + _RELEASE_SQL + " AS release, avg(distance_category_ping_fraction) AS value "
    "FROM cf GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3 HAVING count(*) > 1 AND count(DISTINCT value) > 1"
)
