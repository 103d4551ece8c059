"""How daily mobility varies with several health indicators at once.

Ordinary least squares with common slopes and an intercept per country, from grouped sums: taking every
value as its distance from the country's mean removes the intercepts, and the slopes then solve three linear
equations in the sums of products. Only country-days are kept, never regions, and nothing is fitted on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDICATORS = ("cases_per_100k", "campaign_reach", "policy_stringency")
# Slopes count as undetermined when an indicator's own variation, beside the others and the countries' means, is
# below this share.
LEAST_VARIATION = 1e-11


def mobility_drivers(daily: DataFrame, indicator_daily: DataFrame) -> DataFrame:
    """One row per indicator: its slope (``coefficient``), the slope's ``std_error``, and the days and countries used.

    ``daily`` has each country's ``mean_fraction`` per day, ``indicator_daily`` its ``mean_value`` per day and
    indicator; days that lack any of the four values are left out. Coefficient and error are null when the slopes
    aren't unique, the error also when no degrees of freedom are left.
    """
    names = [f"x{i}" for i in range(len(INDICATORS))]
    columns = [F.max(F.when(F.col("indicator") == label, F.col("mean_value"))).alias(x) for label, x in zip(INDICATORS, names)]
    levels = indicator_daily.filter(F.col("indicator").isin(*INDICATORS)).groupBy("country", "ds").agg(*columns)
    rows = daily.select("country", "ds", F.col("mean_fraction").alias("y")).join(levels, ["country", "ds"]).dropna()

    means = rows.groupBy("country").agg(*[F.avg(c).alias(f"mean_{c}") for c in ("y", *names)])
    apart = rows.join(means, "country").select("country", *names, *[(F.col(c) - F.col(f"mean_{c}")).alias(f"d{c}") for c in ("y", *names)])

    product = lambda a, b: F.coalesce(F.sum(F.col(f"d{a}") * F.col(f"d{b}")), F.lit(0.0))
    pairs = {(i, j): product(names[i], names[j]) for i in range(3) for j in range(i, 3)}
    sums = apart.agg(
        F.count(F.lit(1)).alias("days"),
        F.countDistinct("country").alias("countries"),
        *[total.alias(f"s{i}{j}") for (i, j), total in pairs.items()],
        *[product(x, "y").alias(f"c{i}") for i, x in enumerate(names)],
        *[F.coalesce(F.sum(F.col(x) * F.col(x)), F.lit(0.0)).alias(f"q{i}") for i, x in enumerate(names)],
    )
    slopes = _solved(sums)
    fitted = apart.crossJoin(F.broadcast(slopes.select("b0", "b1", "b2")))
    residual = F.col("dy") - sum(F.col(f"b{i}") * F.col(f"d{x}") for i, x in enumerate(names))
    spread = slopes.crossJoin(F.broadcast(fitted.agg(F.sum(residual * residual).alias("rest"))))
    freedom = F.col("days") - F.col("countries") - len(INDICATORS)
    variance = F.when(freedom > 0, F.col("rest") / freedom)
    found = [
        F.struct(F.lit(label).alias("indicator"), F.col(f"b{i}").alias("coefficient"), F.sqrt(variance * F.col(f"v{i}")).alias("std_error"))
        for i, label in enumerate(INDICATORS)
    ]
    return spread.select(F.explode(F.array(*found)).alias("row"), "days", "countries").select("row.*", "days", "countries")


def _solved(sums: DataFrame) -> DataFrame:
    """Add the slopes ``b0``.. and the diagonal ``v0``.. of the inverse matrix of sums, null if there is none.

    Sums of products are scaled to correlations first, so the test for a unique solution doesn't depend on units.
    """
    s = lambda i, j: F.col(f"s{min(i, j)}{max(i, j)}")
    moves = [s(i, i) > LEAST_VARIATION**2 * F.col(f"q{i}") for i in range(3)]
    scaled = sums.withColumns({f"n{i}": F.when(moves[i], F.sqrt(s(i, i))) for i in range(3)})
    r = lambda i, j: F.lit(1.0) if i == j else F.col(f"r{min(i, j)}{max(i, j)}")
    scaled = scaled.withColumns({f"r{i}{j}": s(i, j) / (F.col(f"n{i}") * F.col(f"n{j}")) for i, j in ((0, 1), (0, 2), (1, 2))})

    def minor(i: int, j: int):
        (a, b), (c, d) = [k for k in range(3) if k != i], [k for k in range(3) if k != j]
        return (r(a, c) * r(b, d) - r(a, d) * r(b, c)) * (-1) ** (i + j)

    whole = sum(minor(0, j) * r(0, j) for j in range(3))
    scaled = scaled.withColumn("whole", F.when(whole > LEAST_VARIATION, whole))
    inverse = lambda i, j: minor(i, j) / (F.col("whole") * F.col(f"n{i}") * F.col(f"n{j}"))
    slopes = {f"b{i}": sum(inverse(i, j) * F.col(f"c{j}") for j in range(3)) for i in range(3)}
    return scaled.withColumns({**slopes, **{f"v{i}": inverse(i, i) for i in range(3)}})
