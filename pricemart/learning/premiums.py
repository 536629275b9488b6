"""Estimate brand price premiums, controlling for postcode, fuel and day.

Log price is modelled as a fixed effect per market (postcode, fuel and day) plus a brand effect, with
a ridge penalty of 1 on the brand effects. There are nearly as many fixed effects as rows, but
demeaning within each market eliminates them. This leaves a linear system with one unknown per brand.
Its coefficients are aggregated once, so the solver does not rescan the prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.analytics import MARKET_DAY
from pricemart.operators.evaluation import materialize
from pricemart.operators.joins import join_group_aggregates, lookup_join

_MARKET_KEYS = ["postcode", *MARKET_DAY]
_RELATIVE_TOLERANCE = 1e-10

# Markets with more brands are rescanned on each iteration, which is cheaper than expanding all brand pairs.
PAIRED_BRANDS = 256


def brand_premiums(daily: DataFrame) -> DataFrame:
    """Return ``price_count`` and ``price_factor`` per lowercased brand. A factor of 1.02 is a 2% premium."""
    brand_markets = materialize(
        daily.where("brand != '' AND postcode IS NOT NULL")
        .groupBy(*_MARKET_KEYS, F.lower("brand").alias("brand"))
        .agg(F.expr("count(*) AS prices"), F.expr("sum(ln(price)) AS total"))
    )
    brand_stats = materialize(_excess_over_market(brand_markets))
    return brand_stats.join(
        _solve_conjugate_gradient(brand_markets, brand_stats), "brand"
    ).selectExpr("brand", "price_count", "exp(effect) AS price_factor")


def _excess_over_market(brand_markets: DataFrame) -> DataFrame:
    """For each brand, sum its ``total`` minus its proportional share of the market total across markets."""
    market_totals = brand_markets.groupBy(*_MARKET_KEYS).agg(
        F.expr("sum(prices) AS market_prices"), F.expr("sum(total) AS market_total")
    )
    return (
        brand_markets.join(market_totals, _MARKET_KEYS)
        .groupBy("brand")
        .agg(
            F.expr("sum(prices) AS price_count"),
            F.expr("sum(total - prices / market_prices * market_total) AS excess"),
            F.expr("1 + sum(prices - prices / market_prices * prices) AS diagonal"),
        )
    )


def _build_coefficient_matrix(brand_markets: DataFrame) -> DataFrame:
    """Build the sparse coefficient matrix over pairs of brands that share a market.

    ``weight`` is the coefficient of the ``other`` brand's effect in the excess of ``brand``.
    """
    brand_mix = F.expr("sort_array(collect_list(struct(brand, prices))) AS line_up")
    markets = (
        brand_markets.repartition(*_MARKET_KEYS)
        .groupBy(*_MARKET_KEYS)
        .agg(brand_mix, F.expr("sum(prices) AS size"))
    )
    # The same brand mix recurs across days, so generate pairs once per distinct mix.
    upper_triangle = (
        markets.groupBy("line_up", "size")
        .count()
        .selectExpr("*", "inline(line_up)")
        .selectExpr(
            "count",
            "size",
            "brand",
            "prices",
            "inline(line_up) AS (other, other_prices)",
        )
        .where("brand <= other")
        .groupBy("brand", "other")
        .agg(
            F.expr(
                "sum(count * prices * (int(brand = other) - other_prices / size)) AS weight"
            )
        )
    )
    symmetric_pairs = "array_distinct(array(struct(brand, other), struct(other AS brand, brand AS other)))"
    return upper_triangle.selectExpr(f"inline({symmetric_pairs})", "weight")


def _solve_conjugate_gradient(
    brand_markets: DataFrame, brand_stats: DataFrame
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing the vectors and sparse matrix as DataFrames.

    The ridge penalty makes the system positive definite, so this converges for any number of brands.
    """

    def compute_sum(df: DataFrame, expr: str) -> float:
        return df.agg(F.expr(f"sum({expr})")).first()[0]

    large_markets = materialize(
        brand_markets.groupBy(*_MARKET_KEYS)
        .count()
        .where(f"count > {PAIRED_BRANDS}")
        .drop("count")
    )
    unpaired = (
        None
        if large_markets.isEmpty()
        else materialize(
            lookup_join(brand_markets, large_markets, _MARKET_KEYS, "left_semi")
        )
    )
    matrix = materialize(
        _build_coefficient_matrix(
            lookup_join(brand_markets, large_markets, _MARKET_KEYS, "left_anti")
            if unpaired
            else brand_markets
        )
    )

    def multiply_by_matrix(directions: DataFrame) -> DataFrame:
        weighted = join_group_aggregates(
            matrix, directions.withColumnRenamed("brand", "other"), ["other"]
        )
        terms = weighted.selectExpr("brand", "weight * direction AS excess")
        if unpaired:
            with_directions = join_group_aggregates(unpaired, directions, ["brand"])
            unpaired_excess = _excess_over_market(
                with_directions.withColumn("total", F.expr("prices * direction"))
            )
            terms = terms.union(unpaired_excess.select("brand", "excess"))
        return terms.groupBy("brand").agg(F.expr("sum(excess) AS excess"))

    error_expr = "residual * residual / diagonal"
    state = brand_stats.selectExpr(
        "brand",
        "diagonal",
        "0D AS effect",
        "excess AS residual",
        "excess / diagonal AS direction",
    )
    error = compute_sum(state, error_expr)
    tolerance = max(error * _RELATIVE_TOLERANCE**2, 1e-30)
    while error > tolerance:
        state = materialize(
            state.join(multiply_by_matrix(state.select("brand", "direction")), "brand")
        )
        step_size = error / compute_sum(state, "direction * (excess + direction)")
        state = state.selectExpr(
            "brand",
            "diagonal",
            f"effect + {step_size}D * direction AS effect",
            f"residual - {step_size}D * (excess + direction) AS residual",
            "direction",
        )
        error, previous_error = compute_sum(state, error_expr), error
        direction_expr = f"residual / diagonal + {error / previous_error}D * direction"
        state = state.withColumn("direction", F.expr(direction_expr))
    return state.select("brand", "effect")
