"""Per-asset linear regression of the sentiment score on trading metrics."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    ln,
    try_divide,
    when,
)

from moodtape.operators.scores import join_daily_score

PREDICTORS = ("returns", "volatility", "volume")

_SCORE_COLUMN = "fear_greed"
# A relative range or correlation matrix determinant below this is treated as floating-point error.
_RELATIVE_TOLERANCE = 1e-13


def confidence_regression(
    prices: DataFrame, scores: DataFrame, min_bars: int = 30
) -> DataFrame:
    """Fit a per-symbol OLS regression of the daily score on returns, volatility and log volume.

    One aggregation computes the covariances, and the three normal equations are solved by Cramer's rule
    in column expressions. The fit is null if the score is constant or the predictors are collinear.
    """
    variables = (*PREDICTORS, _SCORE_COLUMN)
    valid_prices = prices.filter(col("volatility").isNotNull() & (col("volume") > 0))
    moments = (
        join_daily_score(valid_prices, scores, "inner")
        .withColumn("volume", ln("volume"))
        .groupBy("symbol")
        .agg(
            count("*").alias("bar_count"),
            least(*map(_is_non_constant, variables)).alias("all_vary"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(x, y).alias(_cov_name(x, y))
                for x, y in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(col("bar_count") >= min_bars)
        .withColumn("determinant", _determinant(PREDICTORS))
    )

    returns_var, volatility_var, volume_var = (_cov(name, name) for name in PREDICTORS)
    is_solvable = col("all_vary") & (
        col("determinant")
        > _RELATIVE_TOLERANCE * returns_var * volatility_var * volume_var
    )
    coefficients = {}
    for name in PREDICTORS:
        numerator = _determinant(
            [_SCORE_COLUMN if column == name else column for column in PREDICTORS]
        )
        coefficients[f"{name}_coef"] = when(is_solvable, numerator / col("determinant"))
    fitted_mean = sum(col(f"{name}_coef") * col(f"mean_{name}") for name in PREDICTORS)
    explained_variance = sum(
        col(f"{name}_coef") * _cov(name, _SCORE_COLUMN) for name in PREDICTORS
    )
    return moments.withColumns(coefficients).select(
        "symbol",
        "bar_count",
        (col(f"mean_{_SCORE_COLUMN}") - fitted_mean).alias("intercept"),
        *coefficients,
        try_divide(explained_variance, _cov(_SCORE_COLUMN, _SCORE_COLUMN)).alias(
            "r_squared"
        ),
    )


def _is_non_constant(name: str) -> Column:
    return F.max(name) - F.min(name) > _RELATIVE_TOLERANCE * F.abs(F.max(name))


def _cov_name(x: str, y: str) -> str:
    return f"cov_{min(x, y)}_{max(x, y)}"


def _cov(x: str, y: str) -> Column:
    return col(_cov_name(x, y))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3 x 3 matrix of covariances between the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_cov(row, column) for column in columns] for row in PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
