"""Forecast each entity's monthly revenue from the previous two years.

The forecast is level times growth times seasonality. A seasonal naive forecast carries over all of
last year's noise, so growth and seasonality are estimated from the whole group instead. An entity
deviates from the group only to the extent that entities differ by more than noise explains (James-Stein
shrinkage). The noise variance of a sum of invoices is the sum of their squared amounts.

The forecast targets the monthly median, which minimizes absolute error. The median is below the mean
when a few large invoices dominate an entity's revenue, since most months then contain none of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import in_class, net
from tallyweave.functions.dates import period_label, period_number
from tallyweave.functions.money import total
from tallyweave.operators.series import fill_missing_steps
from tallyweave.outcome import JobResult, store_reports
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.sources import files, folders
from tallyweave.sources.scratch import materialize, scratch_scope

FORECAST_YEAR = 2026
FORECAST_MONTHS = 8

_MONTHS_PER_YEAR = 12


def build_revenue_history(
    lines: DataFrame, accounts: DataFrame, year: int
) -> DataFrame:
    """Return twelve monthly rows for each entity with revenue in the two years before ``year``.

    Each row holds the month's revenue in the ``earlier`` and the ``later`` of those years, their
    combined ``variance``, and the ``actual`` revenue in ``year``.
    """
    revenue, years_ago = -net(), year - F.col("year")
    is_history = years_ago.between(1, 2)
    monthly_revenue = (
        with_account_attributes(
            lines.filter(F.isnotnull("entity_id")), accounts.filter(in_class("REVENUE"))
        )
        .groupBy("entity_id", "month")
        .agg(
            total(F.when(years_ago == 2, revenue)).alias("earlier"),
            total(F.when(years_ago == 1, revenue)).alias("later"),
            total(F.when(years_ago == 0, revenue)).alias("actual"),
            F.coalesce(
                F.sum(F.when(is_history, revenue.cast("double") ** 2)), F.lit(0.0)
            ).alias("variance"),
            F.count_if(is_history).alias("history_lines"),
        )
    )
    has_history = F.sum("history_lines").over(Window.partitionBy("entity_id")) > 0
    all_months = fill_missing_steps(
        monthly_revenue, ["entity_id"], "month", last=_MONTHS_PER_YEAR, first=1
    )
    return (
        all_months.withColumn("has_history", has_history)
        .filter("has_history")
        .drop("history_lines", "has_history")
    )


def forecast(history: DataFrame) -> DataFrame:
    """Add ``forecast_usd`` to a materialized :func:`build_revenue_history`. Only a few group totals are collected."""
    last_year_revenue = F.col("later").cast("double")
    two_year_revenue = F.col("earlier").cast("double") + last_year_revenue
    group_seasonality, group_last_year_share = _compute_group_revenue_shares(
        history, two_year_revenue, last_year_revenue
    )

    entity_window = Window.partitionBy("entity_id")
    expected = history.withColumn(
        "two_years", F.sum(two_year_revenue).over(entity_window)
    ).withColumns(
        {
            "expected_month": F.col("two_years")
            * F.element_at(F.lit(group_seasonality), F.col("month")),
            "first_year": F.sum("earlier").over(entity_window),
            "growth_gap": F.sum(last_year_revenue).over(entity_window)
            - F.col("two_years") * group_last_year_share,
            "variance_per_usd": F.try_divide(
                F.sum("variance").over(entity_window), F.abs("two_years")
            ),
        }
    )
    seasonal_residual = two_year_revenue - F.col("expected_month")
    residual_stats = expected.agg(
        F.sum(seasonal_residual**2).alias("season"),
        (F.sum(F.col("growth_gap") ** 2) / _MONTHS_PER_YEAR).alias("growth"),
        F.sum("variance").alias("variance"),
    ).first()
    variance = residual_stats.variance or 0.0
    seasonal_weight = _credibility_weight(
        residual_stats.season, variance * (1 - 1 / _MONTHS_PER_YEAR)
    )
    growth_weight = _credibility_weight(
        residual_stats.growth,
        variance * group_last_year_share * (1 - group_last_year_share),
    )

    entity_adjustment = F.coalesce(
        F.try_divide(F.col("growth_gap") * growth_weight, F.col("two_years")),
        F.lit(0.0),
    )
    last_year_share = group_last_year_share + entity_adjustment
    # A growth rate requires positive base-year revenue. Without it, carry last year's level forward.
    has_base = (
        (F.col("first_year") > 0) & (last_year_share >= 0) & (last_year_share < 1)
    )
    growth = F.when(
        has_base, F.try_divide(last_year_share, 1 - last_year_share)
    ).otherwise(1.0)
    mean = (
        (F.col("expected_month") + seasonal_residual * seasonal_weight)
        * last_year_share
        * growth
    )
    return expected.select(
        *history.columns,
        _approx_gamma_median(mean, F.col("variance_per_usd")).alias("forecast_usd"),
    )


def forecast_and_evaluate(
    lines: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    year: int = FORECAST_YEAR,
    months: int = FORECAST_MONTHS,
) -> JobResult:
    """Forecast the first ``months`` of ``year`` and report total absolute error alongside a seasonal naive baseline."""
    with scratch_scope(lines.sparkSession):
        predictions = forecast(
            materialize(build_revenue_history(lines, accounts, year))
        ).filter(F.col("month") <= months)
        forecasts = predictions.select(
            "entity_id",
            period_label(period_number(year, F.col("month"))).alias("year_month"),
            F.col("actual").alias("actual_usd"),
            F.col("later").alias("baseline_usd"),
            "forecast_usd",
        )
        saved_forecasts = files.write_parquet(
            forecasts, folders.join(output_dir, "revenue_forecast")
        )
    errors = saved_forecasts.agg(
        *(
            F.sum(F.abs(F.col(f"{name}_usd") - F.col("actual_usd")))
            .cast("double")
            .alias(f"{name}_error_usd")
            for name in ("forecast", "baseline")
        )
    )
    return JobResult(
        saved_forecasts, store_reports(output_dir, revenue_forecast_error=errors)
    )


def _compute_group_revenue_shares(
    history: DataFrame, two_year_revenue: Column, last_year_revenue: Column
) -> tuple[list[float], float]:
    """Estimate the share of the group's two-year revenue in each month and in last year, shrunk toward uniform."""
    monthly_totals = (
        history.groupBy("month")
        .agg(F.sum(two_year_revenue), F.sum(last_year_revenue), F.sum("variance"))
        .collect()
    )
    revenue_by_month = {month: amount for month, amount, _, _ in monthly_totals}
    two_year_total, last_year_total, variance = (
        sum(row[index] for row in monthly_totals) for index in (1, 2, 3)
    )
    if two_year_total == 0:
        return [1 / _MONTHS_PER_YEAR] * _MONTHS_PER_YEAR, 0.5
    residuals = [
        revenue_by_month[month] - two_year_total / _MONTHS_PER_YEAR
        for month in range(1, _MONTHS_PER_YEAR + 1)
    ]
    seasonal_weight = _credibility_weight(
        sum(residual**2 for residual in residuals),
        variance * (1 - 1 / _MONTHS_PER_YEAR),
    )
    growth_residual = last_year_total - two_year_total / 2
    last_year_share = (
        0.5
        + _credibility_weight(growth_residual**2, variance / 4)
        * growth_residual
        / two_year_total
    )
    return [
        1 / _MONTHS_PER_YEAR + seasonal_weight * residual / two_year_total
        for residual in residuals
    ], last_year_share


def _approx_gamma_median(mean: Column, variance_per_usd: Column) -> Column:
    """Return the Wilson-Hilferty approximation of a gamma distribution's median."""
    relative_variance = F.coalesce(
        F.try_divide(variance_per_usd, F.abs(mean)), F.lit(0.0)
    )
    return mean * F.greatest(1 - relative_variance / 9, F.lit(0.0)) ** 3


def _credibility_weight(sum_of_squares: float | None, noise_variance: float) -> float:
    """Return the fraction of the residual sum of squares not explained by noise, clipped to [0, 1]."""
    return (
        min(1.0, max(0.0, 1 - noise_variance / sum_of_squares))
        if sum_of_squares
        else 0.0
    )
