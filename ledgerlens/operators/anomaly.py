"""Anomaly detectors over an (entity, period) panel, scoring and explanations.

Every function takes the panel as a DataFrame and adds columns. Baselines are
computed with window aggregates partitioned by the entity, so the panel is
shuffled once by entity and never joined to its own aggregate. A panel holds
one row per entity and period, so one window partition is bounded by the
number of periods, however large the raw data behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import (
    pct_change, safe_ratio, scaled_magnitude, signed_infinite_ratio,
)
from ledgerlens.operators.aggregates import attach_group_stats, whole_group
from ledgerlens.settings import DEFAULT_SPEC, ScoringSpec

BASELINE_COLUMNS = (
    "avg_revenue", "stddev_revenue", "q1_revenue", "q3_revenue", "avg_orders", "stddev_orders",
    "avg_customers", "stddev_customers", "avg_aov", "stddev_aov", "avg_fulfillment_rate",
    "stddev_fulfillment_rate",
)


def monthly_fulfillment_rate() -> Column:
    """``100 * fulfilled_orders / order_count``; NULL when there are no orders."""
    return safe_ratio("fulfilled_orders", "order_count", 100.0)


def baseline_aggregates() -> dict[str, Column]:
    """Whole-history statistics of each entity's monthly metrics, NULLs skipped.

    Deviations are sample deviations (NULL for a single value); quartiles
    are exact and interpolate linearly between ranks. Means of ratios are
    unweighted means of the monthly values.
    """
    rate = monthly_fulfillment_rate()
    return {
        "avg_revenue": F.avg("total_revenue"),
        "stddev_revenue": F.stddev_samp("total_revenue"),
        "q1_revenue": F.percentile("total_revenue", 0.25),
        "q3_revenue": F.percentile("total_revenue", 0.75),
        "avg_orders": F.avg("order_count"),
        "stddev_orders": F.stddev_samp("order_count"),
        "avg_customers": F.avg("unique_customers"),
        "stddev_customers": F.stddev_samp("unique_customers"),
        "avg_aov": F.avg("avg_order_value"),
        "stddev_aov": F.stddev_samp("avg_order_value"),
        "avg_fulfillment_rate": F.avg(rate),
        "stddev_fulfillment_rate": F.stddev_samp(rate),
    }


def baselines(panel: DataFrame, keys: tuple[str, ...] = ("country_key", "country", "region")) -> DataFrame:
    """One row of baseline statistics per entity."""
    return panel.groupBy(*keys).agg(*[c.alias(n) for n, c in baseline_aggregates().items()])


def with_baselines(panel: DataFrame, entity: str = "country_key", period: str = "month") -> DataFrame:
    """Attach each entity's baselines to every one of its panel rows.

    Later periods are included, so new data changes the baselines, and with
    them the scores, of earlier periods. Periods are visited in order, so the
    statistics are reproducible to the last bit.
    """
    return attach_group_stats(panel, (entity,), baseline_aggregates(), (period,))


# Deviations below this share of the mean come from rounding, not from the data.
ROUNDING = 1e-12


def zscore(value: str, mean: str, sd: str) -> Column:
    """``(value - mean) / sd`` when ``sd > 0``, else 0 (also for a NULL ``sd`` or a deviation by rounding)."""
    deviation = F.col(value).cast("double") - F.col(mean)
    noise = F.coalesce(F.abs(deviation) <= ROUNDING * F.abs(mean), F.lit(False))
    return F.when((F.col(sd) > 0) & ~noise, deviation / F.col(sd)).otherwise(F.lit(0.0))


def strictly_above(c: Column, threshold: float) -> Column:
    """``c > threshold`` where NULL counts as false."""
    return F.coalesce(c > F.lit(threshold), F.lit(False))


# Each detector is a pair of expression builders: values computed from the
# panel and baselines, then flags computed from those values. The with_*
# functions apply one detector; score_panel applies all of them in a few
# projection layers, so the plan stays shallow.

def zscore_values() -> dict[str, Column]:
    return {
        "revenue_zscore": zscore("total_revenue", "avg_revenue", "stddev_revenue"),
        "orders_zscore": zscore("order_count", "avg_orders", "stddev_orders"),
        "customers_zscore": zscore("unique_customers", "avg_customers", "stddev_customers"),
        "aov_zscore": zscore("avg_order_value", "avg_aov", "stddev_aov"),
    }


def zscore_flags(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    t = spec.zscore_threshold
    return {
        "revenue_anomaly": strictly_above(F.abs("revenue_zscore"), t),
        "orders_anomaly": strictly_above(F.abs("orders_zscore"), t),
        "customers_anomaly": strictly_above(F.abs("customers_zscore"), t),
        "aov_anomaly": strictly_above(F.abs("aov_zscore"), t),
    }


def iqr_fences(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    iqr = F.col("q3_revenue") - F.col("q1_revenue")
    return {
        "revenue_upper_fence": F.col("q3_revenue") + F.lit(spec.iqr_k) * iqr,
        "revenue_lower_fence": F.col("q1_revenue") - F.lit(spec.iqr_k) * iqr,
    }


def iqr_flag() -> dict[str, Column]:
    outside = (F.col("total_revenue") > F.col("revenue_upper_fence")) | (
        F.col("total_revenue") < F.col("revenue_lower_fence"))
    return {"revenue_iqr_outlier": F.when(outside, F.lit(1)).otherwise(F.lit(0))}


def mom_values(previous_revenue: Column, previous_orders: Column) -> dict[str, Column]:
    return {
        "revenue_mom_change": pct_change(F.col("total_revenue"), previous_revenue),
        "orders_mom_change": pct_change(F.col("order_count"), previous_orders),
    }


def mom_flags(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    t = spec.spike_threshold_pct
    return {
        "revenue_spike": strictly_above(F.abs("revenue_mom_change"), t),
        "orders_spike": strictly_above(F.abs("orders_mom_change"), t),
    }


def expected_values() -> dict[str, Column]:
    expected = F.col("order_count") * F.col("avg_aov")
    deviation = signed_infinite_ratio(F.col("total_revenue") - expected, expected) * F.lit(100.0)
    return {"expected_revenue": expected, "revenue_deviation_pct": deviation}


def expected_flag(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    return {"correlation_breakdown": strictly_above(F.abs("revenue_deviation_pct"), spec.deviation_threshold_pct)}


def fulfillment_values() -> dict[str, Column]:
    return {"fulfillment_rate": monthly_fulfillment_rate()}


def fulfillment_flag(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    k = F.lit(spec.rate_band_k)
    lo = F.col("avg_fulfillment_rate") - k * F.col("stddev_fulfillment_rate")
    hi = F.col("avg_fulfillment_rate") + k * F.col("stddev_fulfillment_rate")
    rate, noise = F.col("fulfillment_rate"), ROUNDING * F.abs("avg_fulfillment_rate")
    return {"fulfillment_anomaly": F.coalesce((rate < lo - noise) | (rate > hi + noise), F.lit(False))}


def component_values(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Each component is the clipped, scaled magnitude of its detector times its weight."""
    return {c.name: scaled_magnitude(c.source, c.multiplier, c.divisor) * F.lit(c.weight)
            for c in spec.components}


def score_value(spec: ScoringSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """The components summed in order; NULL when any is NULL."""
    score = F.col(spec.components[0].name)
    for c in spec.components[1:]:
        score = score + F.col(c.name)
    return {"anomaly_score": score}


def severity_band(score: Column, edges: tuple[float, float, float] = DEFAULT_SPEC.severity_edges) -> Column:
    """Normal up to ``edges[0]``, Minor up to ``edges[1]``, Moderate up to ``edges[2]``, else Severe.

    Edges are right-closed, so a score equal to an edge takes the lower band;
    a NULL score has no band.
    """
    e1, e2, e3 = edges
    return (F.when(score <= e1, "Normal").when(score <= e2, "Minor").when(score <= e3, "Moderate")
            .when(score > e3, "Severe"))


def _fixed_sql(name: str, decimals: int, grouping: bool = False) -> str:
    """SQL text of ``functions.fixed_decimals`` (or, with ``grouping``, ``grouped_number``) for a column."""
    x = f"CAST({name} AS DOUBLE)"
    text = f"format_number({x}, {decimals})"
    if not grouping:
        text = f"regexp_replace({text}, ',', '')"
    return f"CASE WHEN {x} = double('inf') THEN 'inf' WHEN {x} = double('-inf') THEN '-inf' ELSE {text} END"


# The readable reasons, one phrase per detector that fired, in this order.
# Built as one SQL expression so the whole text is parsed in a single call.
_REASONS_SQL = f"""coalesce(nullif(concat_ws(', ',
    CASE WHEN revenue_anomaly THEN concat(CASE WHEN revenue_zscore > 0 THEN 'Revenue spike' ELSE 'Revenue drop' END,
         ' (Z=', {_fixed_sql('revenue_zscore', 1)}, ')') END,
    CASE WHEN orders_anomaly THEN concat(CASE WHEN orders_zscore > 0 THEN 'Order volume spike'
         ELSE 'Order volume drop' END, ' (Z=', {_fixed_sql('orders_zscore', 1)}, ')') END,
    CASE WHEN customers_anomaly THEN CASE WHEN customers_zscore > 0 THEN 'Customer count increase'
         ELSE 'Customer count decrease' END END,
    CASE WHEN aov_anomaly THEN 'AOV shift' END,
    CASE WHEN revenue_spike AND revenue_mom_change IS NOT NULL
         THEN concat('Revenue MoM: ', {_fixed_sql('revenue_mom_change', 1)}, '%') END,
    CASE WHEN correlation_breakdown THEN 'Rev-orders correlation breakdown' END,
    CASE WHEN fulfillment_anomaly THEN 'Fulfillment rate anomaly' END), ''), 'None')"""


def reasons_value() -> dict[str, Column]:
    """``anomaly_types``: the phrases of the detectors that fired, joined by ``, ``, or ``None``.

    Z-scores and the change print with one decimal (half to even on the
    binary value), a minus sign when negative and ``inf`` for infinity.
    """
    return {"anomaly_types": F.expr(_REASONS_SQL)}


def with_iqr_outliers(df: DataFrame, spec: ScoringSpec = DEFAULT_SPEC) -> DataFrame:
    """Tukey fences ``q1 - k*iqr`` and ``q3 + k*iqr`` and a 0/1 outside-the-fences flag."""
    return df.withColumns(iqr_fences(spec)).withColumns(iqr_flag())


def with_mom_changes(df: DataFrame, spec: ScoringSpec = DEFAULT_SPEC, entity: str = "country_key",
                     period: str = "month") -> DataFrame:
    """Change against the entity's previous panel row, and spike flags.

    Missing periods are not filled: after a gap, the previous row is the last
    period the entity had. A zero previous value gives an infinite change.
    """
    w = Window.partitionBy(entity).orderBy(period)
    values = mom_values(F.lag("total_revenue", 1).over(w), F.lag("order_count", 1).over(w))
    return df.withColumns(values).withColumns(mom_flags(spec))


# The hover text of a nation-month, as one SQL expression. NULL score and
# severity print as 'n/a'; a NULL revenue or z-score prints as 'nan'.
_HOVER_SQL = f"""concat(
    '<b>', country, '</b><br>',
    'Anomaly Score: ', coalesce({_fixed_sql('anomaly_score', 1)}, 'n/a'), '/100<br>',
    'Severity: ', coalesce(anomaly_severity, 'n/a'), '<br><br>',
    'Revenue: $', coalesce({_fixed_sql('total_revenue', 0, grouping=True)}, 'nan'), '<br>',
    'Revenue Z-Score: ', coalesce({_fixed_sql('revenue_zscore', 2)}, 'nan'), '<br>',
    'Orders: ', {_fixed_sql('order_count', 0, grouping=True)}, '<br>',
    'Customers: ', {_fixed_sql('unique_customers', 0, grouping=True)}, '<br>',
    CASE WHEN revenue_mom_change IS NOT NULL
         THEN concat('MoM Revenue Change: ', {_fixed_sql('revenue_mom_change', 1)}, '%<br>') ELSE '' END,
    '<br><b>Anomalies:</b> ', coalesce(anomaly_types, 'None'))"""


def hover_text() -> Column:
    """The description shown when hovering a nation-month on the anomaly map.

    Score, severity, revenue (whole dollars with separators), revenue
    z-score, orders, buyers, the month-over-month change when there is one,
    and the reasons.
    """
    return F.expr(_HOVER_SQL)


def score_panel(panel: DataFrame, spec: ScoringSpec = DEFAULT_SPEC, entity: str = "country_key",
                period: str = "month", as_it_stood: bool = False) -> DataFrame:
    """Run every detector over the panel: baselines, z-scores, fences, changes, score, reasons.

    The baseline window and the ordered change window share the entity
    partitioning and the period order, so the whole scoring is one shuffle
    and one sort of the panel, and its statistics are reproducible. The
    detectors are applied in five projection layers (each layer only uses
    columns of the layers before it), which keeps the plan shallow.

    With ``as_it_stood`` the baselines of a row leave out later periods, which
    gives the scores as they were at the end of its own period.
    """
    whole = whole_group((entity,), (period,), Window.currentRow if as_it_stood else Window.unboundedFollowing)
    ordered = Window.partitionBy(entity).orderBy(period)
    df = panel.withColumns({
        **{n: c.over(whole) for n, c in baseline_aggregates().items()},
        "_previous_revenue": F.lag("total_revenue", 1).over(ordered),
        "_previous_orders": F.lag("order_count", 1).over(ordered),
    })
    df = df.withColumns({
        **zscore_values(), **iqr_fences(spec),
        **mom_values(F.col("_previous_revenue"), F.col("_previous_orders")),
        **expected_values(), **fulfillment_values(),
    })
    df = df.withColumns({
        **zscore_flags(spec), **iqr_flag(), **mom_flags(spec), **expected_flag(spec),
        **fulfillment_flag(spec), **component_values(spec),
    })
    df = df.withColumns(score_value(spec))
    df = df.withColumns({
        "anomaly_severity": severity_band(F.col("anomaly_score"), spec.severity_edges), **reasons_value(),
    })
    return df.drop("_previous_revenue", "_previous_orders")
