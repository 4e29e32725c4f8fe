"""Delay-risk arithmetic and display rules, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerofeat.functions.rounding import round_half_up_js

# Upper bounds of the risk bands: below 0.18 Low, below 0.30 Moderate,
# below 0.42 Elevated, otherwise High.
RISK_BANDS = (("Low", 0.18), ("Moderate", 0.30), ("Elevated", 0.42))
HIGH_BAND = "High"
NO_DATA_BAND = "no data"

# Full-scale values of the map's severity indices.
DELAY_RATE_FULL_SCALE = 0.35
SNOW_DAYS_FULL_SCALE = 60.0
STORM_DAYS_FULL_SCALE = 160.0


def blended_risk(*rates: Column) -> Column:
    """Unweighted mean of the non-null rates, as a double; null if all are null.

    Rates are widened to double and summed in the order given.
    """
    as_double = [r.cast("double") for r in rates]
    total = F.coalesce(as_double[0], F.lit(0.0))
    for r in as_double[1:]:
        total = total + F.coalesce(r, F.lit(0.0))
    present = sum((r.isNotNull().cast("int") for r in as_double[1:]),
                  as_double[0].isNotNull().cast("int"))
    return F.try_divide(total, present.cast("double"))


def risk_band(risk: Column) -> Column:
    """Display band of a risk; the null case comes first."""
    expr = F.when(risk.isNull(), F.lit(NO_DATA_BAND))
    for name, upper in RISK_BANDS:
        expr = expr.when(risk < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(HIGH_BAND))


def clamp01(x: Column) -> Column:
    """Limit a value to [0, 1]."""
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def severity(value: Column, full_scale: float) -> Column:
    """Fixed-scale 0..1 index; null counts as 0."""
    return clamp01(F.coalesce(value.cast("double"), F.lit(0.0)) / F.lit(full_scale))


def celsius_to_whole_fahrenheit(c: Column) -> Column:
    """Degrees Celsius as whole degrees Fahrenheit, halves rounded up."""
    return round_half_up_js(c.cast("double") * 9 / 5 + 32)


def whole_percent(risk: Column) -> Column:
    """A 0..1 risk as whole percent, halves rounded up."""
    return round_half_up_js(risk * 100)
