"""Column expressions that turn a fraud probability into decisions.

Decisions always use the unrounded probability.  A null or NaN probability
compares as false, as a plain number comparison does, so it falls to the
non-fraud branch.  (Spark orders NaN above every number, which would make a
bare ``p >= 0.5`` true for NaN; the explicit ``isnan`` guard prevents that.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schema import (
    ALERT_THRESHOLD,
    FRAUD,
    HIGH,
    HIGH_RISK_THRESHOLD,
    LEGIT,
    LOW,
    MEDIUM,
)


def _col(p: Column | str) -> Column:
    return F.col(p) if isinstance(p, str) else p


def at_least(p: Column | str, threshold: float) -> Column:
    """``p >= threshold`` that is false for null and NaN, never null."""
    p = _col(p)
    return F.coalesce((p >= F.lit(threshold)) & ~F.isnan(p), F.lit(False))


def threshold_prediction(p: Column | str, threshold: float = ALERT_THRESHOLD) -> Column:
    """1 when ``p >= threshold``, else 0, as an integer."""
    return F.when(at_least(p, threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def alert_label(p: Column | str, threshold: float = ALERT_THRESHOLD) -> Column:
    """``FRAUD`` when ``p >= threshold``, else ``LEGIT``."""
    return F.when(at_least(p, threshold), F.lit(FRAUD)).otherwise(F.lit(LEGIT))


def risk_level(
    p: Column | str,
    high: float = HIGH_RISK_THRESHOLD,
    medium: float = ALERT_THRESHOLD,
) -> Column:
    """``HIGH`` from ``high`` up, ``MEDIUM`` from ``medium`` up, else ``LOW``."""
    return (
        F.when(at_least(p, high), F.lit(HIGH))
        .when(at_least(p, medium), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def round_probability(p: Column | str, digits: int = 4) -> Column:
    """Round to ``digits`` places, halves to even on the exact binary value.

    Spark turns a double into a decimal through its shortest decimal form,
    so a value stored slightly above a half (0.00005 is really
    5.0000000000000004e-05) looks like an exact tie and ``bround`` would
    round it down.  When the shortest form is a tie, the exact product
    ``|p| * 2 * 10**digits`` is compared with the odd integer of the tie by
    an error-free split of ``p`` (Dekker's product), which decides the
    direction; only a true binary tie goes to even.  NaN, infinities and
    null pass through unchanged.
    """
    p = _col(p)
    scale = 10.0**digits
    a = F.abs(p)
    d = a.try_cast("decimal(38,18)")
    units = d * F.lit(10**digits)  # exact: decimal times an integer
    floor_units = F.floor(units)
    tie = (units - floor_units) == F.lit(0.5).cast("decimal(2,1)")
    twice = F.lit(2.0 * scale)
    prod = a * twice
    c = a * F.lit(134217729.0)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    err = (a_hi * twice - prod) + a_lo * twice
    target = floor_units.cast("double") * F.lit(2.0) + F.lit(1.0)
    above = (prod > target) | ((prod == target) & (err > F.lit(0.0)))
    below = (prod < target) | ((prod == target) & (err < F.lit(0.0)))
    rounded = (
        F.when(~tie, F.bround(d, digits))
        .when(above, (floor_units + F.lit(1)) / F.lit(scale))
        .when(below, floor_units / F.lit(scale))
        .otherwise(F.bround(d, digits))
        .cast("double")
    )
    signed = F.when(p < F.lit(0.0), -rounded).otherwise(rounded)
    return F.when(F.isnan(p) | (a > F.lit(1e12)), p).otherwise(signed)
