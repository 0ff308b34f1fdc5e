"""Load and crowding expressions.

All are built-in Spark expressions, so they run inside whole-stage codegen.
ANSI mode turns bad casts and division by zero into errors, hence the
``try_`` forms and explicit zero branches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens import presets


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occupancy_floor(rng) -> Column:
    """Integer load of an occupancy range label such as ``21-40``.

    The lower bound minus one, never below zero: ``0-20`` and ``1-20`` give 0,
    ``21-40`` gives 20.  Null when the label is null or its lower bound is not
    a plain run of digits (``n/a``).
    """
    lo_text = F.substring_index(_col(rng), "-", 1)
    lo = F.when(lo_text.rlike("^[0-9]+$"), lo_text.try_cast("int"))
    return F.when(lo > 0, lo - 1).when(lo == 0, F.lit(0)).cast("int")


def ratio_band(num, den) -> Column:
    """Crowding band of ``num / den`` with ``den`` known to be non-zero."""
    r = _col(num).cast("double") / _col(den).cast("double")
    expr = F.when(r == 0, F.lit(presets.BAND_EMPTY))
    for bound, name in presets.BAND_BOUNDS:
        expr = expr.when(r <= bound, F.lit(name))
    return expr.otherwise(F.lit(presets.BAND_FULL))


def load_band(load, capacity) -> Column:
    """Five crowding bands of a load against a capacity.

    Null when either is null.  A zero capacity gives ``green`` for a negative
    load and ``maroon`` otherwise, as an unbounded ratio would.
    """
    load, capacity = _col(load), _col(capacity)
    return (
        F.when(load.isNull() | capacity.isNull(), F.lit(None).cast("string"))
        .when(capacity == 0, F.when(load < 0, F.lit("green")).otherwise(F.lit(presets.BAND_FULL)))
        .otherwise(ratio_band(load, capacity))
    )


def delta_band(delta, capacity) -> Column:
    """Band of a stop-to-stop change, centred on half capacity.

    ``load_band(delta + C / 2, C)`` with real division, so no change is
    ``darkorange`` and a drop below minus half capacity is ``green``.
    """
    delta, capacity = _col(delta), _col(capacity)
    cap = capacity.cast("double")
    r = delta.cast("double") / cap + F.lit(0.5)
    expr = F.when(r == 0, F.lit(presets.BAND_EMPTY))
    for bound, name in presets.BAND_BOUNDS:
        expr = expr.when(r <= bound, F.lit(name))
    expr = expr.otherwise(F.lit(presets.BAND_FULL))
    return (
        F.when(delta.isNull() | capacity.isNull(), F.lit(None).cast("string"))
        .when(capacity == 0, F.when(delta < 0, F.lit("green")).otherwise(F.lit(presets.BAND_FULL)))
        .otherwise(expr)
    )


def load_percent(load, capacity) -> Column:
    """``floor(100 * load / capacity)``, multiplying first and never capped.

    0 for a zero load whatever the capacity; null for a null load, a null
    capacity, or a positive load on zero capacity.
    """
    load, capacity = _col(load), _col(capacity)
    pct = F.floor(F.try_divide(load.cast("bigint") * 100, capacity.cast("bigint")))
    return (
        F.when(load.isNull(), F.lit(None).cast("int"))
        .when(load == 0, F.lit(0))
        .when(capacity.isNull() | (capacity == 0), F.lit(None).cast("int"))
        .otherwise(pct.cast("int"))
    )


def effective_capacity(line, capacity, doubled=presets.DOUBLED_CAPACITY_LINES) -> Column:
    """Capacity doubled on lines whose feed counts only half the vehicle."""
    return F.when(_col(line).isin(list(doubled)), _col(capacity) * 2).otherwise(_col(capacity)).cast("int")
