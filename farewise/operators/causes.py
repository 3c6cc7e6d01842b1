"""Cause ladders: each fare shock gets exactly one cause, the first rule that holds.

A ladder is an ordered list of rule numbers; the tests live in one table so
a different precedence (for a sensitivity check) is just another order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.config import ALERT_CAUSE_LABELS, CAUSE_LABELS, DEFAULT_CONFIG, FareConfig
from farewise.functions.money import dec, zero
from farewise.functions.text import is_true_text

# Precedence of the investigation ladder and of the contract-first variant.
DEFAULT_LADDER: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8)
CONTRACT_FIRST_LADDER: tuple[int, ...] = (4, 5, 1, 2, 3, 6, 7, 8)
# The alert's ladder has no pickup test.
ALERT_LADDER: tuple[int, ...] = (1, 2, 4, 5, 6, 7, 8)


def _fine_or_waiting(kind: str) -> Column:
    cent = dec("0.01")
    if kind == "fine":
        return (zero("cancellationfine") + zero("vatoncancellationfine")) > cent
    return (zero("waitingcharges") + zero("vatonwaitingcharges")) > cent


def investigation_tests(cfg: FareConfig = DEFAULT_CONFIG) -> dict[int, Column]:
    """Rule number -> test, over a ride with multiplier, surcharge and pickup flags."""
    cent = F.lit(cfg.shock_threshold)
    return {
        1: F.col("surge_rounded") | F.col("pd_rounded"),
        2: F.col("details_side"),
        3: F.col("pickup_mismatch"),
        4: _fine_or_waiting("fine"),
        5: _fine_or_waiting("waiting"),
        6: (F.col("fare_diff") > 0) & (F.col("fare_diff") <= cent),
        7: (zero("additionaltimevalue") > dec("0.01")) & is_true_text("dropoffatdestination"),
    }


def alert_tests(cfg: FareConfig = DEFAULT_CONFIG) -> dict[int, Column]:
    """The alert's tests: zero-filled multipliers and the receipt-side surcharge."""
    cent = F.lit(cfg.shock_threshold)
    return {
        1: F.col("surge_zero_filled") | F.col("pd_zero_filled"),
        2: F.col("receipt_side"),
        4: _fine_or_waiting("fine"),
        5: _fine_or_waiting("waiting"),
        6: F.col("fare_diff") <= cent,
        7: (zero("additionaltimevalue") > dec("0.01")) & is_true_text("dropoffatdestination"),
    }


def cause_column(tests: dict[int, Column], labels: dict[int, str], ladder: Sequence[int]) -> Column:
    """Fold an ordered ladder into one ``CASE WHEN``; rule 8 (or any rule without a test) is the fallback."""
    expr = None
    fallback = labels[8]
    for rule in ladder:
        if rule not in tests:
            continue
        test = F.coalesce(tests[rule], F.lit(False))
        expr = F.when(test, labels[rule]) if expr is None else expr.when(test, labels[rule])
    return expr.otherwise(fallback) if expr is not None else F.lit(fallback)


def with_cause(df: DataFrame, ladder: Sequence[int] = DEFAULT_LADDER, name: str = "cause_bucket", cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn(name, cause_column(investigation_tests(cfg), CAUSE_LABELS, ladder))


def with_alert_cause(df: DataFrame, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("cause_bucket", cause_column(alert_tests(cfg), ALERT_CAUSE_LABELS, ALERT_LADDER))


def cause_number(col: Column | str = "cause_bucket") -> Column:
    """Rule number from a cause label (its leading digit)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 1).cast("int")
