"""Per-ride flags that explain or qualify a fare gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.functions.money import dec, r2, zero
from farewise.functions.text import is_true_text, lower_eq


def multiplier_differs(quote: Column, ride: Column, mode: str, cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """Quote and ride multiplier differ, under one of the three rules in use.

    ``rounded``: both present and unequal at four places.  ``tolerance``: both
    present and more than the tolerance apart.  ``zero_filled``: NULL read as
    0, then compared at four places.
    """
    if mode == "rounded":
        cond = F.round(quote, 4) != F.round(ride, 4)
    elif mode == "tolerance":
        cond = F.abs(quote - ride) > F.lit(cfg.multiplier_tolerance)
    elif mode == "zero_filled":
        z = dec("0")
        cond = F.round(F.coalesce(quote, z), 4) != F.round(F.coalesce(ride, z), 4)
    else:
        raise ValueError(f"unknown multiplier mode {mode!r}")
    return F.coalesce(cond, F.lit(False))


def with_multiplier_flags(df: DataFrame, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """surge_/pd_ x rounded/tolerance/zero_filled, quote against ride."""
    pairs = {
        "surge": ("pc_surgemultiplier", "ride_surgemultiplier"),
        "pd": ("pc_discriminationmultiplier", "ride_discriminationmultiplier"),
    }
    cols = {}
    for name, (q, r) in pairs.items():
        for mode in ("rounded", "tolerance", "zero_filled"):
            cols[f"{name}_{mode}"] = multiplier_differs(F.col(q), F.col(r), mode, cfg)
    return df.withColumns(cols)


def within_a_at_destination() -> Column:
    """Scenario withinA and dropped at the destination, both ignoring case."""
    return lower_eq("upfrontscenario", "withina") & is_true_text("dropoffatdestination")


def with_surcharge_flags(df: DataFrame) -> DataFrame:
    """details_side / receipt_side: charged surcharge (ex-VAT) differs from the quoted one on a withinA ride at destination."""
    quoted = r2(zero("pc_surcharge"))
    q = within_a_at_destination()
    details = r2(zero("ride_surcharge") + zero("ride_intercitysurcharge"))
    receipt = r2(zero("receipt_surcharge") + zero("receipt_intercitysurcharge"))
    return df.withColumns(
        {
            "details_side": F.coalesce(q & (details != quoted), F.lit(False)),
            "receipt_side": F.coalesce(q & (receipt != quoted), F.lit(False)),
        }
    )


def with_trip_flags(df: DataFrame) -> DataFrame:
    """scaled, not_at_dest, additional_time and reestimated."""
    return df.withColumns(
        {
            "scaled": F.coalesce(F.col("scaleddistance") > 0, F.lit(False)),
            "not_at_dest": ~is_true_text("dropoffatdestination"),
            "additional_time": F.coalesce(F.col("additionaltimevalue") > dec("0.01"), F.lit(False)),
            "reestimated": F.coalesce(
                F.round("appliedestimatefare", 2) != F.round("originalestimatefare", 2), F.lit(False)
            ),
        }
    )


def time_checks(upfront: DataFrame) -> DataFrame:
    """Expected additional-time value, minutes over the estimate and actual seconds per upfront row."""
    z3 = dec("0.000")
    comp = F.coalesce(F.col("additionaltimecomp"), z3)
    factor = F.coalesce(F.col("factorforadditionaltime"), dec("0"))
    actual = F.coalesce(F.col("actualtime"), z3)
    applied = F.coalesce(F.col("appliedestimatetime"), z3)
    expected = r2(comp * factor)
    return upfront.select(
        "rideid",
        expected.alias("expected_additional_value"),
        r2(actual - applied).alias("minutes_over_estimate"),
        F.round(actual * 60, 0).cast("bigint").alias("actual_seconds"),
        r2(zero("additionaltimevalue") - expected).alias("additional_value_diff"),
    )
