"""Scoring a ride: quoted fare, charged fare, their gap, its parts and the issue type.

All arithmetic is exact decimal; every step rounds to cents half away from
zero exactly where the rules round, so class boundaries one cent wide hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.functions.money import dec, r2, zero
from farewise.functions.text import vat_factor


def surcharge_gross(cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """Quote surcharge grossed up by the market's VAT, rounded before it is added to anything."""
    return r2(zero("pc_surcharge") * vat_factor("country", cfg))


def issue_type(fare_diff: Column, residual: Column) -> Column:
    """First match: matched, rounding, increase_non_issue, increase_pricing, decrease_pricing, else unclassified."""
    t = dec("0.01")
    return (
        F.when(fare_diff == 0, "matched")
        .when(F.abs(fare_diff) <= t, "rounding")
        .when((fare_diff > t) & (residual <= t), "increase_non_issue")
        .when(fare_diff > t, "increase_pricing")
        .when(fare_diff < -t, "decrease_pricing")
        .otherwise("unclassified")
    )


def with_score(df: DataFrame, cfg: FareConfig = DEFAULT_CONFIG, keep_null_totals: bool = False) -> DataFrame:
    """Add pricecheck_shown, normalized_receipt, fare_diff, non_issue, residual and issue_type.

    NULL money counts 0.  With ``keep_null_totals`` a NULL quote value or a
    NULL receipt total stays NULL instead, so the gap is NULL and the ride is
    ``unclassified`` (the unaggregated analyst extract works this way).
    """
    value = F.col("pc_value") if keep_null_totals else zero("pc_value")
    total = F.col("totalamountwithtax") if keep_null_totals else zero("totalamountwithtax")
    df = df.withColumns(
        {
            "surcharge_gross": surcharge_gross(cfg),
            "normalized_receipt": r2(total + zero("discount") + zero("vatondiscount")),
            "non_issue": r2(
                zero("waitingcharges") + zero("vatonwaitingcharges")
                + zero("cancellationfine") + zero("vatoncancellationfine")
            ),
        }
    )
    df = df.withColumn("pricecheck_shown", r2(value + zero("pc_vat") + F.col("surcharge_gross")))
    df = df.withColumn("fare_diff", r2(F.col("normalized_receipt") - F.col("pricecheck_shown")))
    df = df.withColumn("residual", r2(F.col("fare_diff") - F.col("non_issue")))
    return df.withColumn("issue_type", issue_type(F.col("fare_diff"), F.col("residual")))


def with_components(df: DataFrame) -> DataFrame:
    """Split the gap into ride value, hailing fee and surcharge parts, and check the identity.

    With ``non_issue`` the four parts add up to ``fare_diff`` unless a discount
    that the line items do not show is absorbed in the gap; ``identity_gap``
    is what is left over.
    """
    df = df.withColumns(
        {
            "d_ridevalue": r2(zero("ridevalue") + zero("vatonridevalue") - zero("pc_value")),
            "d_hailing": r2(zero("ridehailingsurcharge") + zero("vatonridehailingsurcharge") - zero("pc_vat")),
            "d_surcharge": r2(
                zero("receipt_surcharge") + zero("vatonsurcharge")
                + zero("receipt_intercitysurcharge") + zero("vatonintercitysurcharge")
                - F.col("surcharge_gross")
            ),
        }
    )
    gap = (
        F.col("fare_diff") - F.col("d_ridevalue") - F.col("d_hailing") - F.col("d_surcharge") - F.col("non_issue")
    ).cast("decimal(12,2)")
    return df.withColumn("identity_gap", gap).withColumn("identity_ok", F.col("identity_gap") == 0)


def shock(fare_diff: Column | str = "fare_diff", mode: str = "strict", cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """Gap filter: ``strict`` is above the shock threshold, ``positive`` is above zero."""
    c = F.col(fare_diff) if isinstance(fare_diff, str) else fare_diff
    if mode == "strict":
        return F.coalesce(c > F.lit(cfg.shock_threshold), F.lit(False))
    if mode == "positive":
        return F.coalesce(c > 0, F.lit(False))
    raise ValueError(f"unknown gap mode {mode!r}; use 'strict' or 'positive'")
