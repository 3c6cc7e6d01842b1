"""Business constants of the fare-integrity rules, gathered in one frozen object.

Every operator takes a ``FareConfig`` (defaulting to ``DEFAULT_CONFIG``) so a
team can re-aim the rules at another market without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class FareConfig:
    # Markets in scope of every report.
    markets: tuple[str, ...] = ("SA", "JO")
    # Ride VAT factor per market; used to gross up the ex-VAT quote surcharge.
    vat_factor: dict = field(default_factory=lambda: {"SA": Decimal("1.15"), "JO": Decimal("1")})
    # Currency per market; any other market reports in JOD, like the daily headline.
    currency: dict = field(default_factory=lambda: {"SA": "SAR", "JO": "JOD"})
    default_currency: str = "JOD"
    # Major cities of each market, reported by name; the rest of a market is "Others".
    major_cities: dict = field(
        default_factory=lambda: {"SA": ("RUH", "JED", "MAD", "DMM", "MEC"), "JO": ("AMM", "IRB", "ZRQ")}
    )
    # Watched cities of the city rollup.
    watchlist: tuple[str, ...] = ("RUH", "JED", "MAD", "DMM", "MEC", "AMM", "IRB", "ZRQ")
    # A gap above this amount is a fare shock.
    shock_threshold: Decimal = Decimal("0.01")
    # A carried-over balance matches a later fine within this tolerance.
    spillover_tolerance: Decimal = Decimal("0.02")
    # Multiplier tolerance of the digest's mismatch rule.
    multiplier_tolerance: Decimal = Decimal("0.001")
    # Quote pin farther than this from the first offer is a pickup mismatch.
    pickup_metres: float = 100.0
    # Sphere radius for great-circle distances.
    earth_radius_m: float = 6371008.8
    # Days of passenger history searched for a previous ride, by report.
    alert_lookback_days: int = 30
    summary_lookback_days: int = 58
    # Offers are accepted up to this many days after the report window.
    offer_grace_days: int = 2
    # Underpayment left outstanding instead of a second debit, per market.
    settlement_limit: dict = field(default_factory=lambda: {"SA": Decimal("1.00"), "JO": Decimal("0.10")})

    def __post_init__(self) -> None:
        # A recovery can come up to 30 days after the balance was left, so a shorter search would
        # miss recoveries and count them as shocks.
        for name in ("alert_lookback_days", "summary_lookback_days"):
            if getattr(self, name) < 30:
                raise ValueError(f"{name} must be at least 30 days, got {getattr(self, name)}")

    def vat(self, country: str) -> Decimal:
        return self.vat_factor.get(country, Decimal("1"))


DEFAULT_CONFIG = FareConfig()

# Issue types of a scored ride, in report order.
ISSUE_TYPES = ("matched", "rounding", "increase_non_issue", "increase_pricing", "decrease_pricing")

# Labels of the eight exclusive shock causes of the investigation ladder, by rule number.
CAUSE_LABELS = {
    1: "1_surge_or_pd_mismatch",
    2: "2_surcharge_mismatch_withina_dest",
    3: "3_incorrect_pickup_google_estimate",
    4: "4_prev_cancellation_fine",
    5: "5_waiting_time_charges",
    6: "6_rounding_0_01",
    7: "7_additional_time_value",
    8: "8_unclassified",
}

# Labels of the alert's seven-cause ladder (no pickup test), by rule number.
ALERT_CAUSE_LABELS = {
    1: "1_surge_or_pd_mismatch",
    2: "2_surcharge_mismatch",
    4: "4_prior_unpaid_balance",
    5: "5_waiting_time",
    6: "6_rounding",
    7: "7_additional_time",
    8: "8_unclassified",
}

# Verdict of each investigation cause: suspected bug, legitimate charge, disclosure gap or unknown.
CAUSE_VERDICT = {
    1: "suspected_bug",
    2: "suspected_bug",
    3: "suspected_bug",
    4: "legitimate",
    5: "legitimate",
    6: "suspected_bug",
    7: "disclosure_gap",
    8: "unknown",
}
# Causes already tracked under a known ticket.
TICKETED_CAUSES = (1, 2, 3)
