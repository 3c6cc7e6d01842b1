"""Text normalisation used by the rules: booleans as text, card labels, city buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig


def is_true_text(col: Column | str) -> Column:
    """A text boolean that says true in any letter case; NULL and anything else are false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == "true", F.lit(False))


def is_false_text(col: Column | str) -> Column:
    """A text boolean that says false in any letter case; NULL is not false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == "false", F.lit(False))


def lower_eq(col: Column | str, text: str) -> Column:
    """Case-blind equality with a constant; NULL is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == text.lower(), F.lit(False))


def card_flag(col: Column | str) -> Column:
    """Card brand trimmed of blanks; empty or NULL becomes '(none)'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("(none)"))


def currency(country: Column | str, cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """Currency of a market's money; other markets fall back to the default currency."""
    c = F.col(country) if isinstance(country, str) else country
    expr = None
    for code, cur in cfg.currency.items():
        expr = (F.when(c == code, cur)) if expr is None else expr.when(c == code, cur)
    return expr.otherwise(cfg.default_currency)


def city_bucket(country: Column | str, area: Column | str, cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """The area code when it is a major city of that same country, else 'Others'."""
    c = F.col(country) if isinstance(country, str) else country
    a = F.col(area) if isinstance(area, str) else area
    cond = None
    for code, cities in cfg.major_cities.items():
        this = (c == code) & a.isin(*cities)
        cond = this if cond is None else (cond | this)
    return F.when(F.coalesce(cond, F.lit(False)), a).otherwise(F.lit("Others"))


def vat_factor(country: Column | str, cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """Ride VAT factor of the market as an exact decimal (1 where none is configured)."""
    from decimal import Decimal

    c = F.col(country) if isinstance(country, str) else country
    expr = None
    for code, factor in cfg.vat_factor.items():
        lit = F.lit(Decimal(factor)).cast("decimal(4,2)")
        expr = F.when(c == code, lit) if expr is None else expr.when(c == code, lit)
    return expr.otherwise(F.lit(Decimal("1.00")).cast("decimal(4,2)"))
