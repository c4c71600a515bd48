"""Currency conversion and order totals.

Each amount is converted on its own from its sent value: multiply by the fixed
rate in double arithmetic, then round to 2 decimals with halves away from zero.
The rate is applied whatever the event's currency label says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schemas import EUR_RATE


def to_eur(amount: Column, rate: float = EUR_RATE) -> Column:
    """Converted amount as a double rounded to cents; null stays null."""
    return F.round(amount.cast("double") * F.lit(float(rate)), 2)


def total_with_shipping(total_amount: Column, shipping_cost: Column) -> Column:
    """Sum of two already converted amounts, not rounded again; null when either is null."""
    return total_amount + shipping_cost


def line_total(price: Column, quantity: Column) -> Column:
    """Price times quantity in the source currency, unrounded."""
    return price.cast("double") * quantity.cast("double")


def amounts_agree(a: Column, b: Column, rel_tol: float = 1e-9) -> Column:
    """True when both are non-null and differ by at most ``rel_tol`` relative, false when they differ more."""
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.abs(a - b) <= F.lit(rel_tol) * scale
    )
