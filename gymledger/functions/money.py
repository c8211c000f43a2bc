"""Exact money arithmetic on decimals.

Spark's ``round`` on a decimal rounds half-up, i.e. half a cent away from
zero (``bround`` would round half-even).  Amounts are cast back to fixed
types explicitly so results do not depend on decimal widening rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gymledger.schemas import MONEY, RATE, TOTAL


def money(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def total(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(TOTAL)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def zero_total() -> Column:
    return F.lit(Decimal("0.00")).cast(TOTAL)


def gold_saving(extra_fee: Column | str = "extra_fee",
                gold_discount: Column | str = "gold_discount") -> Column:
    """extra_fee x rate, rounded half-up to cents; a NULL rate saves nothing."""
    fee = F.col(extra_fee) if isinstance(extra_fee, str) else extra_fee
    rate = F.col(gold_discount) if isinstance(gold_discount, str) else gold_discount
    return money(F.round(fee * F.coalesce(rate, F.lit(Decimal("0")).cast(RATE)), 2))


def strict_sum(col: str) -> Column:
    """Sum that is NULL as soon as one input is NULL (a line with no price
    must not silently drop out of a bill)."""
    return F.when(F.count(F.col(col)) == F.count(F.lit(1)), F.sum(col))


def sum_or_zero(col: str) -> Column:
    """Sum skipping NULLs; 0.00 when there is nothing to add."""
    return F.coalesce(total(F.sum(col)), zero_total())
