"""Column expressions for keys and money, all JVM-side built-ins (no Python UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.model import MONEY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: str | Column, divisor: int) -> Column:
    """Integer division truncating toward zero, as SQL's integer ``/`` does."""
    x = col(c).cast("long")
    return F.when(x >= 0, F.floor(x / divisor)).otherwise(-F.floor(-x / divisor)).cast("long")


#: What a line's turnover is computed from.
TURNOVER_COLUMNS = ("price_per_unit", "quantity", "discount")


def row_key(*keys: str) -> Column:
    """A row's key as decimal text, composite keys joined by ``|`` in key order."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def line_value(price: str | Column = "price_per_unit", quantity: str | Column = "quantity") -> Column:
    """Gross value of a line, widened to long so that ANSI overflow checks cannot trip."""
    return col(price).cast("long") * col(quantity).cast("long")


def turnover_truncate(
    price: str | Column = "price_per_unit",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
) -> Column:
    """Turnover with the integer discount rule: price * quantity * (1 - discount div 100).

    The whole discount percentage is divided by 100 in integers, so any discount below 100
    leaves the full price and a 100 discount makes the line free.
    """
    factor = F.lit(1) - int_div(discount, 100)
    return (line_value(price, quantity) * factor).cast(MONEY)


def turnover_percent(
    price: str | Column = "price_per_unit",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
) -> Column:
    """Turnover with the discount applied as a percentage, exact to the cent.

    price * quantity * (100 - discount) is an integer, so dividing by 100 in decimal
    arithmetic (never a double) always gives at most two decimals.
    """
    cents = (line_value(price, quantity) * (F.lit(100) - col(discount).cast("long"))).cast("decimal(22,0)")
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)


def turnover(mode: str = "truncate", **cols) -> Column:
    if mode == "truncate":
        return turnover_truncate(**cols)
    if mode == "percent":
        return turnover_percent(**cols)
    raise ValueError(f"discount mode must be 'truncate' or 'percent', not {mode!r}")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return col(year).cast("int") * 12 + col(month).cast("int") - 1
