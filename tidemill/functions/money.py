"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discounted_amount(price: str | Column, discount: str | Column, scale: int = 2) -> Column:
    """The negative discount of a line: ``-1 x price x discount`` as ``decimal(16, scale)``.

    ``discount`` is a fraction. Both inputs are taken as exact decimals; the
    product is rounded once, halves away from zero (1.25 at 0.10 gives -0.13).
    A NULL input gives NULL.
    """
    price = F.col(price) if isinstance(price, str) else price
    discount = F.col(discount) if isinstance(discount, str) else discount
    product = F.lit(-1).cast("decimal(1,0)") * price.cast("decimal(12,2)") * discount.cast("decimal(12,2)")
    return product.cast(f"decimal(16,{scale})")
