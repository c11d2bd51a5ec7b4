"""Event-type predicates and the per-event values the rollups add up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event types the producer emits; matching is exact (case and spaces count).
PAGE_VIEW = "page_view"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = [PAGE_VIEW, PRODUCT_VIEW, ADD_TO_CART, PURCHASE]


def is_type(event_type: str, column: str = "event_type") -> Column:
    """Exact, case-sensitive equality; a NULL type matches nothing."""
    return F.coalesce(F.col(column) == F.lit(event_type), F.lit(False))


def when_type(event_type: str, value: Column, otherwise: Column | None = None) -> Column:
    """CASE WHEN event_type = t THEN value [ELSE otherwise] END."""
    expr = F.when(is_type(event_type), value)
    return expr if otherwise is None else expr.otherwise(otherwise)


def purchase_amount() -> Column:
    """total_amount on purchases, 0.0 on every other row, NULL for a purchase without amount.

    Summing this gives revenue that is NULL only when every row is an
    amount-less purchase, and counts a re-sent purchase again.
    """
    return when_type(PURCHASE, F.col("total_amount"), F.lit(0.0))


def names_product() -> Column:
    """Events that name a product, whatever their type (the product rollup's input filter)."""
    return F.col("product_id").isNotNull()
