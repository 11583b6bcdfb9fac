"""tillroll: retail receipt analytics as composable Spark DataFrame functions.

Receipt headers are joined to their line items, restricted to the most recent N months
before the latest purchase, and summarised into three reports:

* store performance: the best and least performing store in each state by revenue,
* sub-category contribution: each store's top five sub-categories and their revenue share,
* top item: the item bought by the most distinct customers in each state.

Every step takes and returns DataFrames and is made of built-in Spark expressions, so the
optimizer sees the whole plan. Only :mod:`tillroll.sources` and :mod:`tillroll.plans.jobs`
touch paths; nothing here creates a session or changes its settings.
"""

from tillroll.plans.purchases import recent_purchases
from tillroll.plans.reports import (
    store_performance,
    subcategory_contribution,
    top_item_by_state,
)

__all__ = [
    "recent_purchases",
    "store_performance",
    "subcategory_contribution",
    "top_item_by_state",
]
