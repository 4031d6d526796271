"""Order-level random sampling for exploratory analysis of ordering patterns."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, lit, xxhash64

from panelwise.operators.baskets import select_order_items
from panelwise.sources.schemas import ORDER_KEY


def required_sample_size(max_error: float, risk: float) -> int:
    """Return the basket count needed to estimate an itemset's support within ``max_error`` at confidence ``1 - risk``.

    Uses Hoeffding's bound, which is independent of the population size.
    """
    if not (0 < max_error < 1 and 0 < risk < 1):
        raise ValueError("max_error and risk must lie strictly between 0 and 1")
    return math.ceil(math.log(2 / risk) / (2 * max_error**2))


def sample_orders(results: DataFrame, n_orders: int, seed: int = 0) -> DataFrame:
    """Return all rows for a sample of about ``n_orders`` orders, or for every order if there are fewer.

    Orders are sampled by a seeded hash of the order key, so an order's rows are kept or dropped together at
    scan time, only the sample is shuffled, and the result is deterministic.
    """
    order_hash = xxhash64(lit(seed), *ORDER_KEY)
    estimated_orders = (
        select_order_items(results).agg(approx_count_distinct(order_hash)).first()[0]
    )
    if estimated_orders <= n_orders:
        return results
    return results.filter(order_hash / 2.0**64 + 0.5 < n_orders / estimated_orders)
