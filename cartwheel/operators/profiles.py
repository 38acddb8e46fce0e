"""Customer profiles that combine the marts, RFM segment, value and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel import DEFAULT_AS_OF
from cartwheel.operators.churn import churn_status
from cartwheel.functions.lineage import checkpoint
from cartwheel.operators.marts import customer_clv, customer_rfm, dim_customers_from_fct, fct_orders


def customer_360(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: mart totals, RFM segment, estimated annual value
    and churn status. The definitions differ on purpose (marts count
    completed orders without lines and use cent-rounded lines) and are not
    reconciled. All parts are keyed by customer_id, so the joins are one to one.
    The order fact feeds three parts, so it is built once and checkpointed."""
    fct = checkpoint(fct_orders(orders, items))
    dim = dim_customers_from_fct(customers, fct, as_of) \
        .select("customer_id", "email", "country", "total_orders", "lifetime_revenue", "days_since_last_order")
    rfm = customer_rfm(fct, as_of).select("customer_id", "rfm_segment")
    clv = customer_clv(fct).select("customer_id", "estimated_annual_clv")
    churn = churn_status(customers, orders, as_of).select("customer_id", "churn_status")
    return (dim.join(rfm, "customer_id", "left").join(clv, "customer_id", "left")
            .join(churn, "customer_id", "left")
            .select("customer_id", "email", "country", "total_orders", "lifetime_revenue",
                    "days_since_last_order", "rfm_segment", "estimated_annual_clv", "churn_status"))
