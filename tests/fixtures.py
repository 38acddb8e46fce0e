"""A tiny hand-made shop for exact expectations.

All rows are invented for the tests. They exercise a NULL discount, a NULL
shipping cost, a completed order without lines, two completed orders on one
day, a product repeated in an order and customers who never bought.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cartwheel.sources import schemas

AS_OF = "2024-06-30"


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


CUSTOMERS = [
    (1, " Ada ", "Ng", " ADA@Example.com ", "Peru", "Lima", d("2024-01-05"), "VIP"),
    (2, "Bo", "Li", "bo@example.com", "Peru", "Cusco", d("2024-01-20"), "New"),
    (3, "Cy", "Oz", "cy@example.com", "Kenya", "Nairobi", d("2024-02-01"), "Returning"),
    (4, "Di", "Vo", "di@example.com", "Kenya", "Kisumu", d("2024-03-01"), "New"),
    (5, "Ed", "Wu", "ed@example.com", "Norway", "Oslo", d("2024-04-01"), "New"),
]

PRODUCTS = [
    (1, "Lens cap", "Electronics", "Cameras", D("10.05"), D("6.00")),
    (2, "Pan", "Home", "Kitchen", D("20.00"), D("12.50")),
    (3, "Mat", "Sports", "Fitness", D("5.00"), D("2.00")),
    (4, "Soap", "Beauty", "Skincare", D("3.00"), D("1.00")),
]

ORDERS = [
    (1, 1, d("2024-01-10"), "completed", "paypal", D("5.00")),
    (2, 1, d("2024-01-10"), "completed", "upi", D("0.00")),
    (3, 1, d("2024-03-31"), "completed", "cod", None),
    (4, 2, d("2024-04-01"), "completed", "paypal", D("2.50")),
    (5, 3, d("2024-05-16"), "completed", "upi", D("1.00")),
    (6, 4, d("2024-06-01"), "cancelled", "cod", D("3.00")),
    (7, 2, d("2024-06-02"), "returned", "paypal", D("0.00")),
]

ITEMS = [
    (1, 1, 1, 1, D("10.05"), D("10")),
    (2, 1, 1, 1, D("10.05"), D("10")),
    (3, 1, 2, 1, D("20.00"), D("0")),
    (4, 2, 3, 2, D("5.00"), D("0")),
    (5, 3, 2, 1, D("20.00"), D("5")),
    (6, 4, 1, 2, D("10.05"), D("0")),
    (7, 4, 2, 1, D("20.00"), None),
    (8, 6, 1, 1, D("10.05"), D("0")),
    (9, 6, 2, 1, D("20.00"), D("0")),
    (10, 7, 3, 1, D("5.00"), D("0")),
]


def shop(spark):
    """customers, products, orders, items DataFrames of the tiny shop."""
    return (spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
            spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
            spark.createDataFrame(ORDERS, schemas.ORDERS),
            spark.createDataFrame(ITEMS, schemas.ORDER_ITEMS))
