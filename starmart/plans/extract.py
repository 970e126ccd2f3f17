"""Denormalize the valid source into one wide row per order line.

Join order follows the sizes: products are first completed with their category (a fixed-size
table) and supplier, orders with their customer, employee and shipper (the latter two fixed),
and only then are the two sides joined to the lines, the largest table. The lines therefore
take part in two shuffle joins at most, one on ``order_id`` and one on ``product_id``; adaptive
execution broadcasts a side that turns out small and splits hot keys (a product on a tenth of
all lines) across tasks.

A valid line has exactly one row in each table it refers to, so a table none of whose columns is asked for can be
left out without changing the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = [
    "order_id", "product_id", "price_per_unit", "quantity", "discount", "order_date",
    "shipped_date", "freight_cost", "customer_id", "customer_name", "customer_city",
    "customer_country", "personnel_id", "first_name", "last_name", "shipper_id", "shipper_name",
    "product", "category_id", "category_name", "supplier_id", "supplier_name", "supplier_city",
    "supplier_country",
]


#: Columns of the lines themselves, and of each table that is joined on a key: table, key, and its columns by their name here.
OWN_COLUMNS = ("order_id", "product_id", "price_per_unit", "quantity", "discount")
ORDER_COLUMNS = ("order_date", "shipped_date", "freight_cost", "customer_id", "personnel_id", "shipper_id")
PRODUCT_COLUMNS = ("product", "category_id", "supplier_id")
PRODUCT_SIDE = (
    ("src_category", "category_id", {"category_name": "category_name"}),
    ("src_supplier", "supplier_id", {"supplier_name": "company_name", "supplier_city": "city", "supplier_country": "country"}),
)
ORDER_SIDE = (
    ("src_customer", "customer_id", {"customer_name": "company_name", "customer_city": "city", "customer_country": "country"}),
    ("src_personnel", "personnel_id", {"first_name": "first_name", "last_name": "last_name"}),
    ("src_shipper", "shipper_id", {"shipper_name": "company_name"}),
)


def _completed(valid: dict[str, DataFrame], table: str, key: str, own: tuple[str, ...], side: tuple, asked: set[str]) -> DataFrame | None:
    """The rows of ``table`` with the columns asked for, its own and those of the tables it refers to; None if there is none."""
    rows, wanted = valid[table], [c for c in own if c in asked]
    for parent, parent_key, columns in side:
        names = [c for c in columns if c in asked]
        if names:
            rows = rows.join(valid[parent].select(F.col(parent_key).alias("_parent"), *[F.col(columns[c]).alias(f"_{c}") for c in names]),
                             F.col(parent_key) == F.col("_parent")).drop("_parent")
            wanted += [F.col(f"_{c}").alias(c) for c in names]
    return rows.select(key, *wanted) if wanted else None


def with_products(lines: DataFrame, valid: dict[str, DataFrame]) -> DataFrame:
    """``lines`` with the attributes of their product, its category and its supplier."""
    return lines.join(_completed(valid, "src_product", "product_id", PRODUCT_COLUMNS, PRODUCT_SIDE, set(LINE_COLUMNS)), "product_id")


def extract_orders(valid: dict[str, DataFrame]) -> DataFrame:
    """One row per valid order that has a valid line, with its own columns only."""
    sold = valid["src_order_details"].select("order_id").distinct()
    return valid["src_order"].select("order_id", *ORDER_COLUMNS).join(sold, "order_id", "left_semi")


def extract_members(valid: dict[str, DataFrame], orders: DataFrame, table: str) -> DataFrame:
    """The customers, employees or shippers that any of ``orders`` refers to, with their columns named as in the order lines."""
    key, columns = next((key, columns) for name, key, columns in ORDER_SIDE if name == table)
    return valid[table].join(orders.select(key).distinct(), key, "left_semi").select(key, *[F.col(c).alias(n) for n, c in columns.items()])


def extract_order_lines(valid: dict[str, DataFrame], *columns: str) -> DataFrame:
    """One row per valid line with the ``columns`` asked for (all 24 if none is named), of the line and its order, customer,
    employee, shipper, product, category and supplier. Only tables that hold one of them are read. City and
    country are the customer's and the supplier's, never the ship-to address of the order."""
    names = columns or LINE_COLUMNS
    asked = set(names)
    lines = valid["src_order_details"].select(*OWN_COLUMNS)
    orders = _completed(valid, "src_order", "order_id", ORDER_COLUMNS, ORDER_SIDE, asked)
    products = _completed(valid, "src_product", "product_id", PRODUCT_COLUMNS, PRODUCT_SIDE, asked)
    if orders is not None:
        lines = lines.join(orders, "order_id")
    if products is not None:
        lines = lines.join(products, "product_id")
    return lines.select(*names)
