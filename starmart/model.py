"""Declarative model of the order-entry source and the sales star schema.

Every job in the package reads its table layout, keys, references and value rules from the
specs in this module, so the rules live in one place and the checks, the loader and the
reports cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampType()
MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    optional: frozenset[str] = frozenset()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Tables whose extracts deliver versions of a row; the newest delivery per key is current.
    versioned: bool = False
    # Fixed-size reference tables: their keys can be numbered in one task.
    bounded: bool = False
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


# Columns that may be null anywhere in the source model; every other column is required.
OPTIONAL_COLUMNS = frozenset(
    {"phone", "fax", "date_of_birth", "hire_date", "phone_work", "comment", "supervisor_id"}
)

_ADDRESS = (("address", STR), ("city", STR), ("region", STR), ("postal_code", STR), ("country", STR))

SOURCE: dict[str, TableSpec] = {}


def _source(spec: TableSpec) -> TableSpec:
    SOURCE[spec.name] = spec
    return spec


_source(TableSpec(
    "src_category",
    _schema(("category_id", LONG), ("category_name", STR), ("description", STR)),
    key=("category_id",), bounded=True,
))
_source(TableSpec(
    "src_shipper",
    _schema(("shipper_id", LONG), ("company_name", STR)),
    key=("shipper_id",), bounded=True,
))
_source(TableSpec(
    "src_personnel",
    _schema(
        ("personnel_id", LONG), ("last_name", STR), ("first_name", STR), ("position", STR),
        ("date_of_birth", DATE), ("hire_date", DATE), *_ADDRESS,
        ("phone", STR), ("phone_work", STR), ("comment", STR), ("supervisor_id", LONG),
    ),
    key=("personnel_id",), optional=OPTIONAL_COLUMNS, bounded=True,
))
_source(TableSpec(
    "src_supplier",
    _schema(
        ("supplier_id", LONG), ("company_name", STR), ("contact_person", STR), ("position", STR),
        *_ADDRESS, ("phone", STR), ("fax", STR),
    ),
    key=("supplier_id",), optional=OPTIONAL_COLUMNS,
))
_source(TableSpec(
    "src_product",
    _schema(
        ("product_id", LONG), ("supplier_id", LONG), ("category_id", LONG), ("product", STR),
        ("unit", STR), ("unit_price", INT), ("stock_quantity", INT), ("stock_unit", STR),
        ("minimum_quantity", INT), ("discontinued", BOOL),
    ),
    key=("product_id",),
    foreign_keys=(
        ForeignKey("supplier_id", "src_supplier", "supplier_id"),
        ForeignKey("category_id", "src_category", "category_id"),
    ),
    defaults={"discontinued": False},
))
_source(TableSpec(
    "src_customer",
    _schema(
        ("customer_id", LONG), ("company_name", STR), ("contact_person", STR), ("position", STR),
        *_ADDRESS, ("phone", STR), ("fax", STR), ("ingested_at", TS),
    ),
    key=("customer_id",), optional=OPTIONAL_COLUMNS, versioned=True,
))
_source(TableSpec(
    "src_order",
    _schema(
        ("order_id", LONG), ("customer_id", LONG), ("personnel_id", LONG), ("receiver", STR),
        *_ADDRESS, ("shipper_id", LONG), ("order_date", DATE), ("required_date", DATE),
        ("shipped_date", DATE), ("freight_cost", INT), ("ingested_at", TS),
    ),
    key=("order_id",), versioned=True,
    foreign_keys=(
        ForeignKey("customer_id", "src_customer", "customer_id"),
        ForeignKey("personnel_id", "src_personnel", "personnel_id"),
        ForeignKey("shipper_id", "src_shipper", "shipper_id"),
    ),
))
_source(TableSpec(
    "src_order_details",
    _schema(
        ("order_id", LONG), ("product_id", LONG), ("price_per_unit", INT), ("quantity", INT),
        ("discount", INT), ("ingested_at", TS),
    ),
    key=("order_id", "product_id"), versioned=True,
    foreign_keys=(
        ForeignKey("order_id", "src_order", "order_id"),
        ForeignKey("product_id", "src_product", "product_id"),
    ),
    defaults={"discount": 0},
))

# Parents first: the order in which rejection cascades from referenced to referencing rows.
SOURCE_ORDER = (
    "src_category", "src_shipper", "src_personnel", "src_supplier", "src_customer",
    "src_product", "src_order", "src_order_details",
)

# Value rules of the source model: (table, column, lowest allowed, highest allowed).
RANGE_RULES = (
    ("src_order", "freight_cost", 0, None),
    ("src_order_details", "price_per_unit", 1, None),
    ("src_order_details", "quantity", 1, None),
    ("src_order_details", "discount", 0, 100),
)

# Dates that must not lie before the order date.
DATE_ORDER_RULES = (("src_order", "order_date", ("required_date", "shipped_date")),)

# The employee hierarchy: a nullable reference of src_personnel to itself.
SELF_REFERENCE = ("src_personnel", "supervisor_id", "personnel_id")


# ---------------------------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class DimensionSpec:
    name: str
    schema: T.StructType
    # Source key first, then the attributes; together they identify a member.
    attributes: tuple[str, ...]
    bounded: bool = False


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_product": _schema(
        ("id", LONG), ("product_id", LONG), ("name", STR), ("order_id", LONG),
        ("supplier_id", LONG), ("supplier", STR), ("city", STR), ("country", STR),
        ("quantity", INT), ("category_id", LONG), ("category", STR),
    ),
    "dim_customer": _schema(
        ("id", LONG), ("customer_id", LONG), ("name", STR), ("city", STR), ("country", STR),
    ),
    "dim_personnel": _schema(
        ("id", LONG), ("personnel_id", LONG), ("last_name", STR), ("first_name", STR),
    ),
    "dim_shipper": _schema(("id", LONG), ("shipper_id", LONG), ("name", STR)),
    "dim_time": _schema(("id", LONG), ("month", INT), ("quarter", INT), ("year", INT)),
    "fact_turnover": _schema(
        ("id", LONG), ("product_id", LONG), ("customer_id", LONG), ("personnel_id", LONG),
        ("shipper_id", LONG), ("time_id", LONG), ("turnover", MONEY),
    ),
    "fact_freight_cost": _schema(
        ("id", LONG), ("order_id", LONG), ("customer_id", LONG), ("personnel_id", LONG),
        ("shipper_id", LONG), ("time_id", LONG), ("freight_cost", MONEY),
    ),
}

DIMENSIONS: dict[str, DimensionSpec] = {
    "dim_product": DimensionSpec(
        "dim_product", WAREHOUSE_SCHEMAS["dim_product"],
        ("order_id", "product_id", "name", "supplier_id", "supplier", "city", "country",
         "quantity", "category_id", "category"),
    ),
    "dim_customer": DimensionSpec(
        "dim_customer", WAREHOUSE_SCHEMAS["dim_customer"], ("customer_id", "name", "city", "country"),
    ),
    "dim_personnel": DimensionSpec(
        "dim_personnel", WAREHOUSE_SCHEMAS["dim_personnel"],
        ("personnel_id", "last_name", "first_name"), bounded=True,
    ),
    "dim_shipper": DimensionSpec(
        "dim_shipper", WAREHOUSE_SCHEMAS["dim_shipper"], ("shipper_id", "name"), bounded=True,
    ),
    "dim_time": DimensionSpec(
        "dim_time", WAREHOUSE_SCHEMAS["dim_time"], ("year", "month", "quarter"), bounded=True,
    ),
}

# Surrogate references of the facts: (fact, column, dimension).
WAREHOUSE_FOREIGN_KEYS = (
    ("fact_turnover", "product_id", "dim_product"),
    ("fact_turnover", "customer_id", "dim_customer"),
    ("fact_turnover", "personnel_id", "dim_personnel"),
    ("fact_turnover", "shipper_id", "dim_shipper"),
    ("fact_turnover", "time_id", "dim_time"),
    ("fact_freight_cost", "customer_id", "dim_customer"),
    ("fact_freight_cost", "personnel_id", "dim_personnel"),
    ("fact_freight_cost", "shipper_id", "dim_shipper"),
    ("fact_freight_cost", "time_id", "dim_time"),
)

WAREHOUSE_TABLES = (
    "dim_product", "dim_customer", "dim_personnel", "dim_shipper", "dim_time",
    "fact_turnover", "fact_freight_cost",
)

FACT_MEASURES = {"fact_turnover": "turnover", "fact_freight_cost": "freight_cost"}


def dependents(table: str) -> list[str]:
    """Tables whose rows reference ``table`` directly or through other tables."""
    found: list[str] = []
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        for child, _, dim in WAREHOUSE_FOREIGN_KEYS:
            if dim == parent and child not in found:
                found.append(child)
                frontier.append(child)
    return found
