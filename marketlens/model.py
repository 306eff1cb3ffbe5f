"""The marketplace data model: declared schemas, keys, limits, statuses and the table bundle.

Every job in the library reads its inputs through :class:`Marketplace`, which pairs each table name with a
lazily read DataFrame. Tables are read with their declared schema and checked against it, so a file whose
columns or types drifted fails at read time instead of being coerced silently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.storage import write_bucketed, write_once

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "category": _schema(("category_id", _LONG), ("category_name", _STR)),
    "sellers": _schema(("seller_id", _LONG), ("seller_name", _STR), ("origin", _STR)),
    "products": _schema(
        ("product_id", _LONG), ("product_name", _STR), ("price", _MONEY), ("cogs", _MONEY), ("category_id", _LONG)
    ),
    "inventory": _schema(
        ("inventory_id", _LONG), ("product_id", _LONG), ("stock", _INT), ("warehouse_id", _INT),
        ("last_stock_date", _DATE),
    ),
    "customers": _schema(("customer_id", _LONG), ("first_name", _STR), ("last_name", _STR), ("state", _STR)),
    "shop_orders": _schema(
        ("order_id", _LONG), ("order_date", _DATE), ("customer_id", _LONG), ("seller_id", _LONG),
        ("order_status", _STR),
    ),
    "order_items": _schema(
        ("order_item_id", _LONG), ("order_id", _LONG), ("product_id", _LONG), ("quantity", _INT),
        ("price_per_unit", _MONEY),
    ),
    "payments": _schema(("payment_id", _LONG), ("order_id", _LONG), ("payment_date", _DATE), ("payment_status", _STR)),
    "shipping": _schema(
        ("shipping_id", _LONG), ("order_id", _LONG), ("shipping_date", _DATE), ("return_date", _DATE),
        ("shipping_providers", _STR), ("delivery_status", _STR),
    ),
    "sale_requests": _schema(
        ("seq", _LONG), ("requested_at", T.TimestampType()), ("order_id", _LONG), ("customer_id", _LONG),
        ("seller_id", _LONG), ("order_item_id", _LONG), ("product_id", _LONG), ("quantity", _INT),
    ),
    "deliveries": _schema(("shipping_id", _LONG), ("delivery_date", _DATE)),
}
SCHEMAS["flash_requests"] = SCHEMAS["sale_requests"]

# The nine tables of the commerce model, parents first; sale_requests is the incoming feed.
MODEL_TABLES: tuple[str, ...] = (
    "category", "customers", "sellers", "products", "shop_orders", "order_items", "payments", "shipping", "inventory",
)
ALL_TABLES: tuple[str, ...] = (
    "category", "sellers", "products", "inventory", "customers", "shop_orders", "order_items", "payments", "shipping",
    "sale_requests",
)

# Primary key of each table: always its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Declared foreign keys: (child table, reference column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "category", "category_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_orders", "seller_id", "sellers", "seller_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipping", "order_id", "shop_orders", "order_id"),
    ("inventory", "product_id", "products", "product_id"),
)

# Declared maximum text lengths in characters: (table, column, limit).
COLUMN_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("category", "category_name", 100),
    ("customers", "first_name", 20),
    ("customers", "last_name", 20),
    ("customers", "state", 20),
    ("sellers", "seller_name", 25),
    ("sellers", "origin", 10),
    ("products", "product_name", 50),
    ("shop_orders", "order_status", 15),
    ("payments", "payment_status", 20),
    ("shipping", "shipping_providers", 15),
    ("shipping", "delivery_status", 15),
)

# Columns that must not be NULL beyond the key: (table, column).
REQUIRED_FIELDS: tuple[tuple[str, str], ...] = (
    ("customers", "first_name"),
    ("sellers", "seller_name"),
    ("products", "product_name"),
    ("shop_orders", "order_date"),
    ("shop_orders", "order_status"),
    ("order_items", "quantity"),
    ("order_items", "price_per_unit"),
    ("payments", "payment_status"),
    ("shipping", "shipping_providers"),
    ("shipping", "delivery_status"),
    ("inventory", "stock"),
)

# Known status values, spelled as stored ("Successed" is the stored spelling).
ORDER_STATUSES = ("Completed", "Returned", "Cancelled", "Inprogress")
PAYMENT_STATUSES = ("Payment Successed", "Refunded", "Payment Pending", "Payment Failed")
DELIVERY_STATUSES = ("Delivered", "Returned", "Shipped")

COMPLETED, RETURNED, CANCELLED, INPROGRESS = ORDER_STATUSES
PAYMENT_SUCCESSED, REFUNDED, PAYMENT_PENDING, PAYMENT_FAILED = PAYMENT_STATUSES
DELIVERED, SHIPPED = "Delivered", "Shipped"


# Columns a load adds after the declared ones: (name, type) per table.
DERIVED_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "order_items": (("total_sales", T.DecimalType(21, 2)),),
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared column names and types."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the declared names and types of ``name``.

    A table stored by a load may also end with its derived columns (see ``DERIVED_COLUMNS``); they are dropped,
    so every job sees the declared columns only.
    """
    declared = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    found = [(f.name, f.dataType) for f in df.schema.fields]
    if found == declared:
        return df
    if found == declared + list(DERIVED_COLUMNS.get(name, ())):
        return df.select(*SCHEMAS[name].fieldNames())
    raise SchemaMismatch(f"table {name}: expected {declared}, found {found}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``{path}/{name}.parquet`` (a file or a folder) and check its schema."""
    return check_schema(name, spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet"))


class Marketplace:
    """The table bundle: raw tables as stored, plus their exact-row-deduplicated forms.

    Repeated rows are data-entry noise, so reports count each distinct row once. ``distinct(name)`` returns the
    same DataFrame object on every call, so a job that uses one table in several branches plans one
    deduplication; Spark's exchange reuse then shares its shuffle across the branches.
    """

    def __init__(self, tables: Mapping[str, DataFrame], *, spark: SparkSession | None = None, path: str | None = None):
        self._raw = dict(tables)
        self._distinct: dict[str, DataFrame] = {}
        self._shared: dict[str, DataFrame] | None = None
        self._spark = spark
        self._path = path

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Marketplace:
        """A bundle over ``{path}/{name}.parquet``; each table is read, and its schema checked, on first use."""
        return cls({}, spark=spark, path=path)

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._raw.values())).sparkSession

    def names(self) -> list[str]:
        return list(self._raw) if self._path is None else list(ALL_TABLES)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self._path is None:
                raise KeyError(name)
            self._raw[name] = read_table(self._spark, self._path, name)
        return self._raw[name]

    def distinct(self, name: str) -> DataFrame:
        """The table with exact repeated rows removed.

        Every column is a grouping key, so a filter on any column is still pushed below the deduplication into
        the Parquet scan, and a layout bucketed by order id satisfies the grouping without a shuffle.
        """
        if name not in self._distinct:
            self._distinct[name] = self.raw(name).distinct()
        return self._distinct[name]

    def with_table(self, name: str, df: DataFrame) -> Marketplace:
        """A new bundle with one table replaced."""
        tables = {n: self.raw(n) for n in self.names()}
        tables[name] = df
        return Marketplace(tables)

    def stored_once(self, names: tuple[str, ...]) -> Marketplace:
        """A bundle whose tables are deduplicated and stored now, for a job that reads them in many reports.

        Tables with an order id are bucketed by it, so that only this job shuffles them and not every report that joins them.
        """
        by_order = {name for name in names if "order_id" in SCHEMAS[name].fieldNames()}
        bundle = Marketplace({
            name: write_bucketed(self.raw(name), name, "order_id") if name in by_order else write_once(self.distinct(name), name)
            for name in names
        })
        bundle._distinct = dict(bundle._raw)
        bundle._shared, bundle._lock = {}, RLock()
        return bundle

    def shared(self, name: str, build: Callable[[], DataFrame], key: str | None = None) -> DataFrame:
        """Figures that several reports start from, as ``build`` returns them.

        A bundle of ``stored_once`` computes them for the first report that asks and stores them for the others, in buckets if
        a unique ``key`` is named that reports join them on. Reports may ask from several threads.
        """
        if self._shared is None:
            return build()
        with self._lock:
            if name not in self._shared:
                self._shared[name] = write_bucketed(build(), name, key) if key else write_once(build(), name)
            return self._shared[name]

    # Shorthands for the deduplicated tables most reports start from.
    @property
    def orders(self) -> DataFrame:
        return self.distinct("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.distinct("order_items")

    @property
    def customers(self) -> DataFrame:
        return self.distinct("customers")

    @property
    def products(self) -> DataFrame:
        return self.distinct("products")

    @property
    def sellers(self) -> DataFrame:
        return self.distinct("sellers")

    @property
    def category(self) -> DataFrame:
        return self.distinct("category")

    @property
    def payments(self) -> DataFrame:
        return self.distinct("payments")

    @property
    def shipping(self) -> DataFrame:
        return self.distinct("shipping")

    @property
    def inventory(self) -> DataFrame:
        return self.distinct("inventory")

    @property
    def requests(self) -> DataFrame:
        return self.distinct("sale_requests")


# Every report and check, by function name, for the command line (``python -m marketlens``).
JOBS: dict = {}


def marketplace_job(func):
    """Let a job take either a :class:`Marketplace` or ``(spark, path)`` as its first arguments.

    ``top_products(m)`` and ``top_products(spark, "/data/market")`` are then the same call; keyword
    parameters pass through unchanged. The job is also listed in ``JOBS`` under its name.
    """

    @wraps(func)
    def wrapper(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            path, *rest = args
            return func(Marketplace.read(source, path), *rest, **kwargs)
        return func(source, *args, **kwargs)

    JOBS[func.__name__] = wrapper
    return wrapper
