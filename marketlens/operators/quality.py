"""Integrity gates and business-rule checks.

Parquet enforces no keys, lengths or rules, so these jobs do the checking a database would do at write time. Each
returns the offending rows; an empty result means the check passed. All are joins, filters and aggregations, so
each scales with the table it checks: key checks deal keys out to tasks of a bounded size before counting them, reference
checks are anti joins on the key, and no check collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.model import (
    COLUMN_LIMITS,
    COMPLETED,
    DELIVERED,
    DELIVERY_STATUSES,
    FOREIGN_KEYS,
    INPROGRESS,
    MODEL_TABLES,
    ORDER_STATUSES,
    PAYMENT_PENDING,
    PAYMENT_STATUSES,
    PAYMENT_SUCCESSED,
    PRIMARY_KEYS,
    REFUNDED,
    REQUIRED_FIELDS,
    RETURNED,
    Marketplace,
    marketplace_job,
)

ROWS_PER_TASK = 2_000_000  # of narrow rows with a key, which take about 100 bytes each while they are compared


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_partitions(m: Marketplace) -> int:
    """As many as Spark shuffles into, or more where a task would get over ``ROWS_PER_TASK`` rows of the model tables."""
    rows = _union([m.raw(t).select(F.lit(1).alias("row")) for t in MODEL_TABLES]).count()
    return max(int(m.spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _chosen(number: str, values: list[str]) -> Column:
    """The value that a column numbers from 1. Rows are shuffled with the number, which is much shorter than a name."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(number))


def _key_counts(m: Marketplace) -> DataFrame:
    """(table_name, column_name, key, n): rows per key value of every model table, NULL keys included.

    The nine key columns are tagged with their table and aggregated together, so one shuffle serves all tables instead of
    one per table. Nearly all keys differ, so they are dealt out before they are counted, to tasks of a bounded size: ids
    compress so well that merging partitions by their size would give a task very many of them.
    """
    keys = _union(
        [
            m.raw(t).select(F.lit(i).alias("_table"), F.col(PRIMARY_KEYS[t]).cast("bigint").alias("key"))
            for i, t in enumerate(MODEL_TABLES, 1)
        ]
    )
    dealt = keys.repartition(row_partitions(m), "_table", "key")
    return dealt.groupBy("_table", "key").agg(F.count(F.lit(1)).alias("n")).select(
        _chosen("_table", MODEL_TABLES).alias("table_name"),
        _chosen("_table", [PRIMARY_KEYS[t] for t in MODEL_TABLES]).alias("column_name"),
        "key",
        "n",
    )


@marketplace_job
def enforce_primary_keys(m: Marketplace) -> DataFrame:
    """Key values that are NULL or held by two or more stored rows, in each of the nine model tables."""
    return _key_counts(m).where((F.col("n") > 1) | F.col("key").isNull()).select("table_name", "column_name", "key")


ENFORCE_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{PRIMARY_KEYS[t]}' AS column_name, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS key "
    f"FROM {t} GROUP BY {PRIMARY_KEYS[t]} HAVING count(*) > 1 OR {PRIMARY_KEYS[t]} IS NULL"
    for t in MODEL_TABLES
)


@marketplace_job
def enforce_foreign_keys(m: Marketplace) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key, for the eight declared references.

    References to the same parent are tagged and checked together, so each parent's keys are shuffled for one
    anti join rather than one per referencing table. They stay dealt out to tasks of a bounded size (see ``_key_counts``).
    """
    frames, partitions = [], row_partitions(m)
    for parent, parent_key in dict.fromkeys((p, k) for _, _, p, k in FOREIGN_KEYS):
        refs = _union(
            [
                m.raw(child)
                .where(F.col(column).isNotNull())
                .select(
                    F.lit(child).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(PRIMARY_KEYS[child]).cast("bigint").alias("key"),
                    F.col(column).alias("_ref"),
                )
                for child, column, p, _ in FOREIGN_KEYS
                if p == parent
            ]
        )
        keys = m.raw(parent).select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull())
        keys = keys.repartition(partitions, "_ref").distinct()
        frames.append(refs.join(keys, "_ref", "left_anti").drop("_ref"))
    return _union(frames).distinct()


ENFORCE_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST(x.{PRIMARY_KEYS[c]} AS BIGINT) AS key FROM {c} x "
    f"WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{col})"
    for c, col, p, pk in FOREIGN_KEYS
)


@marketplace_job
def enforce_column_limits(m: Marketplace) -> DataFrame:
    """Rows whose text is longer than the column's declared maximum, in Unicode characters, blanks included."""
    frames = []
    for table, column, limit in COLUMN_LIMITS:
        key = PRIMARY_KEYS[table]
        frames.append(
            m.raw(table)
            .where(F.length(column) > limit)
            .select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).cast("bigint").alias("key")
            )
        )
    return _union(frames).distinct()


ENFORCE_COLUMN_LIMITS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS key FROM {t} "
    f"WHERE length({c}) > {n}"
    for t, c, n in COLUMN_LIMITS
)


@marketplace_job
def duplicate_keys(m: Marketplace) -> DataFrame:
    """Non-NULL key values held by two or more stored rows, with how many, for each of the nine tables."""
    return (
        _key_counts(m)
        .where(F.col("key").isNotNull() & (F.col("n") > 1))
        .select("table_name", "key", F.col("n").alias("row_count"))
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS key, count(*) AS row_count FROM {t} "
    f"WHERE {PRIMARY_KEYS[t]} IS NOT NULL GROUP BY {PRIMARY_KEYS[t]} HAVING count(*) > 1"
    for t in MODEL_TABLES
)


@marketplace_job
def null_required_fields(m: Marketplace) -> DataFrame:
    """(table, key, column) for every row missing a required field; repeated rows report once."""
    frames = []
    for table, column in REQUIRED_FIELDS:
        key = PRIMARY_KEYS[table]
        frames.append(
            m.raw(table)
            .where(F.col(column).isNull())
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key"), F.lit(column).alias("column_name"))
        )
    return _union(frames).distinct()


@marketplace_job
def rows_missing_required(m: Marketplace, table: str = "shop_orders") -> DataFrame:
    """Whole distinct rows of ``table`` in which any required column is NULL."""
    columns = [c for t, c in REQUIRED_FIELDS if t == table]
    if not columns:
        return m.distinct(table).where(F.lit(False))
    return m.distinct(table).where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


NULL_REQUIRED_FIELDS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS key, '{c}' AS column_name FROM {t} "
    f"WHERE {c} IS NULL"
    for t, c in REQUIRED_FIELDS
)


def _missing_parent(m: Marketplace, child: str, column: str, parent: str) -> DataFrame:
    """Distinct child rows whose reference is NULL or matches no parent key (left anti join keeps NULLs).

    Only the rows found are deduplicated, as holding all child rows to compare them would fill a task's memory.
    """
    keys = m.raw(parent).select(column).where(F.col(column).isNotNull()).distinct()
    return m.raw(child).join(keys, column, "left_anti").select(*m.raw(child).columns).distinct()


@marketplace_job
def orders_without_customer(m: Marketplace) -> DataFrame:
    """Distinct orders whose customer is NULL or not a known customer id."""
    return _missing_parent(m, "shop_orders", "customer_id", "customers")


ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT DISTINCT o.* FROM shop_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


@marketplace_job
def orders_without_seller(m: Marketplace) -> DataFrame:
    """Distinct orders whose seller is NULL or not a known seller id."""
    return _missing_parent(m, "shop_orders", "seller_id", "sellers")


ORDERS_WITHOUT_SELLER_SQL = """
SELECT DISTINCT o.* FROM shop_orders o
WHERE o.seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = o.seller_id)
"""


@marketplace_job
def items_without_product(m: Marketplace) -> DataFrame:
    """Distinct order lines whose product is NULL or not a known product id."""
    return _missing_parent(m, "order_items", "product_id", "products")


ITEMS_WITHOUT_PRODUCT_SQL = """
SELECT DISTINCT i.* FROM order_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def _status_mismatch(m: Marketplace, order_status: str, expected_payment: str) -> DataFrame:
    """Pairs of an order row with that exact status and a payment of its order with another non-NULL status.

    Rows without a counterpart are nearly all, so they go before the others are deduplicated.
    """
    orders = m.raw("shop_orders").where(F.col("order_status") == order_status)
    payments = m.raw("payments").where(F.col("payment_status").isNotNull() & (F.col("payment_status") != expected_payment))
    matched = orders.join(payments.select("order_id"), "order_id", "left_semi").distinct()
    others = payments.join(orders.select("order_id"), "order_id", "left_semi").distinct()
    return matched.join(others, "order_id").select("order_id", "payment_id", "order_status", "payment_status")


def _status_mismatch_sql(order_status: str, expected_payment: str) -> str:
    return f"""
SELECT o.order_id, p.payment_id, o.order_status, p.payment_status
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM payments) p ON o.order_id = p.order_id
WHERE o.order_status = '{order_status}' AND p.payment_status IS NOT NULL AND p.payment_status <> '{expected_payment}'
"""


@marketplace_job
def returned_not_refunded(m: Marketplace) -> DataFrame:
    """Returned orders paired with each of their payments whose status is not Refunded."""
    return _status_mismatch(m, RETURNED, REFUNDED)


RETURNED_NOT_REFUNDED_SQL = _status_mismatch_sql(RETURNED, REFUNDED)


@marketplace_job
def completed_not_paid(m: Marketplace) -> DataFrame:
    """Completed orders paired with each of their payments whose status is not Payment Successed."""
    return _status_mismatch(m, COMPLETED, PAYMENT_SUCCESSED)


COMPLETED_NOT_PAID_SQL = _status_mismatch_sql(COMPLETED, PAYMENT_SUCCESSED)


@marketplace_job
def inprogress_not_pending(m: Marketplace) -> DataFrame:
    """In-progress orders paired with each of their payments whose status is not Payment Pending."""
    return _status_mismatch(m, INPROGRESS, PAYMENT_PENDING)


INPROGRESS_NOT_PENDING_SQL = _status_mismatch_sql(INPROGRESS, PAYMENT_PENDING)


@marketplace_job
def returned_without_date(m: Marketplace) -> DataFrame:
    """Distinct shipments marked exactly Returned that have no return date."""
    return m.shipping.where((F.col("delivery_status") == RETURNED) & F.col("return_date").isNull())


RETURNED_WITHOUT_DATE_SQL = """
SELECT DISTINCT * FROM shipping WHERE delivery_status = 'Returned' AND return_date IS NULL
"""


@marketplace_job
def delivered_with_return_date(m: Marketplace) -> DataFrame:
    """Distinct shipments marked exactly Delivered that nevertheless carry a return date."""
    return m.shipping.where((F.col("delivery_status") == DELIVERED) & F.col("return_date").isNotNull())


DELIVERED_WITH_RETURN_DATE_SQL = """
SELECT DISTINCT * FROM shipping WHERE delivery_status = 'Delivered' AND return_date IS NOT NULL
"""


@marketplace_job
def price_not_above_cost(m: Marketplace) -> DataFrame:
    """Distinct products whose list price is at most their unit cost (NULLs never violate)."""
    return m.products.where(F.col("price") <= F.col("cogs"))


PRICE_NOT_ABOVE_COST_SQL = """
SELECT DISTINCT * FROM products WHERE price <= cogs
"""


@marketplace_job
def payments_with_status(m: Marketplace, status: str = REFUNDED) -> DataFrame:
    """Distinct payment rows whose status equals ``status`` exactly."""
    return m.payments.where(F.col("payment_status") == status)


REFUNDED_PAYMENTS_SQL = """
SELECT DISTINCT * FROM payments WHERE payment_status = 'Refunded'
"""


@marketplace_job
def orders_without_payment(m: Marketplace) -> DataFrame:
    """Order ids with no payment record at all, whatever their status."""
    paid = m.raw("payments").select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return m.raw("shop_orders").select("order_id").distinct().join(paid, "order_id", "left_anti")


ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT DISTINCT o.order_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
"""


@marketplace_job
def out_of_order_dates(m: Marketplace) -> DataFrame:
    """Payments or shipments dated before their order, and returns dated before their shipment.

    "Before some order row" is "before the latest order date of the id", so orders are reduced to one row per id
    before the join and the join never multiplies rows.
    """
    latest = m.raw("shop_orders").groupBy("order_id").agg(F.max("order_date").alias("_latest"))
    pay = (
        m.raw("payments")
        .select("payment_id", "order_id", "payment_date")
        .join(latest, "order_id")
        .where(F.col("payment_date") < F.col("_latest"))
        .select(F.lit("payment_before_order").alias("rule"), F.col("payment_id").alias("key"), "order_id")
    )
    ships = m.raw("shipping").select("shipping_id", "order_id", "shipping_date", "return_date")
    ship = (
        ships.join(latest, "order_id")
        .where(F.col("shipping_date") < F.col("_latest"))
        .select(F.lit("shipment_before_order").alias("rule"), F.col("shipping_id").alias("key"), "order_id")
    )
    ret = ships.where(F.col("return_date") < F.col("shipping_date")).select(
        F.lit("return_before_shipment").alias("rule"), F.col("shipping_id").alias("key"), "order_id"
    )
    return pay.unionByName(ship).unionByName(ret).distinct()


OUT_OF_ORDER_DATES_SQL = """
SELECT DISTINCT 'payment_before_order' AS rule, p.payment_id AS key, p.order_id
FROM payments p JOIN shop_orders o ON o.order_id = p.order_id WHERE p.payment_date < o.order_date
UNION
SELECT DISTINCT 'shipment_before_order', s.shipping_id, s.order_id
FROM shipping s JOIN shop_orders o ON o.order_id = s.order_id WHERE s.shipping_date < o.order_date
UNION
SELECT DISTINCT 'return_before_shipment', s.shipping_id, s.order_id FROM shipping s WHERE s.return_date < s.shipping_date
"""

# Status columns and their known values, as stored.
STATUS_COLUMNS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("shop_orders", "order_status", ORDER_STATUSES),
    ("payments", "payment_status", PAYMENT_STATUSES),
    ("shipping", "delivery_status", DELIVERY_STATUSES),
)


def _folded(c: Column) -> Column:
    """Lower case with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def canonical_status(value: Column, known: tuple[str, ...]) -> Column:
    """The known status that a value equals after trimming white space and ignoring case, or NULL."""
    return F.coalesce(*(F.when(_folded(value) == status.lower(), F.lit(status)) for status in known))


@marketplace_job
def status_variants(m: Marketplace) -> DataFrame:
    """Stored status values that equal a known value only after trimming white space and ignoring case.

    The three status columns are tagged and counted in one aggregation (one shuffle, map-side combined).
    """
    values = _union(
        [
            m.raw(table)
            .where(F.col(column).isNotNull() & ~F.col(column).isin(*known))
            .select(F.lit(column).alias("column_name"), F.col(column).alias("value"))
            for table, column, known in STATUS_COLUMNS
        ]
    )
    canonical = F.coalesce(
        *(F.when(F.col("column_name") == column, canonical_status(F.col("value"), known)) for _, column, known in STATUS_COLUMNS)
    )
    return (
        values.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("canonical_value", canonical)
        .where(F.col("canonical_value").isNotNull())
        .select("column_name", "value", "canonical_value", "row_count")
    )


def _status_variants_sql() -> str:
    parts = []
    for table, column, known in STATUS_COLUMNS:
        known_list = ", ".join(f"'{k}'" for k in known)
        cases = " ".join(
            f"WHEN lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) = '{k.lower()}' THEN '{k}'" for k in known
        )
        parts.append(
            f"SELECT * FROM (SELECT '{column}' AS column_name, {column} AS value, CASE {cases} END AS canonical_value, "
            f"count(*) AS row_count FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({known_list}) "
            f"GROUP BY {column}) WHERE canonical_value IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


STATUS_VARIANTS_SQL = _status_variants_sql()
