"""The nightly refresh behind the dashboards: all business reports in one job, each stored under its name."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import MODEL_TABLES, Marketplace
from marketlens.operators import customers, operations, products, sales, sellers
from marketlens.sources.parquet import store_table
from marketlens.storage import StoredRuns, fresh_dir

REPORTS = {
    "top_products": sales.top_products,
    "revenue_by_category": sales.revenue_by_category,
    "customer_order_value": customers.customer_order_value,
    "monthly_sales_trend": sales.monthly_sales_trend,
    "customers_without_orders": customers.customers_without_orders,
    "best_category_by_state": sales.best_category_by_state,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "low_stock_alerts": operations.low_stock_alerts,
    "shipping_delays": operations.shipping_delays,
    "payment_status_share": operations.payment_status_share,
    "top_seller_success": sellers.top_seller_success,
    "product_profit_margin": products.product_profit_margin,
    "product_return_rates": products.product_return_rates,
    "inactive_sellers": sellers.inactive_sellers,
    "customer_return_segments": customers.customer_return_segments,
    "top_customers_by_state": customers.top_customers_by_state,
    "shipping_provider_revenue": operations.shipping_provider_revenue,
    "product_revenue_decline": products.product_revenue_decline,
}


def publish_reports(spark: SparkSession, source: str, target: str | None = None, concurrent_jobs: int = 4) -> DataFrame:
    """Store every report of ``REPORTS`` and return each one's number of rows.

    The tables are deduplicated once for all reports, and figures that several of them start from are summed once. The reports
    are independent jobs, of which a few run at once. They all go to one new folder of the ``StoredRuns`` at ``target``, which becomes the current one when the last is written; so
    a dashboard never sees reports of different runs, and a rerun replaces them all.
    """
    runs = StoredRuns(spark, target or fresh_dir(spark, "reports"))
    folder, m = runs.new_folder(), Marketplace.read(spark, source).stored_once(MODEL_TABLES)
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        paths = dict(zip(REPORTS, pool.map(lambda item: store_table(item[1](m), folder, item[0]), REPORTS.items())))
    runs.commit(0, folder)
    counts = [spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
              for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def _reports_sql() -> str:
    sql = {name: getattr(module, f"{name.upper()}_SQL") for module in (customers, operations, products, sales, sellers)
           for name in REPORTS if hasattr(module, f"{name.upper()}_SQL")}
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql[name]})" for name in REPORTS)


PUBLISH_REPORTS_SQL = _reports_sql()
