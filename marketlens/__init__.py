"""marketlens: marketplace analytics on Spark.

Loads and validates a ten-table commerce model (catalog, customers, orders with their lines, payments, shipments,
inventory and a feed of sale requests), reports on sales, customers, sellers, products and operations, and posts
batches or streams of sale requests against inventory, all with Spark's DataFrame and Structured Streaming APIs.
"""

from marketlens.model import Marketplace, read_table

__all__ = ["Marketplace", "read_table"]
