"""Structured Streaming jobs over the sale-request feed and the order-line feed."""
