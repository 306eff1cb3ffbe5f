"""Spark ML jobs: customer segments, return risk and demand forecasts."""
