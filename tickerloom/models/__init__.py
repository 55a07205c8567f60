"""Spark ML and per-stock models, and the rankings and orders derived from them."""
