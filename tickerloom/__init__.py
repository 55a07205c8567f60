"""Tickerloom turns landed stock-market feeds into a warehouse, training tables and reports."""

__version__ = "0.1.0"
