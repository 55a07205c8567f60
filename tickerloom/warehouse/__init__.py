"""Parquet tables with key constraints, their CSV mirrors, and exports, under one root folder."""
