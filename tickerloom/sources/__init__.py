"""Readers for provider data: landing tables, CSV downloads and JSON documents."""
