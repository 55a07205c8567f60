"""Read-only stock, sector and company analytics over the landed feeds."""
