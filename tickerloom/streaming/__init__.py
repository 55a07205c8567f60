"""Structured Streaming jobs that keep warehouse tables up to date from live feeds.

Providers correct bars months later and restate entire histories, so no watermark could safely
finalize a key. State is therefore stored in warehouse tables, and every micro-batch is applied
idempotently: results do not depend on arrival order, batch boundaries or restarts.
"""
