"""Warehouse table definitions: names, schemas, primary keys and CSV mirror settings."""

from __future__ import annotations

from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.indicators import INDICATORS
from tickerloom.plans.proxies import PROXY_KINDS
from tickerloom.sources.landing import BAR_SCHEMA, DELIVERY_SCHEMA, SCHEMAS
from tickerloom.sources.profiles import PROFILE_FIELDS
from tickerloom.warehouse.table import TableSpec

_KEY_SCHEMA = "ticker string, date date"
_FEATURES_SCHEMA = ", ".join(
    [_KEY_SCHEMA, *[f"`{name}` double" for name in INDICATORS]]
)
_PROFILE_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in PROFILE_FIELDS)
_SYMBOLS_SCHEMA = ", ".join(f"{kind.symbol_column} string" for kind in PROXY_KINDS)

PRICES = TableSpec("prices", BAR_SCHEMA, BAR_KEY, ordered_by="date", history=True)
FEATURES = TableSpec(
    "features", _FEATURES_SCHEMA, BAR_KEY, ordered_by="date", history=True
)
TARGETS = TableSpec(
    "targets",
    f"{_KEY_SCHEMA}, future_return_5d double, future_return_20d double, target_5d int, target_20d int",
    BAR_KEY,
    mirrored=True,
    ordered_by="date",
    history=True,
)
FUNDAMENTALS = TableSpec(
    "fundamentals", f"{_KEY_SCHEMA}, market_cap double, pe_ratio double", BAR_KEY
)
ASSETS = TableSpec(
    "assets",
    f"ticker string, {_PROFILE_SCHEMA}, {_SYMBOLS_SCHEMA}, updated_at date",
    ("ticker",),
    mirrored=True,
)
MACRO = TableSpec(
    "macro",
    "date date, inflation double, interest_rate double, vix double",
    ("date",),
    mirrored=True,
)
PROXY_PRICES = {
    kind: TableSpec(
        f"{kind.name}_prices",
        f"{_KEY_SCHEMA}, close double, volume double",
        BAR_KEY,
        mirrored=True,
    )
    for kind in PROXY_KINDS
}
PROXY_FEATURES = {
    kind: TableSpec(
        f"etf_features_{kind.name}", _FEATURES_SCHEMA, BAR_KEY, mirrored=True
    )
    for kind in PROXY_KINDS
}

REFRESHED_TABLES = (
    PRICES,
    FEATURES,
    TARGETS,
    FUNDAMENTALS,
    ASSETS,
    MACRO,
    *PROXY_PRICES.values(),
    *PROXY_FEATURES.values(),
)

# Tickers tracked by the nightly refresh. The batch history records additions and removals.
WATCHLIST = TableSpec("watchlist", "ticker string", ("ticker",))
PROXY_SYMBOLS = {
    kind: TableSpec(f"{kind.name}_symbols", "ticker string", ("ticker",))
    for kind in PROXY_KINDS
}

# Ticker-to-symbol mappings per proxy kind, for loads that only have that kind's lookup table.
ASSETS_BY_KIND = {
    kind: TableSpec(
        f"{kind.name}_assets",
        f"ticker string, {kind.symbol_column} string",
        ("ticker",),
    )
    for kind in PROXY_KINDS
}

PROFILE_HISTORY = TableSpec(
    "profile_history", f"{_KEY_SCHEMA}, {_PROFILE_SCHEMA}", BAR_KEY
)

# Quarantine tables store invalid source records in full, keyed by delivery ID.
KEYLESS_BARS = TableSpec("quarantined_keyless_bars", DELIVERY_SCHEMA, ("bar_id",))
UNREADABLE_PROFILES = TableSpec(
    "quarantined_profiles", SCHEMAS["company_profiles"], ("profile_id",)
)
UNDATED_OBSERVATIONS = TableSpec(
    "quarantined_observations", SCHEMAS["macro_series"], ("obs_id",)
)
