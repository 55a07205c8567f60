"""Proxies: the sector ETF, industry ETF and country index used as a company's benchmarks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from tickerloom.functions.text import trim_to_null
from tickerloom.operators.skew import is_broadcastable
from tickerloom.periods import Period
from tickerloom.plans.bars import BAR_KEY, get_current_bars, ticker_date_window
from tickerloom.plans.indicators import features
from tickerloom.session import checkpointed


@dataclass(frozen=True)
class ProxyKind:
    """A proxy type that maps ``profile_column`` to ``symbol_column`` via the ``lookup`` table."""

    name: str
    profile_column: str
    lookup: str
    symbol_column: str


SECTOR = ProxyKind("sector", "market_sector", "sector_dim", "sector_etf")
INDUSTRY = ProxyKind("industry", "industry", "industry_dim", "industry_etf")
MARKET = ProxyKind("market", "market_country", "market_dim", "market_index")
PROXY_KINDS = (SECTOR, INDUSTRY, MARKET)

# Forward-fill proxy rows for at most this many calendar days, to cover market holidays.
MAX_FORWARD_FILL_DAYS = 7


def get_proxy_kind(name: str) -> ProxyKind:
    """Return the proxy kind with the given name, or raise ``ValueError`` if it is unknown."""
    kinds = {kind.name: kind for kind in PROXY_KINDS}
    if name not in kinds:
        raise ValueError(f"unknown proxy kind {name!r}; choose from {', '.join(kinds)}")
    return kinds[name]


def union_proxy_kinds(
    build_df: Callable[[ProxyKind], DataFrame], kinds: Iterable[ProxyKind] = PROXY_KINDS
) -> DataFrame:
    """Union the DataFrames built for each kind, tagged with a leading ``kind`` column."""
    tagged = [
        build_df(kind).select(lit(kind.name).alias("kind"), "*") for kind in kinds
    ]
    return reduce(DataFrame.unionByName, tagged)


def resolve_lookup(lookup_df: DataFrame) -> DataFrame:
    """Deduplicate (line number, name, symbol) lookup rows to one ``symbol`` per ``name``.

    The first row for each name is kept, even if its symbol is blank. Symbols are trimmed so they
    match bar tickers; names are unchanged. The ``lines`` column holds the row count per name.
    """
    return (
        lookup_df.toDF("line_no", "name", "symbol")
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(min_by("symbol", "line_no").alias("symbol"), count("*").alias("lines"))
        .withColumn("symbol", trim_to_null("symbol"))
    )


def add_proxy_symbol(
    companies: DataFrame, kind: ProxyKind, lookup_df: DataFrame
) -> DataFrame:
    """Add the symbol column for ``kind``; it is null where the lookup has no symbol."""
    symbols = resolve_lookup(lookup_df).select(
        col("name").alias(kind.profile_column), col("symbol").alias(kind.symbol_column)
    )
    joined = companies.join(symbols, kind.profile_column, "left")
    return joined.select(*companies.columns, kind.symbol_column)


def unpivot_proxy_mappings(assets: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one row per company and ``kind``, with the lookup ``name`` and its ``symbol``."""
    mappings = [
        struct(
            lit(kind.name).alias("kind"),
            col(kind.profile_column).alias("name"),
            col(kind.symbol_column).alias("symbol"),
        )
        for kind in PROXY_KINDS
    ]
    return assets.select(*passthrough_columns, inline(array(*mappings)))


def get_used_proxy_symbols(assets: DataFrame, kind: ProxyKind) -> DataFrame:
    """Return the distinct symbols of ``kind`` that any company maps to, as ``ticker``."""
    return assets.select(col(kind.symbol_column).alias("ticker")).dropna().distinct()


def proxy_prices(
    deliveries: DataFrame, assets: DataFrame, kind: ProxyKind, period: Period
) -> DataFrame:
    """Return close and volume for the proxies in use."""
    return get_current_bars(
        deliveries, get_used_proxy_symbols(assets, kind), period, ("close", "volume")
    )


def proxy_indicators(
    deliveries: DataFrame, assets: DataFrame, kind: ProxyKind, period: Period
) -> DataFrame:
    """Compute features for the proxies in use. Lookback windows exclude bars before the period."""
    return features(
        get_current_bars(deliveries, get_used_proxy_symbols(assets, kind), period)
    )


def join_market_index(
    stocks: DataFrame, indices: DataFrame, assets: DataFrame
) -> DataFrame:
    """Inner join each stock row to its ``market_index`` row for the same date.

    Both sides are keyed by ticker and date, and their other column names must not overlap.
    """
    mapped_stocks = stocks.join(assets.select("ticker", MARKET.symbol_column), "ticker")
    renamed_indices = indices.withColumnRenamed("ticker", MARKET.symbol_column)
    return mapped_stocks.join(renamed_indices, [MARKET.symbol_column, "date"])


def join_proxy_values(
    stock_df: DataFrame, assets: DataFrame, proxy_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each stock row to its three proxy symbols and their values on the exact same date.

    A column ``x`` of ``proxy_df`` becomes ``sector_x``, ``industry_x`` and ``market_x``.
    With ``how="inner"``, stocks missing from ``assets`` are dropped.

    ``proxy_df`` is checkpointed, and broadcast if small enough. Otherwise the proxy values are
    pre-joined for each symbol combination in use, so adding them shuffles the stock rows once.
    """
    symbol_columns = [kind.symbol_column for kind in PROXY_KINDS]
    mapped_stocks = stock_df.join(
        assets.select("ticker", *symbol_columns), "ticker", how
    )
    proxy_df = checkpointed(proxy_df)
    if is_broadcastable(proxy_df):
        return _join_each_proxy_kind(mapped_stocks, broadcast(proxy_df))
    combo_tickers = (
        assets.select(*symbol_columns)
        .distinct()
        .withColumn("ticker", explode(array(*symbol_columns)))
    )
    combo_dates = (
        combo_tickers.join(proxy_df, "ticker")
        .select(*symbol_columns, "date")
        .distinct()
    )
    combo_key = struct(*symbol_columns).alias("trio")
    combo_values = (
        _join_each_proxy_kind(combo_dates, proxy_df)
        .select(combo_key, "*")
        .drop(*symbol_columns)
    )
    joined = mapped_stocks.select(combo_key, "*").join(
        combo_values, ["trio", "date"], "left"
    )
    return joined.select(
        *mapped_stocks.columns, *combo_values.drop("trio", "date").columns
    )


def _join_each_proxy_kind(df: DataFrame, proxy_df: DataFrame) -> DataFrame:
    value_columns = proxy_df.drop(*BAR_KEY).columns
    for kind in PROXY_KINDS:
        prefixed_columns = [f"{kind.name}_{column}" for column in value_columns]
        join_keys = [kind.symbol_column, "date"]
        renamed_proxies = proxy_df.select(*BAR_KEY, *value_columns).toDF(
            *join_keys, *prefixed_columns
        )
        df = df.join(renamed_proxies, join_keys, "left").select(
            *df.columns, *prefixed_columns
        )
    return df


def forward_fill_daily(proxy_df: DataFrame) -> DataFrame:
    """Forward-fill each row daily until the ticker's next row, for at most a week."""
    days_to_next = datediff(lead("date").over(ticker_date_window()), "date")
    return (
        proxy_df.withColumn("days", least(days_to_next - 1, lit(MAX_FORWARD_FILL_DAYS)))
        .withColumn("offset", explode(sequence(lit(0), "days")))
        .withColumn("date", date_add("date", "offset"))
        .select(*proxy_df.columns)
    )
