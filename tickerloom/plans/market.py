"""Lazy query plans for the data products derived from a landing directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans import bars, companies, datasets, indicators, labels, macro
from tickerloom.plans.bars import BAR_KEY
from tickerloom.plans.proxies import MARKET, PROXY_KINDS, ProxyKind, join_market_index
from tickerloom.session import make_unique_shared_path
from tickerloom.sources.landing import BAR_VALUES, LandingReader
from tickerloom.sources.profiles import PROFILE_COLUMNS, parse_valid_profiles


@dataclass(frozen=True)
class MarketPlanBuilder:
    """Builds lazy plans over landing data. Each reads only the tables and columns it needs."""

    landing: LandingReader
    dates: RunDates = DEFAULT_DATES
    kept_prices: DataFrame | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES
    ) -> MarketPlanBuilder:
        """Create a builder for the landing tables in ``data_dir``."""
        return cls(LandingReader(spark, data_dir), dates)

    def current_bars(self, value_columns: Sequence[str] = BAR_VALUES) -> DataFrame:
        """Return the latest bar for each ticker and date in the stock feed."""
        return bars.current_bars(self.landing.read("price_bars"), value_columns)

    def traded_closes(self, feed: str = "price_bars") -> DataFrame:
        """Return the positive current closes from ``price_bars`` or ``proxy_bars``."""
        return bars.traded_closes(self.landing.read(feed))

    def daily_returns(
        self, feed: str = "price_bars", rows_per_task: int = 0
    ) -> DataFrame:
        """Compute the returns between each ticker's consecutive traded closes.

        If ``rows_per_task`` is set, repartition by ticker with one partition per that many feed
        rows, using the default parallelism as a minimum.
        """
        closes = self.traded_closes(feed)
        if rows_per_task:
            default_parallelism = self.landing.spark.sparkContext.defaultParallelism
            num_partitions = -(-self.landing.read(feed).count() // rows_per_task)
            closes = closes.repartition(
                max(num_partitions, default_parallelism), "ticker"
            )
        return bars.daily_returns(closes)

    def paired_returns(self) -> DataFrame:
        """Join each company's daily ``stock_return`` to its country's ``index_return``."""
        stocks = self.daily_returns().selectExpr(*BAR_KEY, "day_return AS stock_return")
        proxies = self.daily_returns("proxy_bars")
        indices = proxies.selectExpr(*BAR_KEY, "day_return AS index_return")
        return join_market_index(stocks, indices, self.proxies(MARKET))

    def prices(self, value_columns: Sequence[str] = BAR_VALUES) -> DataFrame:
        """Return the current bars for watchlist stocks in the study period."""
        if self.kept_prices is not None:
            return self.kept_prices.select(*BAR_KEY, *value_columns)
        read = self.landing.read
        return bars.get_current_bars(
            read("price_bars"), read("watchlist"), self.dates.study, value_columns
        )

    def with_kept_prices(self) -> MarketPlanBuilder:
        """Materialize prices in the shared directory and return a builder that reuses them."""
        spark, prices = self.landing.spark, self.prices()
        path = make_unique_shared_path(spark, "prices")
        prices.write.parquet(path)
        return replace(self, kept_prices=spark.read.schema(prices.schema).parquet(path))

    def features(self) -> DataFrame:
        """Compute the twelve technical indicators from ``prices()``."""
        return indicators.features(self.prices())

    def targets(self) -> DataFrame:
        """Compute forward returns and labels from ``prices()``."""
        return labels.targets(self.prices(("close",)))

    def examples(self) -> DataFrame:
        """Return the feature rows with their close and any available labels."""
        return datasets.features_with_labels(self.prices())

    def labelled_examples(self) -> DataFrame:
        """Return only the feature rows that have labels."""
        return self.examples().filter(labels.is_labelled())

    def profile_history(self, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
        """Return a snapshot of the given profile columns per watchlist company and fetch date."""
        return companies.daily_snapshots(
            self._profiles(columns), self.landing.read("watchlist")
        )

    def fundamentals(self) -> DataFrame:
        """Return market cap and P/E ratio per watchlist company and fetch date."""
        return companies.fundamentals(self.profile_history(companies.FUNDAMENTALS))

    def companies(self, *columns: str) -> DataFrame:
        """Return the given profile columns of the company table without reading any lookups."""
        return self._assets(columns, kinds=())

    def proxies(self, *kinds: ProxyKind) -> DataFrame:
        """Return each company's proxy symbols for the given kinds."""
        profile_columns = [kind.profile_column for kind in kinds]
        return self._assets(profile_columns, kinds)

    def assets(self) -> DataFrame:
        """Return the company table with all profile columns and proxy symbols."""
        return self._assets(PROFILE_COLUMNS, PROXY_KINDS)

    def lookups(
        self, kinds: Sequence[ProxyKind] = PROXY_KINDS
    ) -> dict[ProxyKind, DataFrame]:
        """Return the raw lookup table for each proxy kind."""
        return {kind: self.landing.read(kind.lookup) for kind in kinds}

    def macro_series(self) -> DataFrame:
        """Return the three macro series aligned on the union of their dates."""
        read = self.landing.read
        return macro.align_macro_series(
            read("macro_series"), read("proxy_bars"), self.dates.macro
        )

    def macro(self) -> DataFrame:
        """Return the macro series for dates that have all three values."""
        return macro.filter_complete_dates(self.macro_series())

    def daily_macro(self) -> DataFrame:
        """Return the latest published macro values as of each calendar day."""
        return macro.get_daily_macro_as_of(self.macro_series(), self.dates.macro)

    def training_table(self) -> DataFrame:
        """Build the 23-column training table directly from the feeds."""
        return datasets.training_table(
            self.examples(), self.fundamentals(), self.macro()
        )

    def _profiles(self, columns: Sequence[str]) -> DataFrame:
        return parse_valid_profiles(self.landing.read("company_profiles"), columns)

    def _assets(self, columns: Sequence[str], kinds: Sequence[ProxyKind]) -> DataFrame:
        watchlist = self.landing.read("watchlist")
        return companies.assets(self._profiles(columns), watchlist, self.lookups(kinds))
