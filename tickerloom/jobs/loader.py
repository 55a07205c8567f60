"""Load steps for the warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.pruning import RowFilter
from tickerloom.periods import DEFAULT_DATES, RunDates
from tickerloom.plans import indicators, labels, macro, proxies
from tickerloom.plans.bars import has_key, filter_by_symbols
from tickerloom.plans.market import MarketPlanBuilder
from tickerloom.plans.proxies import ProxyKind
from tickerloom.session import run_concurrently
from tickerloom.sources.profiles import unreadable_profiles
from tickerloom.warehouse import specs
from tickerloom.warehouse.buckets import (
    validate_bucket_count,
    choose_bucket_count,
    create_bucket_join_session,
)
from tickerloom.warehouse.store import Warehouse
from tickerloom.warehouse.table import TableSpec

log = logging.getLogger(__name__)

LoadStep = Callable[[], int]

# Maps each quarantine table to its source feed and the filter that selects invalid records.
QUARANTINES: dict[TableSpec, tuple[str, RowFilter]] = {
    specs.KEYLESS_BARS: ("price_bars", lambda df: df.filter(~has_key()).distinct()),
    specs.UNREADABLE_PROFILES: ("company_profiles", unreadable_profiles),
    specs.UNDATED_OBSERVATIONS: ("macro_series", macro.undated_lines),
}

# The features table is the largest, with at most one row of doubles per raw bar.
_FEATURE_ROW_BYTES = 8 * len(indicators.INDICATORS)


@dataclass(frozen=True)
class Loader:
    """Appends market datasets to a warehouse.

    Every step is idempotent: it creates its table if needed, skips existing keys and returns the
    number of rows added. Proxy symbols are read from the ``companies`` table. If ``buckets`` is
    set, the initial load of prices, features and targets is written with that many buckets.
    """

    market: MarketPlanBuilder
    warehouse: Warehouse
    companies: TableSpec = specs.ASSETS
    buckets: int = 0

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        dates: RunDates = DEFAULT_DATES,
    ) -> Loader:
        """Create a loader for the given landing and warehouse directories."""
        return cls(
            MarketPlanBuilder.at(spark, data_dir, dates),
            Warehouse(spark, warehouse_dir),
        )

    def into_buckets(self, buckets: int | None = None) -> Loader:
        """Return a copy of this loader with bucketing enabled.

        The bucket count defaults to that of the prices table, or is estimated from the feed size.
        """
        validate_bucket_count(buckets)
        num_buckets = buckets or self.warehouse.table(specs.PRICES).buckets()
        if not num_buckets:
            max_table_bytes = (
                self.market.landing.read("price_bars").count() * _FEATURE_ROW_BYTES
            )
            num_buckets = choose_bucket_count(
                max_table_bytes, self.warehouse.spark.sparkContext.defaultParallelism
            )
        return replace(self, buckets=num_buckets)

    def run(self, *steps: LoadStep) -> list[int]:
        """Run independent load steps concurrently."""
        return run_concurrently(self.warehouse.spark, steps)

    def prices(self) -> int:
        """Load the current bars for the watchlist tickers."""
        if self.market.landing.only_days:
            return self.warehouse.top_up(specs.PRICES, self.market.prices())
        return self.append_study(specs.PRICES, self.market.prices())

    def stored_prices(self, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Read this run's rows from the prices table, which is cheaper than reading the feed."""
        return self.of_this_run(self.warehouse.table(specs.PRICES).read(row_filter))

    def whole_prices(self) -> DataFrame:
        """Return all of :meth:`stored_prices`, using a bucketed read if ``buckets`` is set."""
        if not self.buckets:
            return self.stored_prices()
        bucket_join_warehouse = Warehouse(
            create_bucket_join_session(self.warehouse.spark), self.warehouse.root.path
        )
        return self.of_this_run(
            bucket_join_warehouse.table(specs.PRICES).read_in_buckets(self.buckets)
        )

    def of_this_run(self, bars: DataFrame) -> DataFrame:
        """Filter bars to the watchlist tickers and the study period."""
        study_bars = bars.filter(self.market.dates.study.holds())
        return filter_by_symbols(study_bars, self.market.landing.read("watchlist"))

    def features(self, prices: DataFrame) -> int:
        """Compute and store the indicators for ``prices``."""
        return self.append_study(specs.FEATURES, indicators.features(prices))

    def targets(self, prices: DataFrame) -> int:
        """Compute and store the labels for ``prices``."""
        return self.append_study(specs.TARGETS, labels.targets(prices))

    def fundamentals(self) -> int:
        """Load the daily snapshots of market capitalisation and valuation."""
        return self.warehouse.append(specs.FUNDAMENTALS, self.market.fundamentals())

    def profile_history(self) -> int:
        """Load the daily snapshots of all profile fields."""
        return self.warehouse.append(
            specs.PROFILE_HISTORY, self.market.profile_history()
        )

    def assets(self) -> int:
        """Load the companies with their proxy symbols."""
        return self.warehouse.append(specs.ASSETS, self.market.assets())

    def macro(self) -> int:
        """Load macro data for the dates that have all three values."""
        return self.warehouse.append(specs.MACRO, self.market.macro())

    def proxy_prices(self, kind: ProxyKind) -> int:
        """Load the bars for the proxies referenced by the stored companies."""
        proxy_bars = self._of_stored_proxies(proxies.proxy_prices, kind)
        return self.warehouse.append(specs.PROXY_PRICES[kind], proxy_bars)

    def proxy_features(self, kind: ProxyKind) -> int:
        """Compute and store the indicators for the proxies referenced by the stored companies."""
        symbols = proxies.get_used_proxy_symbols(
            self.warehouse.read(self.companies), kind
        )
        log.info("%d %s proxies in use", symbols.count(), kind.name)
        return self.warehouse.append(
            specs.PROXY_FEATURES[kind], self.proxy_indicators(kind)
        )

    def proxy_indicators(self, kind: ProxyKind) -> DataFrame:
        """Compute the indicator rows for :meth:`proxy_features` without writing them."""
        return self._of_stored_proxies(proxies.proxy_indicators, kind)

    def keyless_bars(self) -> int:
        """Quarantine raw bars with a missing ticker or date."""
        return self._quarantine(specs.KEYLESS_BARS)

    def unreadable_profiles(self) -> int:
        """Quarantine profiles that do not parse as a single JSON object."""
        return self._quarantine(specs.UNREADABLE_PROFILES)

    def undated_observations(self) -> int:
        """Quarantine macro observations without a valid date."""
        return self._quarantine(specs.UNDATED_OBSERVATIONS)

    def append_study(self, spec: TableSpec, df: DataFrame) -> int:
        """Append ``df`` to a table. All rows must fall within the study period."""
        in_study_period = self.market.dates.study.holds()
        if self.buckets:
            return self.warehouse.fill_buckets(spec, df, self.buckets, in_study_period)
        return self.warehouse.append(spec, df, within=in_study_period)

    def _quarantine(self, spec: TableSpec) -> int:
        feed, select_invalid = QUARANTINES[spec]
        return self.warehouse.quarantine(
            spec, select_invalid(self.market.landing.read(feed))
        )

    def _of_stored_proxies(
        self, build_plan: Callable[..., DataFrame], kind: ProxyKind
    ) -> DataFrame:
        raw_bars = self.market.landing.read("proxy_bars")
        period = self.market.dates.proxies
        return build_plan(raw_bars, self.warehouse.read(self.companies), kind, period)
