"""Company profiles: one JSON document per delivery."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tickerloom.functions.documents import is_absent, parse_object, extract_typed_value


class ProfileField(NamedTuple):
    """Maps a top-level JSON key of a profile to a typed output column."""

    key: str
    column: str
    type: str

    def value(self) -> Column:
        """Extract the field from a parsed ``document``; null if absent or of another JSON type."""
        return extract_typed_value(f"document.`{self.key}`", self.type)

    def is_absent(self) -> Column:
        """Check whether the key is missing or JSON null in a parsed ``document``."""
        return is_absent(f"document.`{self.key}`")


# The provider's keys with their column names and types, in table order.
PROFILE_FIELDS = (
    ProfileField("longName", "company_name", "string"),
    ProfileField("sector", "market_sector", "string"),
    ProfileField("industry", "industry", "string"),
    ProfileField("country", "market_country", "string"),
    ProfileField("exchange", "exchange", "string"),
    ProfileField("exchangeTimezoneName", "exchange_timezone", "string"),
    ProfileField("region", "region", "string"),
    ProfileField("financialCurrency", "financial_currency", "string"),
    ProfileField("quoteType", "asset_type", "string"),
    ProfileField("recommendationKey", "recommendation_key", "string"),
    ProfileField("recommendationMean", "recommendation_mean", "double"),
    ProfileField("currentPrice", "current_price", "double"),
    ProfileField("targetHighPrice", "target_high_price", "double"),
    ProfileField("targetLowPrice", "target_low_price", "double"),
    ProfileField("targetMeanPrice", "target_mean_price", "double"),
    ProfileField("targetMedianPrice", "target_median_price", "double"),
    ProfileField("marketCap", "market_cap", "bigint"),
    ProfileField("trailingPE", "pe_ratio", "double"),
    ProfileField("auditRisk", "audit_risk", "int"),
    ProfileField("boardRisk", "board_risk", "int"),
    ProfileField("compensationRisk", "compensation_risk", "int"),
    ProfileField("shareHolderRightsRisk", "shareholder_rights_risk", "int"),
    ProfileField("overallRisk", "overall_risk", "int"),
)
PROFILE_COLUMNS = tuple(field.column for field in PROFILE_FIELDS)
BUSINESS_SUMMARY_FIELD = ProfileField("longBusinessSummary", "pitch", "string")
PROFILE_ORDER = ("fetched_at", "profile_id")


def add_parsed_document(
    profiles: DataFrame, fields: Sequence[ProfileField] = PROFILE_FIELDS
) -> DataFrame:
    """Add ``document``: the given fields of ``info``, or null if it is not a single JSON object."""
    document = parse_object("info", [field.key for field in fields])
    # Filters are not pushed down through a generator, so each document is parsed exactly once.
    return profiles.select("*", explode(array(document)).alias("document"))


def parse_valid_profiles(
    profiles: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Parse ``info`` into the given profile columns, dropping malformed deliveries."""
    fields_by_column = {
        field.column: field for field in (*PROFILE_FIELDS, BUSINESS_SUMMARY_FIELD)
    }
    fields = [fields_by_column[column] for column in columns]
    return (
        add_parsed_document(profiles, fields)
        .filter(col("document").isNotNull())
        .select(
            "ticker",
            *PROFILE_ORDER,
            *[field.value().alias(field.column) for field in fields],
        )
    )


def unreadable_profiles(profiles: DataFrame) -> DataFrame:
    """Return the distinct deliveries whose ``info`` is null, truncated or not a JSON object."""
    parsed = add_parsed_document(profiles, fields=())
    return parsed.filter(col("document").isNull()).drop("document").distinct()
