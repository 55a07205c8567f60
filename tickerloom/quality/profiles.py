"""Schema drift monitoring for the provider's profile documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, posexplode, substring, when

from tickerloom.sources.landing import LandingReader
from tickerloom.sources.profiles import PROFILE_FIELDS, add_parsed_document

FIELD_STATES = ("unreadable", "absent", "valid", "ill_typed")


def audit_fields(profiles: DataFrame) -> DataFrame:
    """Count the deliveries in each state per profile field, counting duplicates once.

    Each document is first encoded as a pattern with one state character per field, which keeps
    the shuffle small. Only the distinct patterns are then decoded.
    """
    state_codes = [
        when(col("document").isNull(), "u")
        .when(field.is_absent(), "a")
        .when(field.value().isNotNull(), "v")
        .otherwise("i")
        for field in PROFILE_FIELDS
    ]
    pattern_counts = (
        add_parsed_document(profiles)
        .select("profile_id", concat(*state_codes).alias("pattern"))
        .distinct()
        .groupBy("pattern")
        .agg(count("*").alias("documents"))
    )
    # A zero-count placeholder row keeps every field in the report when the input is empty.
    placeholder = profiles.sparkSession.range(1, numPartitions=1).select(
        lit(""), lit(0)
    )
    field_keys = lit([field.key for field in PROFILE_FIELDS])
    state_code = substring("pattern", col("place") + 1, 1)
    return (
        pattern_counts.union(placeholder)
        .select("*", posexplode(field_keys).alias("place", "field"))
        .groupBy("field")
        .agg(
            *[
                F.sum(
                    when(state_code == state[0], col("documents")).otherwise(0)
                ).alias(state)
                for state in FIELD_STATES
            ]
        )
    )


def profile_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is valid, absent, of the wrong type or in a malformed document."""
    return audit_fields(LandingReader(spark, data_dir).read("company_profiles"))
