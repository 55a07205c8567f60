"""Profile parsing and quarantine share one validation rule. All test documents are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st

from tests.frames import collect_sorted_rows
from tickerloom.session import create_literal_df
from tickerloom.sources.landing import SCHEMAS
from tickerloom.sources.profiles import (
    PROFILE_COLUMNS,
    parse_valid_profiles,
    unreadable_profiles,
)

KEYS = st.sampled_from(
    ["longName", "marketCap", "auditRisk", "trailingPE", "_end", "items", "a"]
)
SCALARS = st.sampled_from(
    ["5", "4.5", "1e999", "true", "null", '"5"', '""', r'"\"\\"', '"_end"']
)


def json_objects(values):
    members = st.lists(st.builds('"{}": {}'.format, KEYS, values), max_size=4)
    return members.map(", ".join).map("{{{}}}".format)


JSON_OBJECTS = json_objects(
    st.recursive(SCALARS, lambda inner: json_objects(inner) | inner.map("[{}]".format))
)
CORRUPT_FRAGMENTS = st.sampled_from(
    ["", '"', "\\", ",", "}", "]}", ',{"_end":true}]}', '],"items":[{}']
)
DAMAGED = st.builds(
    lambda text, end, suffix: text[:end] + suffix,
    JSON_OBJECTS,
    st.integers(-3, 200),
    CORRUPT_FRAGMENTS,
)


def make_profiles_df(spark, documents):
    rows = [
        (profile_id, "A", datetime(2021, 1, 1), text)
        for profile_id, text in enumerate(documents)
    ]
    return create_literal_df(spark, rows, SCHEMAS["company_profiles"])


def is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_invalid_field_does_not_affect_other_fields_and_no_key_is_reserved(spark):
    raw_df = make_profiles_df(
        spark,
        [
            '{"marketCap": 5, "auditRisk": {"a": 1, "a": 2}}',
            '{"marketCap": {"raw": {"a": 1, "a": 2}, "auditRisk": 3}, "longName": "X"}',
            '{"longName": "\\"X\\\\", "_end": "a", "_end_of_document": "a", "corrupt": "no"}',
            '{"longName": 5, "marketCap": "5", "auditRisk": 5, "longBusinessSummary": " s "}',
            '{"longName": "X"},{"_end":true}]} junk',
            '{"longName": "X"},{"_end_of_document":true}]} junk',
        ],
    )
    columns = ["company_name", "market_cap", "audit_risk", "pitch"]
    assert collect_sorted_rows(
        parse_valid_profiles(raw_df, columns).select("profile_id", *columns)
    ) == [
        (0, None, 5, None, None),
        (1, "X", None, None, None),
        (2, '"X\\', None, None, None),
        (3, None, None, 5, " s "),
    ]
    assert collect_sorted_rows(unreadable_profiles(raw_df).select("profile_id")) == [
        (4,),
        (5,),
    ]


@given(
    st.lists(JSON_OBJECTS | DAMAGED, min_size=15, max_size=30),
    st.lists(st.sampled_from(PROFILE_COLUMNS), unique=True),
)
def test_every_document_is_parsed_or_quarantined_regardless_of_selected_columns(
    spark, documents, columns
):
    raw_df = make_profiles_df(spark, documents)
    valid_flags = list(map(is_object, documents))
    for df, expect_valid in [
        (parse_valid_profiles(raw_df, columns), True),
        (parse_valid_profiles(raw_df), True),
        (unreadable_profiles(raw_df), False),
    ]:
        expected_ids = [
            profile_id
            for profile_id, is_valid in enumerate(valid_flags)
            if is_valid == expect_valid
        ]
        assert sorted(row.profile_id for row in df.collect()) == expected_ids
