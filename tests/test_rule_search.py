"""Tests for substring search over rule fields. All merchants are synthetic."""

from tallyloom.operators.rule_lookups import search_rules_by_substrings
from tests.support import assert_same_rows, make_df, rule


def test_search_results_support_count_and_projection(spark, either_strategy):
    rules = [rule("a", "Corner Shop", "Food", "Bread"), rule("b", "Pet Shop", None)]
    lookups = [
        {"lookup_id": 1, "description": "SHOP", "category": "foo"},
        {"lookup_id": 2, "description": ""},
    ]
    result_df = search_rules_by_substrings(
        make_df(spark, "rule_lookups", lookups),
        make_df(spark, "classification_rules", rules),
    )
    assert result_df.count() == 3
    assert_same_rows(
        result_df.select("lookup_id", "rule_id"), [(1, "a"), (2, "a"), (2, "b")]
    )
