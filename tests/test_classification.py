"""Test rule precedence and how the matching rule updates a transaction."""

from pyspark.sql.functions import explode, lit

from tallyloom.operators.classification import Classifier
from tallyloom.operators.rule_analysis import find_override_chains
from tallyloom.operators.rule_suggestions import select_greedy_patterns
from tallyloom.schemas import STATUS
from tests.support import assert_same_rows, make_ledger_entry, make_df, rule


def get_winning_rules(spark, rules: list[dict], descriptions) -> dict:
    ledger_df = make_df(
        spark,
        "ledger_entries",
        [make_ledger_entry(text, description=text) for text in descriptions],
    )
    classified_df = Classifier(make_df(spark, "classification_rules", rules)).classify(
        ledger_df
    )
    return dict(classified_df.select("description", "rule_id").collect())


def test_prefers_longest_literal_match_then_smallest_rule_id(spark, either_strategy):
    patterns = {
        "short": "market",
        "long": "SUPERmarket",
        "a": "taxi",
        "Z": "ride",
        "accent": "café",
        "wild": "p_st%",
        "padded": " bar ",
        "empty": "",
        "null": None,
        # Two code points as stored, but four after lowercasing.
        "dotted": "İİ",
        "three": "xyz",
    }
    expected = {
        "Supermarket purchase": "long",
        "flea MARKET": "short",
        "Taxi ride": "Z",
        "CAFÉ": "accent",
        "cafe": None,
        "posto": None,
        "P_ST%": "wild",
        "bar": None,
        "İİ": "dotted",
        "İİ xyz": "three",
        "": None,
    }
    rules = [rule(rule_id, pattern, "Any") for rule_id, pattern in patterns.items()]
    assert get_winning_rules(spark, rules, expected) == expected


def test_review_updates_only_pending_rows(spark):
    rules = [rule("r1", "one", "One", "Sub"), rule("r2", "two", None, "")]
    category_fields = {"category": "Own", "subcategory": "Mine"}
    ledger = [
        make_ledger_entry(
            "a", description="one", **category_fields, **{STATUS: "pending"}
        ),
        make_ledger_entry(
            "b", description="two", **category_fields, **{STATUS: "pending"}
        ),
        make_ledger_entry(
            "c", description="three", **category_fields, **{STATUS: "pending"}
        ),
        make_ledger_entry(
            "d", description="one", **category_fields, **{STATUS: "Pending"}
        ),
        make_ledger_entry("e", description="one", **category_fields, **{STATUS: None}),
    ]
    classifier = Classifier(make_df(spark, "classification_rules", rules))
    reviewed_df = classifier.review_pending(make_df(spark, "ledger_entries", ledger))
    expected = [
        ("a", "One", "Sub", "reviewed", "r1"),
        ("b", None, "Mine", "reviewed", "r2"),
        ("c", "Own", "Mine", "reviewed", None),
        ("d", "Own", "Mine", "Pending", None),
        ("e", "Own", "Mine", None, None),
    ]
    assert_same_rows(
        reviewed_df.select("txn_id", *category_fields, STATUS, "rule_id"), expected
    )


def test_pending_rows_are_reviewed_when_no_rules_exist(spark):
    ledger_df = make_df(
        spark, "ledger_entries", [make_ledger_entry("a", **{STATUS: "pending"})]
    )
    reviewed_df = Classifier(make_df(spark, "classification_rules", [])).review_pending(
        ledger_df
    )
    assert_same_rows(
        reviewed_df.select("category", STATUS, "rule_id"),
        [("outros", "reviewed", None)],
    )


def test_finds_long_override_chains(spark):
    rules_df = make_df(
        spark,
        "classification_rules",
        [rule(str(n), "a" * n, "A") for n in range(1, 121)],
    )
    expected = [
        (str(n), n - 1, n - 1, str(n - 1) if n > 1 else None) for n in range(1, 121)
    ]
    assert_same_rows(find_override_chains(rules_df), expected)


def test_greedy_selection_picks_rare_word_once_top_word_rows_are_covered(spark):
    top_words = " ".join(f"word{letter}" for letter in "abcdefghijklmnopqrst")
    descriptions = lit(
        [top_words] * 5 + ["worda", "wordb", "rare 1", "RARE rare", "123"]
    )
    df = spark.range(1).select(explode(descriptions).alias("description"))
    expected = [(1, "worda", 6, 4), (2, "rare", 2, 2), (3, "wordb", 1, 1)]
    assert_same_rows(select_greedy_patterns(df), expected)
