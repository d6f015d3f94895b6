"""The meaning of single fields. Corrupted and mixed-alphabet texts are made up for the tests."""

import json
import math
import sys
from datetime import date
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, lit

from tallyloom.functions import amounts, dates, fields, text
from tallyloom.functions.changes import with_parsed_change
from tallyloom.operators.cleaning import with_settlement_period
from tallyloom.settings import overridden
from tests.support import timestamp_at


def apply_column_function(spark, function, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"input": pa.array(list(inputs), pa.string())}))
    return dict(df.select("input", function(col("input"))).collect())


def assert_maps(spark, function, expected: dict) -> None:
    assert apply_column_function(spark, function, expected) == expected


def random_texts(alphabet: str, count: int = 2000) -> set[str]:
    rng = Random(1)
    return {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)}


def test_amounts_with_currency_signs_and_decimal_commas(spark):
    expected = {
        "100.50": 100.5,
        "-50.00": -50.0,
        "R$ 12,50": 12.5,
        "-R$ 2 480,10": -2480.1,
        "2,480": 2.48,
        "1e3": 1000.0,
        "+.5": 0.5,
        "7.": 7.0,
        "\u2003 3\xa0": 3.0,
    }
    assert_maps(spark, amounts.parse_amount, expected)


def test_invalid_amounts_parse_to_null(spark):
    invalid = "1.234,56;1,234.56;r$5;(5.00);1d;0x1p3;nan;inf;-Infinity;1e999;1_000;١٢;.;e5;-;;1\xa0000"
    assert_maps(spark, amounts.parse_amount, dict.fromkeys([*invalid.split(";"), None]))


def test_negative_zero_is_normalized(spark):
    assert (
        math.copysign(
            1, apply_column_function(spark, amounts.parse_amount, ["-0,00"])["-0,00"]
        )
        == 1
    )


def test_amounts_with_thousands_separators(spark):
    decimal_marks = {
        "2.480,10": ",",
        "R$ -1,002,480.10": ".",
        "2.480.10": None,
        "24.80,10": None,
    }
    assert_maps(spark, amounts.grouped_decimal_mark, decimal_marks)
    assert_maps(
        spark,
        amounts.grouped_amount,
        {"2.480,10": 2480.1, "R$ -1,002,480.10": -1002480.1},
    )


def test_handles_all_unicode_whitespace(spark):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    assert sorted(text.WHITE_SPACE) == spaces
    assert_maps(spark, text.strip, {f"{s}{s}a{s}é{s}": f"a{s}é" for s in spaces})
    assert_maps(spark, text.first_word, {f"{s}a\u200b{s}b": "a\u200b" for s in spaces})


def test_title_case_matches_python(spark):
    samples = random_texts("aZéÉ9 -'\tßǆªİŉ🛒ж\u0301") | {
        "c6bank",
        "BANCO DO SUL",
        "d'ála-zu",
    }
    assert_maps(spark, text.title_case, {sample: sample.title() for sample in samples})


def test_clean_owner_extracts_first_name(spark):
    expected = {
        " ANA-MARIA\xa0LIMA": "Ana-Maria",
        "d'ávila": "D'Ávila",
        "\t": "",
        None: None,
    }
    assert_maps(spark, fields.clean_owner, expected)


def test_only_known_document_types_are_translated(spark):
    expected = {
        "Bank Statement ": "conta corrente",
        "CREDIT CARD STATEMENT": "cartão de crédito",
        "Cartão de Crédito": "Cartão de Crédito",
        "": "",
        None: None,
    }
    assert_maps(spark, fields.clean_doc_type, expected)


def test_only_known_homoglyphs_are_normalized(spark):
    assert len(set(text.HOMOGLYPHS)) == len(text.LATIN_EQUIVALENTS) == 42
    assert all(0x391 <= ord(letter) <= 0x445 for letter in text.HOMOGLYPHS)
    mixed_script = "ΡОSTΟ sаυna"
    assert_maps(
        spark, text.fold_lookalikes, {mixed_script: "POSTO sauna", "éІβ": "éІβ"}
    )
    assert_maps(
        spark, text.count_lookalikes, {mixed_script: 5, "plain": 0, "é": 0, None: None}
    )


def test_char_ngrams_use_code_points(spark):
    expected = {"a🛒\nba🛒\n": ["a🛒\n", "🛒\nb", "\nba", "ba🛒"], "ab": []}
    assert_maps(spark, lambda column: text.char_ngrams(column, 3), expected)


def test_day_first_reorders_dates_without_validation(spark):
    reordered = {
        "2024-01-16": "16-01-2024",
        " 2024-1-5": "5-1-2024",
        "abcd-x-": "-x-abcd",
    }
    unchanged = ["16-01-2024", "2024/01/16", "2024-01", "2024-01-02-03", "date", ""]
    assert_maps(
        spark, dates.day_first, reordered | {value: value for value in unchanged}
    )


def test_calendar_day_requires_valid_date_in_strict_format(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "29-02-2024": date(2024, 2, 29)}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "09-02-24",
        "0000-01-01",
    ]
    assert_maps(spark, dates.calendar_day, valid | dict.fromkeys(invalid))


def test_utc_day_ignores_the_session_time_zone(spark):
    with overridden(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        days_df = spark.range(1).select(
            *[dates.utc_day(lit(timestamp_at(h))) for h in (-0.01, 0, 23.99)]
        )
        assert list(days_df.first()) == [
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 1, 1),
        ]


def test_settlement_periods(spark):
    card = "credit card statement"
    account = "bank statement"
    cases = [
        ("2024-01-15", "3/5", card, "03-2024"),
        ("2024-06-20", "1/1", card, "06-2024"),
        ("2024-11-15", "3/5", card, "01-2025"),
        ("28-12-2024", "3/5", card, "02-2025"),
        ("2024-03-10", "3/5", account, "03-2024"),
        ("2024-01-15", "0/5", card, "12-2023"),
        ("2024-01-15", " +03 /x", card, "03-2024"),
        ("2024-01-15", "3", card, "01-2024"),
        ("2024-01-15", "2/3/4", card, "01-2024"),
        ("2024-01-15", None, card, "01-2024"),
        ("2024-01-15", "3/5", "cartão de crédito", "03-2024"),
        ("2024-01-15", "3/5", "Cartão de Crédito", "01-2024"),
        ("2024-13-01", "", account, "01-2025"),
        ("\t2024-03", "", account, "03-2024"),
        ("15-01-24-x", "", account, "01-24"),
        ("0000-00-00", "", account, "12--1"),
        ("abcd-01-2024", "", account, None),
        ("15-mai-2024", "", account, None),
        ("15/01/2024", "", account, None),
        ("", "", account, None),
        (None, "", account, None),
    ]
    cases_df = spark.createDataFrame(
        cases, "date string, part string, doc_type string, wanted string"
    )
    result_df = with_settlement_period(
        cases_df, "part", fields.clean_doc_type(col("doc_type"))
    )
    assert [
        row for row in result_df.collect() if row.settlement_period != row.wanted
    ] == []


def test_json_body_parsing_is_strict_and_distinguishes_missing_from_null(spark):
    valid = {
        '{"a": "x", "b": null}': {"a": "x", "b": None},
        ' {"b": "", "A": 1, "other": {"q": 1, "q": 2}} ': {"b": ""},
        '{"a": 1, "a": "last"}': {"a": "last"},
        '{"a": "2024-01-01", "_end": [5]}': {"a": "2024-01-01"},
        json.dumps({"a": "é🛒\n"}): {"a": "é🛒\n"},
        "{}": {},
    }
    invalid = [
        *(
            None,
            "",
            "null",
            "17",
            '"a"',
            '[{"a": "x"}]',
            '{"a": "x"',
            '{"a": "x",}',
            "{'a': 'x'}",
        ),
        *(
            '{"a": null}',
            '{"a": 17}',
            '{"b": true}',
            '{"b": ["x"]}',
            '{"b": {"q": 1, "q": 2}}',
        ),
        *(
            '{"a": "x"} junk',
            '{"a": "x"}, {}',
            '{"a": "x"}]',
            '{"a": "x", "other": NaN}',
        ),
    ]
    bodies_df = spark.createDataFrame(pa.table({"body": [*valid, *invalid]}))
    parsed = {
        body: change
        and {name: update.value for name, update in change.asDict().items() if update}
        for body, change in with_parsed_change(
            bodies_df, ["a", "b"], nullable=["b"]
        ).collect()
    }
    assert parsed == valid | dict.fromkeys(invalid)
