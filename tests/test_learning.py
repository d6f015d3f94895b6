"""Evaluate the models against held-out ground truth. All merchants and people are synthetic."""

import math
from itertools import combinations, product
from random import Random

import pytest

from tallyloom.learning.categories import CategoryModel
from tallyloom.plans import learning
from tallyloom.plans.shared_sql import IS_CHARGE, MONTH
from tallyloom.settings import MAX_TILE_ROWS, overridden
from tests.support import (
    assert_same_rows,
    make_ledger_entry,
    make_df,
    run_sql,
    make_statement_row,
    write_tables,
)

IS_LABELLED = """coalesce(classification_review_status = 'reviewed'
    AND lower(category) NOT IN ('', 'outros'), false)"""


def random_names(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(count)
    ]


def success_rate(outcomes) -> float:
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_categories,
        learning.evaluate_category_model,
        learning.forecast_category_spend,
        learning.learn_duplicate_pairs,
        learning.learn_merchant_names,
    ],
    ids=lambda job: job.__name__,
)
def test_models_are_robust_to_edge_cases_and_partitioning(
    spark, awkward_data, empty_data, request, job
):
    assert job(spark, empty_data).isEmpty()
    result = job(spark, awkward_data).collect()
    assert result and all(
        math.isfinite(v) for row in result for v in row if isinstance(v, float)
    )
    request.getfixturevalue("as_if_large")
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(job(spark, awkward_data), result)


def test_classifies_unseen_descriptions_by_tokens(spark):
    names = random_names(Random(1), 30)
    training_rows = [(f"BAKERY {name} TOWN", "Food") for name in names[:20]]
    training_rows += [(f"GARAGE {name} TOWN", "Car") for name in names[20:]]
    training_rows += [
        ("bakery van", "Car"),
        ("Bakery Van", "Car"),
        ("BAKERY VAN", "Food"),
    ]
    expected = {
        "Bakery Newplace": "Food",
        "GΑRAGE elsewhere TOWN 12": "Car",
        f"PAY*{names[-1]}": "Car",
        "bakery VAN": "Car",
        "nothing known": "Food",
        "": "Food",
    }
    model = CategoryModel(
        spark.createDataFrame(training_rows, "description string, category string")
    )
    test_df = make_df(
        spark,
        "ledger_entries",
        [make_ledger_entry(text, description=text) for text in expected],
    )
    predictions = {row.description: row for row in model.predict(test_df).collect()}
    assert {
        text: row.predicted_category for text, row in predictions.items()
    } == expected
    assert (
        0
        < predictions["nothing known"].confidence
        < predictions["Bakery Newplace"].confidence
        <= 1
    )


def test_predictions_are_null_without_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ledger_entries=[make_ledger_entry("a", category="OUTROS")]
    )
    assert_same_rows(learning.learn_categories(spark, data_dir), [("a", None, None)])


def test_predicts_all_unlabelled_rows_using_mode_for_known_descriptions(
    spark, sample_data
):
    valid_labels_sql = f"""
        WITH votes AS (
            SELECT lower(description) AS text, category FROM ledger_entries WHERE {IS_LABELLED}
            GROUP BY 1, 2 QUALIFY count(*) = max(count(*)) OVER (PARTITION BY text)
        )
        SELECT txn_id,
            coalesce(list(votes.category) FILTER (text IS NOT NULL),
                (SELECT list(DISTINCT category) FROM votes))
        FROM (FROM ledger_entries WHERE NOT {IS_LABELLED})
        LEFT JOIN votes ON text = lower(description) GROUP BY txn_id"""
    valid_labels = dict(run_sql(sample_data, valid_labels_sql)[1])
    predictions = learning.learn_categories(spark, sample_data).collect()
    assert sorted(row.txn_id for row in predictions) == sorted(valid_labels)
    assert all(
        label in valid_labels[txn_id] and 0 <= p <= 1
        for txn_id, label, p in predictions
    )


def test_category_model_is_accurate_on_holdout_quarter(spark, sample_data):
    rows = learning.evaluate_category_model(spark, sample_data).collect()
    assert (
        success_rate(row.actual_category == row.predicted_category for row in rows)
        > 0.9
    )


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    ledger = [make_ledger_entry("old", category="Before", settlement_period=None)]
    ledger += [
        make_ledger_entry(txn_id, category="After", settlement_period="11-2024")
        for txn_id in "ab"
    ]
    result_df = learning.evaluate_category_model(
        spark, write_tables(tmp_path, ledger_entries=ledger)
    )
    assert_same_rows(result_df, [("a", "After", "Before"), ("b", "After", "Before")])


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    baseline_sql = f"""SELECT category, sum(value) / 21 FROM ledger_entries
        WHERE {IS_CHARGE} AND category IS NOT NULL AND {MONTH} - 2023 * 12 BETWEEN 0 AND 20"""
    means = dict(run_sql(data_dir, f"{baseline_sql} GROUP BY ALL")[1])
    rows = learning.forecast_category_spend(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(means, ["10-2024", "11-2024", "12-2024"])
    )
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < 0.5 * sum(abs(means[row.category] - row.actual) for row in rows)


def test_forecast_fits_trend_and_seasonality_ignoring_outliers_and_future_data(
    spark, tmp_path
):
    def make_monthly_entry(category: str, month: int, value: float) -> dict:
        period = f"{month % 12 + 1:02d}-{2023 + month // 12}"
        return make_ledger_entry(
            f"{category}{month}{value}",
            category=category,
            settlement_period=period,
            value=value,
        )

    def compute_spend(scale: int, month: int) -> float:
        return scale * (100 + 10 * month) * (1.5 if month % 12 == 11 else 1.0)

    scales = {"A": 1, "B": 3}
    ledger = [
        make_monthly_entry(name, m, compute_spend(scales[name], m))
        for name in scales
        for m in range(21)
    ]
    ledger += [
        make_monthly_entry("A", 15, 1e12),
        make_monthly_entry("A", 22, 7.0),
        make_monthly_entry("New", 22, 9.0),
    ]
    result_df = learning.forecast_category_spend(
        spark, write_tables(tmp_path, ledger_entries=ledger)
    )
    expected = [
        (
            name,
            f"{m - 11}-2024",
            7.0 * ((name, m) == ("A", 22)),
            compute_spend(scales[name], m),
        )
        for name in scales
        for m in (21, 22, 23)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("charges", [1, 3200])
def test_forecast_for_new_category_uses_only_its_own_history(spark, tmp_path, charges):
    monthly_totals = [("Old", m, 90_000.0) for m in range(24)] + [
        ("Young", m, 5000.0) for m in range(16, 24)
    ]
    ledger = [
        make_ledger_entry(f"{name}{m}-{charge}", category=name, value=value / charges)
        | {"settlement_period": f"{m % 12 + 1:02d}-{2023 + m // 12}"}
        for name, m, value in monthly_totals
        for charge in range(charges)
    ]
    result_df = learning.forecast_category_spend(
        spark, write_tables(tmp_path, ledger_entries=ledger)
    )
    ratios = [row.forecast / row.actual for row in result_df.collect()]
    assert ratios == pytest.approx([1] * 6, abs=0.06)


def test_pairs_near_duplicates_when_unrelated_descriptions_sort_between_them(
    spark, tmp_path
):
    texts = ["BADARIA CENTRAL", "METRO TICKET", "OTHER CENTRE", "PADARIA CENTRAL"]
    data_dir = write_tables(
        tmp_path,
        ledger_entries=[make_ledger_entry(text, description=text) for text in texts],
    )
    near_duplicates_df = learning.learn_duplicate_pairs(spark, data_dir).filter(
        "wording = 'near'"
    )
    assert_same_rows(
        near_duplicates_df.select("first_id", "second_id"), [(texts[0], texts[-1])]
    )


def collect_near_duplicate_pairs(spark, folder, texts) -> list[tuple[str, str]]:
    data_dir = write_tables(
        folder,
        ledger_entries=[make_ledger_entry(text, description=text) for text in texts],
    )
    near_duplicates_df = learning.learn_duplicate_pairs(spark, data_dir).filter(
        "wording = 'near'"
    )
    return [(pair.first_id, pair.second_id) for pair in near_duplicates_df.collect()]


def test_pairs_every_ocr_variant_with_original_description(spark, tmp_path):
    # The OCR errors are synthetic.
    text = "PADARIA CENTRAL"
    positions = [i for i, char in enumerate(text) if char != " "]
    variants = [
        text[:i] + replacement + text[i + 1 :]
        for replacement in "0XZ"
        for i in positions
    ][:30]
    pairs = set(
        map(frozenset, collect_near_duplicate_pairs(spark, tmp_path, [text, *variants]))
    )
    assert [variant for variant in variants if {text, variant} not in pairs] == []


def test_near_duplicate_pairs_scale_linearly_and_are_independent_of_tile_size(
    spark, tmp_path
):
    texts = [f"PEDAGIO PRACA {i:02d}" for i in range(100)]
    pairs = collect_near_duplicate_pairs(spark, tmp_path, texts)
    assert len(texts) - 1 <= len(pairs) < 2 * len(texts)
    with overridden(spark, {MAX_TILE_ROWS.key: 7}):
        assert_same_rows(
            collect_near_duplicate_pairs(spark, tmp_path / "tiled", texts), pairs
        )


def test_completes_long_truncated_merchant_name(spark, tmp_path):
    word = "".join(random_names(Random(4), 9))[:70]
    ledger = [
        make_ledger_entry(str(n), value=float(n), description=word[: 70 if n else 66])
        for n in range(4)
    ]
    merchants_df = learning.learn_merchant_names(
        spark, write_tables(tmp_path, ledger_entries=ledger)
    )
    assert_same_rows(
        merchants_df.select("description", "merchant"),
        [(word, word), (word[:66], word)],
    )


def test_duplicate_model_classifies_pairs_correctly_when_key_matching_fails(
    spark, tmp_path
):
    rng = Random(2)
    ledger, rows, purchase_by_id = [], [], {}
    for i, shop in enumerate(random_names(rng, 200)):
        value = 5 + i / 4
        day = f"{rng.randint(1, 28):02d}"
        ledger.append(
            make_ledger_entry(
                shop, value=value, date=f"2024-05-{day}", description=f"SHOP {shop}"
            )
        )
        variant = rng.choice(
            [f"SHOP {shop}", f"shop  {shop}", f"SH0P {shop}", f"SHOP {shop[:5]}"]
        )
        date = rng.choice([f"2024-05-{day}", f"{day}-05-2024"])
        rows.append(
            make_statement_row(
                "a.csv", i, amount=str(value), date=date, description=variant
            )
        )
        purchase_by_id |= {shop: shop, f"a.csv:{i}": shop}
    for day, owner in product(range(1, 29), ["Bia", "Caio", "Duda"]):
        toll = {"value": 4.8, "date": f"2024-05-{day:02d}", "description": "TOLL 7"}
        ledger.append(
            make_ledger_entry(
                f"{owner}{day}", owner=owner, source_file=f"{owner}.csv", **toll
            )
        )
        purchase_by_id[f"{owner}{day}"] = f"{owner}{day}"

    data_dir = write_tables(tmp_path, ledger_entries=ledger, statement_rows=rows)
    pairs = learning.learn_duplicate_pairs(spark, data_dir).collect()
    expected = [
        purchase_by_id[pair.first_id] == purchase_by_id[pair.second_id]
        for pair in pairs
    ]
    assert (sum(expected), len(expected)) == (200, 200 + 2 * 28)
    assert [pair.is_duplicate for pair in pairs] == expected
    assert (
        success_rate(
            pair.same_key == is_duplicate for pair, is_duplicate in zip(pairs, expected)
        )
        < 0.5
    )


def test_duplicate_model_handles_class_imbalance(spark, data_root):
    pairs = learning.learn_duplicate_pairs(spark, str(data_root / "sf0.1")).collect()
    cross_account_pairs = [pair for pair in pairs if pair.account == "other"]
    reuploaded_pairs = [
        pair for pair in pairs if (pair.wording, pair.origin) == ("same", "same_name")
    ]
    assert success_rate(pair.is_duplicate for pair in cross_account_pairs) < 0.05
    assert success_rate(pair.is_duplicate for pair in reuploaded_pairs) > 0.95


def test_extracts_merchant_names_despite_prefixes_branches_and_ocr_errors(
    spark, tmp_path
):
    rng = Random(3)
    expected = {"": None, "12345": None, "BILL PAYMENT 4711": "bill payment"}
    descriptions = []
    for name in random_names(rng, 60):
        shop = f"{rng.choice(['BAKERY', 'PET SHOP', 'GARAGE'])} {name.upper()}"
        town = rng.choice(["NORTHTOWN", "SOUTHTOWN"])
        common_variants = [
            f"{shop} {town}",
            f"{shop} BR {rng.randint(10, 99)}",
            f"PAYGATE*{name}",
        ]
        rare_variants = [
            shop[:-3],
            f"{shop[:-4]}0{shop[-3:]} {town}",
            f"{shop} {town[:4]}",
            f"{name} 778899",
        ]
        expected |= dict.fromkeys(common_variants + rare_variants, name)
        descriptions += common_variants * 4
    entries = [
        make_ledger_entry(str(n), value=float(n), description=d)
        for n, d in enumerate([*descriptions, *expected])
    ]
    merchants_df = learning.learn_merchant_names(
        spark, write_tables(tmp_path, ledger_entries=entries)
    )
    assert dict(merchants_df.select("description", "merchant").collect()) == expected


def test_direct_charges_resolve_to_payment_gateway_merchant_name(spark, sample_data):
    predictions = learning.learn_merchant_names(spark, sample_data).collect()
    merchant_names = {row.description.lower().partition("*")[2] for row in predictions}
    candidates = [
        (row, merchant_names.intersection(row.description.lower().split()))
        for row in predictions
    ]
    assert (
        success_rate(row.merchant in matches for row, matches in candidates if matches)
        > 0.9
    )


def test_duplicate_predictions_agree_with_manual_reviews(spark, sample_data):
    reviews_sql = f"""
        SELECT [txn_id, file_path || ':' || row_no], arg_max(verdict, reviewed_at) = 'same'
        FROM '{sample_data}/pair_reviews.parquet'
        WHERE verdict IN ('same', 'different') GROUP BY 1"""
    labels = {
        frozenset(ids): is_same for ids, is_same in run_sql(sample_data, reviews_sql)[1]
    }
    pairs = learning.learn_duplicate_pairs(spark, sample_data).collect()
    predictions = {frozenset(pair[:2]): pair.is_duplicate for pair in pairs}
    assert (
        success_rate(
            predictions[ids] == labels[ids]
            for ids in predictions.keys() & labels.keys()
        )
        > 0.95
    )


def test_merchant_clusters_have_high_pairwise_precision_and_recall(spark, sample_data):
    labels_sql = f"""SELECT description, mode(merchant_name)
        FROM '{sample_data}/merchant_labels.parquet' WHERE merchant_name <> '' GROUP BY 1"""
    predictions = {
        row[0]: row[1]
        for row in learning.learn_merchant_names(spark, sample_data).collect()
    }
    labelled_predictions = [
        (name, predictions[d])
        for d, name in run_sql(sample_data, labels_sql)[1]
        if d in predictions
    ]
    pairs = [
        (a[0] == b[0], a[1] == b[1]) for a, b in combinations(labelled_predictions, 2)
    ]
    assert (
        success_rate(
            same_label for same_label, same_prediction in pairs if same_prediction
        )
        > 0.9
    )
    assert (
        success_rate(
            same_prediction for same_label, same_prediction in pairs if same_label
        )
        > 0.9
    )
