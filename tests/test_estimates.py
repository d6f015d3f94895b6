"""Test that sketch estimates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, when

from tallyloom.operators.sketches import estimate_frequent_descriptions
from tallyloom.plans import estimates
from tallyloom.plans.shared_sql import DEDUP_CTES, IS_CHARGE, KEY_COLUMNS, ROW_FEED_CTES
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request, data_root):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_data")


def test_distinct_counts_are_within_five_percent(spark, data):
    exact_sql = f"""WITH {ROW_FEED_CTES}
        SELECT bank, count(*), count(DISTINCT ({KEY_COLUMNS})), count(DISTINCT description)
        FROM batch GROUP BY ROLLUP (bank)"""
    exact_counts = {bank: counts for bank, *counts in run_sql(data, exact_sql)[1]}
    result = estimates.approx_distinct_transactions(spark, data).collect()
    assert len(result) == len(exact_counts)
    for is_total, bank, row_count, *approx_distinct in result:
        exact_row_count, *exact_distinct = exact_counts[bank]
        assert (is_total, row_count) == (bank is None, exact_row_count)
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_quantiles_are_observed_charges_within_rank_error(spark, data):
    exact_sql = f"SELECT category, list(value ORDER BY value) FROM ledger_entries WHERE {IS_CHARGE}"
    charges = dict(run_sql(data, f"{exact_sql} GROUP BY ALL")[1])
    result = estimates.approx_amount_quantiles(spark, data).collect()
    assert len(result) == len(charges)
    for category, count, *approx_quantiles in result:
        assert count == len(charges[category]) and approx_quantiles == sorted(
            approx_quantiles
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx_quantiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in charges[category][
                    min_rank - 1 : math.ceil((quantile + 0.005) * count)
                ]
            )


def test_finds_frequent_descriptions_and_excludes_rare_ones(spark, data):
    counts = dict(
        run_sql(data, "SELECT description, count(*) FROM ledger_entries GROUP BY ALL")[
            1
        ]
    )
    total = sum(counts.values())
    approx_counts = dict(estimates.approx_frequent_descriptions(spark, data).collect())
    assert {
        text for text, count in counts.items() if count >= 0.001 * total
    } <= approx_counts.keys()
    for text, estimate in approx_counts.items():
        assert abs(estimate - counts[text]) <= 0.0005 * total <= counts[text]


def test_finds_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large
):
    row_id = col("id")
    text = (
        when(row_id % 1000 == 0, "just frequent")
        .when(row_id % 2500 == 1, "too rare")
        .when(row_id % 3 == 0, "")
        .otherwise(row_id.cast("string"))
    )
    ledger_df = spark.range(0, 2_000_000, numPartitions=16).select(
        text.alias("description")
    )
    approx_counts = dict(estimate_frequent_descriptions(ledger_df).collect())
    assert approx_counts == pytest.approx(
        {"just frequent": 2000, "": 665_734}, abs=1000
    )


def test_key_filter_is_compact_and_has_no_false_negatives(spark, data, tmp_path):
    exact_sql = f"""WITH {ROW_FEED_CTES}, {DEDUP_CTES}
        SELECT bool_or(outcome = 'in_ledger'), list((file_path, row_no))
        FROM deduplicated GROUP BY {KEY_COLUMNS}"""
    key_groups = run_sql(data, exact_sql)[1]
    result = estimates.approx_seen_before(spark, data, tmp_path).collect()
    membership_by_row = {
        (row.file_path, row.row_no): row.maybe_stored for row in result
    }
    assert len(result) == sum(len(rows) for _, rows in key_groups)

    false_positives = 0
    for is_stored, rows in key_groups:
        [maybe_stored] = {membership_by_row[row] for row in rows}
        assert maybe_stored is True or (maybe_stored is False and not is_stored)
        false_positives += maybe_stored and not is_stored
    assert false_positives <= 5 + 0.01 * sum(
        not is_stored for is_stored, _ in key_groups
    )

    [(ledger_row_count,)] = run_sql(data, "SELECT count(*) FROM ledger_entries")[1]
    stored_bytes = sum(
        part.stat().st_size for part in tmp_path.glob("ledger_key_filter/*/*.parquet")
    )
    assert 0 < stored_bytes < 3 * ledger_row_count + 5000
