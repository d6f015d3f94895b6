"""Tests for rescan-to-ledger record linkage. All merchants, people and reviews are synthetic."""

from random import Random

import pytest

from tallyloom.learning import rescans as linking
from tallyloom.learning.rescans import latest_verdicts, link_rescans
from tallyloom.plans import learning
from tallyloom.settings import MAX_TILE_ROWS, overridden
from tests.support import timestamp_at, make_ledger_entry, make_df, run_sql


def make_rescan(rescan_id: int, **fields) -> dict:
    return make_ledger_entry("", **fields) | {"rescan_id": rescan_id}


def make_review(
    review_id: int, rescan_id: int | None, txn_id: str, verdict: str | None
) -> dict:
    pair = {"rescan_id": rescan_id, "txn_id": txn_id}
    return {
        "review_id": review_id,
        "reviewed_at": timestamp_at(review_id),
        "verdict": verdict,
    } | pair


def links(spark, rescans, ledger, reviews=()) -> dict:
    result = link_rescans(
        make_df(spark, "rescanned_entries", rescans),
        make_df(spark, "ledger_entries", ledger),
        latest_verdicts(make_df(spark, "pair_reviews", list(reviews))),
    ).collect()
    assert len(result) == len(rescans) and all(
        r.is_new == (r.txn_id is None) for r in result
    )
    return {row.rescan_id: row.txn_id for row in result}


def test_linkage_tolerates_ocr_errors_and_date_lag_and_is_one_to_one_per_scan(spark):
    long_description = "".join(map(str, range(5_000)))
    ledger_fields = {
        "misread": {"value": 1.0},
        "late": {"value": 2.0},
        "contested": {"value": 3.0},
        "contested again": {"value": 3.0},
        "bad date": {"value": 4.0, "date": "2024-02-30"},
        "blank": {"value": 0.0, "description": ""},
        "long": {"value": float("nan"), "description": long_description},
    }
    cases = [
        ({"value": 1.0, "description": "C0RNER  SHO", "date": "06-05-2024"}, "misread"),
        ({"value": 1.0, "description": "Metro Ticket", "source_file": None}, None),
        ({"value": 1.0, "owner": "Bia"}, None),
        ({"value": 2.0, "date": "2024-05-08"}, "late"),
        ({"value": 2.0, "date": "2024-05-09", "source_file": "b.csv"}, None),
        ({"value": 2.0, "date": "2024-05-05", "source_file": "c.csv"}, None),
        ({"value": 3.0, "date": "2024-05-07"}, None),
        ({"value": 3.0}, "contested"),
        ({"value": 3.0, "source_file": "b.csv"}, "contested"),
        ({"value": 4.0, "date": "30-02-2024"}, "bad date"),
        ({"value": 4.0, "date": "", "source_file": "b.csv"}, None),
        ({"value": -0.0, "description": ""}, "blank"),
        ({"value": float("nan"), "description": long_description[:-99]}, "long"),
    ]
    rescans = [make_rescan(i, **fields) for i, (fields, _) in enumerate(cases)]
    matches = links(
        spark,
        rescans,
        [
            make_ledger_entry(txn_id, **fields)
            for txn_id, fields in ledger_fields.items()
        ],
    )
    assert matches == {i: txn_id for i, (_, txn_id) in enumerate(cases)}


def test_links_each_rescan_correctly_among_many_same_day_transactions(
    spark, either_strategy
):
    names = [f"Toll {i * 7919**3 % 16**10:010x}" for i in range(1, 201)]
    ledger = [make_ledger_entry(name, description=name) for name in names]
    rescans = [
        make_rescan(i, description=f"7{name[1:]}") for i, name in enumerate(names)
    ]
    assert links(spark, rescans, ledger) == dict(enumerate(names))


def test_links_truncated_rescans_until_candidates_are_exhausted(spark):
    # The toll transactions and their truncated rescans are synthetic.
    names = [f"PEDAGIO PRACA {i:02d}" for i in range(100)]
    ledger = [make_ledger_entry(name, description=name) for name in names]
    rescans = [make_rescan(i, description="PEDAGIO PRACA") for i in range(103)]
    with overridden(spark, {MAX_TILE_ROWS.key: 16}):
        matches = links(spark, rescans, ledger)
    assert sorted(filter(None, matches.values())) == names


def test_duplicate_rescans_are_compared_once_and_matched_in_order(
    spark, either_strategy, monkeypatch
):
    pair_counts = []
    original_join = linking.tiled_join

    def join_spy(*args):
        pairs_df = original_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(linking, "tiled_join", join_spy)
    names = ["PEDAGIO PRACA", "PEDAGIO PRACA 7", "PEDAGIO PRXCA 7"]
    ledger = [make_ledger_entry(name, description=name) for name in names]
    rescans = [make_rescan(i, description=names[0]) for i in range(500)]
    rescans.append(make_rescan(500, description=names[0], source_file="another.csv"))
    expected = dict.fromkeys(range(500)) | dict(enumerate(names)) | {500: names[0]}
    assert links(spark, rescans, ledger) == expected
    assert pair_counts == [2 * len(names)]


def test_greedy_matching_agrees_with_sequential_reference(spark):
    rng = Random(5)
    capacity = {rescan_id: rng.randint(1, 4) for rescan_id in range(12)}
    pairs = [
        (rescan_id, f"t{i}", rescan_id % 2, capacity[rescan_id], 0, 5, rng.random())
        for rescan_id in capacity
        for i in rng.sample(range(14), 6)
    ]
    schema = (
        "rescan_id long, txn_id string, scan long, copies long, days_late int, likeness int, "
        "match_probability double"
    )
    expected = {}
    for rescan_id, txn_id, scan, *_ in sorted(pairs, key=lambda pair: -pair[-1]):
        if capacity[rescan_id] and (txn_id, scan) not in expected:
            capacity[rescan_id] -= 1
            expected[txn_id, scan] = rescan_id
    matches = linking._greedy_matching(spark.createDataFrame(pairs, schema)).collect()
    assert sorted(((r.txn_id, r.scan), r.rescan_id) for r in matches) == sorted(
        expected.items()
    )


def test_latest_conclusive_reviews_override_model_prior(spark):
    ledger = [make_ledger_entry(f"t{i}", value=float(i)) for i in range(10)]
    rescans = [make_rescan(i, value=float(i), date="2024-05-07") for i in range(9)]
    verdicts = ("same", "different", "unsure", None)
    reviews = [
        make_review(8 * v + n, n, f"t{n}", verdicts[v])
        for v in range(4)
        for n in range(8)
    ]
    reviews.append(make_review(99, None, "t0", "same"))
    matches = links(spark, [*rescans, make_rescan(9, value=9.0)], ledger, reviews)
    assert matches == dict.fromkeys(range(9)) | {9: "t9"}


def test_links_agree_with_holdout_reviews(spark, sample_data):
    pairs = learning.evaluate_rescan_matches(spark, sample_data).collect()
    reviewed_count_sql = f"""SELECT count(DISTINCT (rescan_id, txn_id))
        FROM '{sample_data}/pair_reviews.parquet' WHERE rescan_id IS NOT NULL"""
    assert 0.15 < len(pairs) / run_sql(sample_data, reviewed_count_sql)[1][0][0] < 0.35
    assert sum(pair.is_linked == pair.is_same for pair in pairs) / len(pairs) > 0.9


@pytest.mark.parametrize(
    "job", [learning.match_rescans, learning.evaluate_rescan_matches]
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
