"""The insults here, real words or not, are made up for the tests and aimed at nobody."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyloom.llm.jobs import read_corpus_table, toxicity_scores
from tallyloom.llm.label_model import MAX_LOCAL_PATTERNS, LabelModel
from tallyloom.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tallyloom.llm.voters import (
    LexiconLabeler,
    RegexLabeler,
    build_tiered_lexicons,
    mine_lexicons,
    vote_bitmask,
)
from tallyloom.settings import overridden
from tests.llm.support import (
    collect_multiset,
    documents,
    edit_words,
    get_plan_nodes,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
    write_corpus,
)

KNOWN_ABUSE = ["idiot", "worthless", "scum", "clown"]
UNKNOWN_ABUSE = ["zqx", "wvjz", "xxqw"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_abusive_text(seed, words, hits=3):
    return f"{random_text(seed, 40)} {' '.join(random.Random(seed).choices(words, k=hits))}"


def make_corpus(words, size=400):
    """Return ``(doc_id, text)`` rows in which every fifth text is toxic."""
    return [
        (n, random_text(n, 40) if n % 5 else make_abusive_text(n, words))
        for n in range(size)
    ]


def collect_scores(spark, model, *texts):
    rows = score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    return [row.score for row in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model without labels. Half the texts with known abuse also contain an unknown word."""
    unknown_word = UNKNOWN_ABUSE[0]
    rows = [
        (n, text if n % 10 else f"{text} {unknown_word}")
        for n, text in make_corpus(KNOWN_ABUSE)
    ]
    return ToxicityModel.fit(documents(spark, rows))


@pytest.fixture(scope="module")
def simulated(spark):
    """Simulate four accurate labelers (one votes non-toxic) and three copies of a noisy one."""
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.05, 0.4], [0.05, 0.1, 0.02, 0.6, 0.3]
    )
    vote_matrix = (rng.random(vote_rates.shape) < vote_rates)[:, [0, 1, 2, 3, 4, 4, 4]]
    columns = {
        "votes": vote_matrix @ (1 << np.arange(7)),
        "positive": pa.nulls(len(true_labels), pa.float64()),
    }
    return true_labels, vote_matrix, spark.createDataFrame(pa.table(columns))


def test_label_model_estimates_accuracies_and_correlations_without_labels(simulated):
    true_labels, vote_matrix, votes_df = simulated
    polarities = np.arange(7) != 3
    label_model = LabelModel.fit(votes_df, polarities, iterations=100)
    accuracies = [
        np.mean(true_labels[voted] == polarity)
        for voted, polarity in zip(vote_matrix.T, polarities)
    ]
    assert label_model.accuracy == pytest.approx(accuracies, abs=0.04)
    assert label_model.prior == pytest.approx(0.3, abs=0.02)
    assert (
        label_model.correlations[4:, 4:].min()
        > 0.99
        > 0.1
        > abs(label_model.correlations[0, 1:]).max()
    )
    noisy_posterior, accurate_posterior = label_model.posterior(
        np.array([0b1110000, 0b0000011])
    )
    assert noisy_posterior < 0.1 and accurate_posterior > 0.9


def test_label_model_distributed_fit_matches_local_fit(spark, simulated):
    fit_args = [simulated[2], np.arange(7) != 3, 2]
    with overridden(spark, {MAX_LOCAL_PATTERNS.key: 0}):
        distributed_model = LabelModel.fit(*fit_args)
    assert all(map(np.allclose, distributed_model, LabelModel.fit(*fit_args)))


def test_vote_bitmask_for_each_labeler_type(spark):
    labelers = [
        *build_tiered_lexicons("some", ["bad", "awful*"]),
        RegexLabeler("loud", "!{2}"),
        LexiconLabeler("é", ("éa",)),
    ]
    expected = {
        None: 0,
        "badge, awful": 0,
        "“BAD”!!": 0b01001,
        "bad, awfully ÉA": 0b10111,
        f"bad {random_text(1, 500, 'xyz')} bad": 0b00011,
    }
    docs = documents(spark, list(enumerate(expected)))
    assert (
        dict(docs.select("text", vote_bitmask(col("text"), labelers)).collect())
        == expected
    )


def test_lexicon_mining_ignores_near_duplicates_of_one_toxic_text(spark):
    rows = [(text, float(n % 5 == 0)) for n, text in make_corpus(UNKNOWN_ABUSE)]
    rows += [(edit_words(random_text("copied", 200), n), 1.0) for n in range(40)]
    labelled_df = spark.createDataFrame(rows, "text string, positive double")
    lexicons = mine_lexicons(labelled_df, base_rate=120 / 440, lexicon_terms=100)
    assert {term for lexicon in lexicons for term in lexicon.terms} == set(
        UNKNOWN_ABUSE
    )


def test_classifier_learns_out_of_lexicon_word_without_labels(spark, model):
    texts = [
        random_text("a", 40),
        make_abusive_text("b", KNOWN_ABUSE),
        make_abusive_text("c", UNKNOWN_ABUSE[:1]),
    ]
    clean_score, known_score, unknown_score = collect_scores(spark, model, *texts)
    assert clean_score < 0.1 and known_score > 0.9 and unknown_score > 10 * clean_score
    top_terms = {model.terms[i] for i in model.weights.argsort()[-6:]}
    assert top_terms == {*KNOWN_ABUSE, "worth*", UNKNOWN_ABUSE[0]}
    report = {entry["voter"]: entry for entry in model.voter_report()}
    assert report["abuse, once"]["accuracy"] > 0.9


def test_scores_match_full_text_reference_implementation(spark, model):
    def reference_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        counts = Counter([*words, *(f"{word[:5]}*" for word in words if len(word) > 5)])
        weights = dict(zip(model.terms, model.weights))
        total = sum(
            weights.get(term, 0) * (1 + math.log(count))
            for term, count in counts.items()
        )
        return 1 / (1 + math.exp(-model.bias - total / math.sqrt(len(words) + 64)))

    long_text = (
        f"{random_text(1, 200_000)} {make_abusive_text(2, KNOWN_ABUSE, hits=9_000)}"
    )
    rows = with_edge_case_rows(
        [make_abusive_text(3, KNOWN_ABUSE), random_text(4, 50), long_text]
    )
    docs = documents(spark, rows)
    for text, score in docs.select("text", model.score(col("text"))).collect():
        assert score == pytest.approx(reference_score(text))
    expected = Counter(
        (doc_id, int(reference_score(text) >= 0.5)) for doc_id, text in rows
    )
    assert (
        collect_multiset(score_toxicity(docs, model), "doc_id", "predicted") == expected
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes
    assert collect_multiset(non_toxic_df, "doc_id") == Counter(
        row[:1] for row in rows if reference_score(row[1]) < 0.5
    )


def test_fit_handles_edge_case_labels_and_documents(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(0, 1), (0, 0), (1, None), (None, 1), (5_000, 1), (1_000_000, 0)]
    docs = documents(
        spark, with_edge_case_rows([text for _, text in make_corpus(UNKNOWN_ABUSE)])
    )
    fitted_model = ToxicityModel.fit(
        docs, with_clashing_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    null_score, clean_score, toxic_score = collect_scores(
        spark,
        fitted_model,
        None,
        random_text("a", 40),
        make_abusive_text("b", UNKNOWN_ABUSE),
    )
    assert max(null_score, clean_score) < 0.1 and toxic_score > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(n, random_text(n, 40)) for n in range(300)]
    held_out_ids = [n for n, _ in rows if zlib.crc32(b"%d" % n) % 5 == 0]
    rows = [
        (n, make_abusive_text(n, UNKNOWN_ABUSE) if n in held_out_ids else text)
        for n, text in rows
    ]
    labels = {
        "doc_id": range(300),
        "toxic": [int(n in held_out_ids) for n in range(300)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    scored_df = toxicity_scores(spark, write_corpus(tmp_path, rows))
    assert collect_multiset(scored_df, "doc_id", "held_out", "predicted") == {
        (n, n in held_out_ids, 0): 1 for n in range(300)
    }


def test_recall_and_precision_on_held_out_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    confusion_matrix = collect_multiset(
        scored_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_empty_input_produces_constant_model_and_no_rows(spark):
    constant_model = ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_scores(spark, constant_model, None, "idiot") == pytest.approx(
        [0.1, 0.1]
    )
    assert score_toxicity(documents(spark, []), constant_model).isEmpty()


def test_scoring_does_not_shuffle(spark, sample_data, model):
    docs = read_corpus_table(spark, sample_data)
    assert "Exchange" not in get_plan_nodes(score_toxicity(docs, model))
