import zlib
from statistics import mean

import numpy as np
import pytest

from tallyloom.llm import gru
from tallyloom.llm.jobs import document_languages, read_corpus_table
from tallyloom.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    filter_identified_docs,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    get_plan_nodes,
    random_text,
    write_corpus,
)

# Synthetic languages. The last two use the same letters and differ only in letter order.
SYLLABLES = {"aa": ["ka", "lo", "mé"], "bb": ["tsu", "ri"], "cc": ["ust", "ir"]}
FAST_TRAINING = TrainingConfig(sample_rows=30, steps=120)


def make_labelled_rows():
    languages = list(SYLLABLES) * 20
    return [
        (i, random_text(i, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, make_labelled_rows()), FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(array.astype(float) for array in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, (6, 5))
    symbols[4:, 0] = gru.PADDING
    _, gradient = gru.loss_and_gradient(network, symbols, labels)
    for name, array in network._asdict().items():
        delta = 1e-6 * rng.standard_normal(array.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                network._replace(**{name: perturbed}), symbols, labels
            )[0]
            for perturbed in (array + delta, array - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-4
        )


def reference_probabilities(network, data):
    """Compute class probabilities with a textbook bidirectional GRU, one byte at a time."""
    logits = np.tile(network.bias.T.astype(float), (len(data), 1))
    for direction, positions in enumerate(
        [range(len(data)), reversed(range(len(data)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for position in positions:
            input_proj = network.inputs[:, 257 * direction + data[position]]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("memory", [0, 9], ids=["short memory", "memory beyond a slab"])
def test_chunked_inference_matches_sequential_reference(monkeypatch, memory):
    monkeypatch.setattr(gru, "_LANE_STEPS", 70)
    monkeypatch.setattr(gru, "_SLAB_VALUES", 2_000)
    rng = np.random.default_rng(2)
    network = gru.init_network(4, 3, rng)
    network.inputs[0] += memory
    texts = [rng.integers(0, 256, size) for size in (5, 1_500, 0, 69, 349, 350, 800)]
    stream = np.concatenate([[*text, gru.PADDING] for text in texts]).astype(np.int16)[
        :-1
    ]
    predicted = np.concatenate(
        list(gru.predict_probabilities(network, stream)), axis=1
    ).T
    expected = np.concatenate(
        [reference_probabilities(network, text) for text in texts]
    )
    assert np.abs(predicted[stream != gru.PADDING] - expected).max() < 2e-5


def test_scores_match_reference_on_multi_chunk_texts(spark, model):
    texts = [
        random_text(seed, n_words, [*SYLLABLES["bb"], "ir"])
        for seed, n_words in enumerate([1, 30, 900])
    ]
    predictions = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    for text, row in zip(texts, predictions, strict=True):
        pooled = reference_probabilities(model.network, text.encode()).mean(axis=0)[:-1]
        assert row.lang_pred == model.languages[pooled.argmax()]
        assert row.score == pytest.approx(pooled.max(), abs=1e-5)


def test_ties_are_broken_alphabetically(spark, model):
    network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    predictions = identify_languages(
        documents(spark, [(1, "tsuri")]), model._replace(network=network)
    )
    assert collect_multiset(predictions) == {(1, "aa", 0.25): 1}


def test_rejects_unknown_languages_and_gibberish_but_keeps_sample(spark, sample_data):
    sample = read_corpus_table(spark, sample_data)
    fitted = LanguageModel.fit(sample)
    out_of_distribution_texts = [
        "Сегодня утром мы гуляли в парке и говорили о погоде.",
        "今天早上我们在公园里散步。",
        "qwzx kkkk jjjj vvvv zzzz",
        "xkcd pmvq wyzj fgbk qpzm",
    ]
    assert filter_identified_docs(
        documents(spark, list(enumerate(out_of_distribution_texts))), fitted
    ).isEmpty()
    assert filter_identified_docs(sample, fitted).count() >= 0.99 * sample.count()


def test_identifies_held_out_sample_documents(spark, sample_data):
    ground_truth = read_corpus_table(spark, sample_data).select("doc_id", "lang")
    rows = document_languages(spark, sample_data).join(ground_truth, "doc_id").collect()
    assert len(rows) == ground_truth.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in make_labelled_rows()
    ]
    predictions = document_languages(spark, write_corpus(tmp_path, rows))
    assert set(collect_multiset(predictions, "doc_id", "lang_pred")) == {
        (i, lang) for i, _, lang in make_labelled_rows()
    }


def test_edge_case_rows(spark, model):
    text = random_text(99, 20, SYLLABLES["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 😀"),
        (None, text),
        (5, text, "aa"),
        (5, text, "aa"),
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model)
    assert collect_multiset(predictions.filter("score = 0")) == {
        (i, "und", 0.0): 1 for i in (1, 2, 3)
    }
    assert collect_multiset(
        predictions.filter("score > 0.9"), "doc_id", "lang_pred"
    ) == {(None, "cc"): 1, (5, "cc"): 2}
    assert collect_multiset(filter_identified_docs(docs, model)) == collect_multiset(
        docs.filter(docs.text == text)
    )


def test_long_text_is_scored_without_truncation(spark, model):
    head = random_text(1, 2_000, SYLLABLES["aa"])
    tail = random_text(2, 6_000, SYLLABLES["bb"])
    (row,) = identify_languages(
        documents(spark, [(1, head * 25 + tail * 25)]), model
    ).collect()
    assert row.lang_pred == "bb"
    assert row.score == pytest.approx(len(tail) / len((head + tail).encode()), abs=0.03)


def test_labels_spans_and_rejects_mixed_language_text(spark, model):
    parts = [
        random_text(7, 99, syllables).encode()[:700].decode(errors="ignore")
        for syllables in SYLLABLES.values()
    ]
    docs = documents(spark, [(1, "".join(parts)), (2, None)])
    labels = [
        span.lang
        for span in model.spans(docs).collect()
        for _ in range(span.start, span.end)
    ]
    ground_truth = [lang for lang, part in zip(SYLLABLES, parts) for _ in part.encode()]
    assert mean(a == b for a, b in zip(labels, ground_truth, strict=True)) > 0.9
    assert filter_identified_docs(docs, model).isEmpty()


def test_training_ignores_duplicate_and_invalid_rows(spark, model):
    rows = make_labelled_rows()
    rows = [
        *reversed(rows),
        *[rows[0]] * 200,
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, "ka lo", None),
    ]
    retrained = LanguageModel.fit(documents(spark, rows), FAST_TRAINING)
    assert retrained.languages == model.languages
    assert all(map(np.array_equal, retrained.network, model.network))


def test_unlabelled_single_label_and_empty_inputs(spark, model):
    unlabelled = documents(spark, [(1, "ka lo")])
    single_label = documents(spark, [(1, "ka lo", "aa")])
    assert collect_multiset(
        identify_languages(unlabelled, LanguageModel.fit(unlabelled))
    ) == {(1, "und", 0): 1}
    (row,) = identify_languages(
        single_label, LanguageModel.fit(single_label, FAST_TRAINING)
    ).collect()
    assert tuple(row) == (1, "aa", pytest.approx(1, abs=0.02))
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_prediction_does_not_shuffle(spark, sample_data, model):
    docs = read_corpus_table(spark, sample_data)
    assert "Exchange" not in get_plan_nodes(identify_languages(docs, model))
