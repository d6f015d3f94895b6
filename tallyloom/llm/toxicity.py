"""A toxicity classifier trained with weak supervision.

1. Lexicons are mined from all hand-labelled texts and added to the hand-written labeling functions.
2. Every labeling function is applied to every text. A generative label model estimates their
   accuracies and correlations, and assigns each text a posterior label.
3. A logistic regression over terms is trained on those soft labels. Through co-occurrence it also
   learns weights for words that no labeling function covers. Scoring needs only this model.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.arrays import to_list_array, chunk_bounds, list_parent_indices
from tallyloom.llm.corpus import materialize, text_or_empty
from tallyloom.llm.label_model import LabelModel
from tallyloom.llm.regression import SparseRows, fit_logistic, logistic
from tallyloom.llm.terms import TermBags, compute_term_evidence
from tallyloom.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    LabelingFunction,
    mine_lexicons,
    vote_bitmask,
)
from tallyloom.operators.joins import LookupTable
from tallyloom.settings import get_shuffle_partitions

DEFAULT_THRESHOLD = 0.5

# Added to the word count in length normalisation, so that one word cannot dominate a short text.
_LENGTH_SMOOTHING_WORDS = 64
_SAMPLE_PARTITIONS = 16


class TrainingConfig(NamedTuple):
    """Training hyperparameters. Lexicon mining and the label model always use all rows.

    A mined lexicon has at most ``lexicon_terms`` terms. The classifier uses at most
    ``classifier_terms`` terms and is trained on at most ``sample_rows`` distinct, untruncated texts.
    """

    sample_rows: int = 30_000
    lexicon_terms: int = 1000
    classifier_terms: int = 2000
    penalty: float = 2e-6
    steps: int = 60


class ToxicityModel(NamedTuple):
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        labelers: Sequence[LabelingFunction] = ENGLISH_LABELING_FUNCTIONS,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the ``text`` column of ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

        Labels that are null or match no document are ignored, and multiple labels for a document
        are averaged. Without labels, only the labeling functions provide supervision. If no term
        separates toxic from non-toxic texts, as with empty input, all texts get the same score.
        """
        if not labelers:
            raise ValueError("at least one voter is needed")
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        label_lookup = LookupTable(_aggregate_labels(texts, labels), ["doc_id"])
        if not label_lookup.is_empty():
            base_rate = label_lookup.table.agg(avg("positive")).first()[0]
            labelled = label_lookup.join(texts, ["text"])
            labelers = [
                *labelers,
                *mine_lexicons(labelled, base_rate, config.lexicon_terms),
            ]

        votes = texts.select(
            "doc_id",
            _sampling_hash(),
            vote_bitmask(col("text"), labelers).alias("votes"),
        )
        votes = materialize(
            label_lookup.join(materialize(votes), ["lot"], "left").drop("doc_id")
        )
        label_model = LabelModel.fit(
            votes, [labeler.says_toxic for labeler in labelers]
        )
        sample = materialize(
            _draw_sample(texts, votes, label_model, config.sample_rows)
        )
        return cls(tuple(labelers), label_model, *_train_classifier(sample, config))

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text. Null is treated as an empty string."""
        terms = self.terms
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                logistic(_extract_features(texts, terms).times(weights) + bias)
            )

        return predict_proba(text.cast("string"))

    def voter_report(self) -> list[dict]:
        """Return each labeling function's coverage, accuracy, parent and correlation with it."""
        model = self.label_model
        return [
            {
                "voter": labeler.name,
                "coverage": float(model.coverage[i]),
                "accuracy": float(model.accuracy[i]),
                "depends_on": self.voters[parent].name if i else None,
                "correlation": float(model.correlations[i, parent]) if i else None,
            }
            for i, (labeler, parent) in enumerate(
                zip(self.voters, model.parents, strict=True)
            )
        ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for each row, including duplicates, without a shuffle.

    A score of exactly 0.5 is predicted toxic. Empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(col("text")) < threshold)


def _aggregate_labels(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labels = texts.limit(0).withColumn("toxic", lit(0))
    is_toxic = (col("toxic").cast("double") > 0).cast("double").alias("positive")
    valid_labels = labels.select(col("doc_id").cast("long"), is_toxic).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("positive").alias("positive"))


def _sampling_hash() -> Column:
    return shiftrightunsigned(xxhash64("text"), 1).alias("lot")


def _draw_sample(
    texts: DataFrame, votes: DataFrame, model: LabelModel, sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes, each with its toxicity probability."""
    posterior_fn = model.posterior

    @arrow_udf("double")
    def posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(posterior_fn(vote_masks.to_numpy()))

    distinct_count = votes.agg(approx_count_distinct("lot")).first()[0]
    candidates = votes.filter(
        col("lot") / 2.0**63 < 2 * sample_size / max(distinct_count, 1)
    )
    by_text = candidates.groupBy("lot").agg(
        F.max("votes").alias("votes"), avg("positive").alias("positive")
    )
    soft_label = coalesce("positive", posterior("votes")).alias("positive")
    sampled = broadcast(
        by_text.orderBy("lot").limit(sample_size).select("lot", soft_label)
    )
    distinct_texts = (
        texts.select(_sampling_hash(), "text")
        .join(sampled, "lot")
        .dropDuplicates(["lot"])
    )
    # The sample is small but expensive to process, so stop AQE from coalescing it into one task.
    return distinct_texts.repartition(
        min(get_shuffle_partitions(texts.sparkSession), _SAMPLE_PARTITIONS)
    )


def _train_classifier(
    sample: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], np.ndarray, float]:
    """Fit the logistic regression and return its terms, weights and bias."""
    soft_label = col("positive")
    num_rows, num_positives = sample.agg(
        count("*"), zeroifnull(F.sum(soft_label))
    ).first()
    base_rate = (num_positives + 0.1) / (num_rows + 1)
    term_scores = (
        compute_term_evidence(sample, base_rate)
        .groupBy("term")
        .agg(F.max("evidence").alias("most"))
    )
    top_terms = term_scores.orderBy(desc("most"), "term").limit(config.classifier_terms)
    terms = tuple(sorted(row.term for row in top_terms.collect()))
    if not terms or num_positives == num_rows:
        return (), np.zeros(0), float(np.log(base_rate / (1 - base_rate)))

    @arrow_udf("array<struct<place: int, value: double>>")
    def featurize(texts: pa.Array) -> pa.Array:
        rows, *entries, _ = _extract_features(texts, terms)
        return to_list_array(
            pa.StructArray.from_arrays(entries, ["place", "value"]), rows, len(texts)
        )

    examples = sample.select("lot", "positive", featurize("text").alias("row"))
    examples = examples.toArrow().sort_by("lot")
    feature_rows = examples["row"].combine_chunks()
    entries = (column.to_numpy() for column in feature_rows.flatten().flatten())
    features = SparseRows(
        list_parent_indices(feature_rows), *entries, (num_rows, len(terms))
    )
    targets = examples["positive"].to_numpy()
    return terms, *fit_logistic(features, targets, config.penalty, config.steps)


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> SparseRows:
    """Return one row per text of sublinear term frequencies, divided by sqrt(smoothed length)."""
    entries = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0))]
    for chunk in chunk_bounds(texts):
        bags = TermBags.of(texts[chunk], terms)
        rows, term_indices, counts = bags.find(terms)
        values = (1 + np.log(counts)) / np.sqrt(
            bags.n_words[rows] + _LENGTH_SMOOTHING_WORDS
        )
        entries.append((chunk.start + rows, term_indices, values))
    return SparseRows(
        *map(np.concatenate, zip(*entries, strict=True)), (len(texts), len(terms))
    )
