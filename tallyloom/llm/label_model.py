"""Generative label model that combines noisy, correlated votes into a class probability.

As in Ratner et al., "Data Programming", 2016, the true label is latent and the outputs of the
voters (labelling functions) depend on it. Each vote also depends on one parent voter, following
the tree of strongest dependencies (Chow and Liu, 1968), so correlated voters are not counted twice.
The tree and all rates are fitted jointly by expectation-maximisation (EM), using known labels in
place of the latent ones where available.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyloom.llm.regression import logistic
from tallyloom.settings import ConfigLimit
from tallyloom.sources.scratch import materialize_with_metrics

EM_ITERATIONS = 25

# Maximum distinct vote patterns to collect to the driver. Above this, executors aggregate them.
MAX_LOCAL_PATTERNS = ConfigLimit("spark.tallyloom.maxLocalVotePatterns", 100_000)

# Smoothing prior: pseudo-count per class, and a voter's firing rate on its own and the other class.
_PRIOR_TEXTS = 1.0
_FITS_RIGHTLY = 0.1
_FITS_WRONGLY = 0.001

# Maps each vote pattern to the probability of the positive class.
_Posterior = Callable[[np.ndarray], np.ndarray]


class LabelModel(NamedTuple):
    """Fitted label model parameters and per-voter statistics.

    ``rates[y, p, v]`` is the probability that voter ``v`` fires given class ``y`` and parent vote
    ``p``. ``accuracy`` is the fraction of each voter's votes that are correct, and ``correlations``
    holds the within-class correlations between voters. The first voter is its own parent.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    coverage: np.ndarray
    accuracy: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        polarities: Sequence[bool],
        iterations: int = EM_ITERATIONS,
    ) -> "LabelModel":
        """Fit on all rows, using the ``votes`` bitmask and the nullable ``positive`` label.

        ``polarities`` indicates whether each voter votes for the positive class.
        """
        polarities = np.array(polarities, bool)
        moments_fn = _make_moments_fn(votes_df, len(polarities))
        # Initialise with a weighted vote in which correlated voters share the weight of one vote.
        pooled_model = cls._from_moments(moments_fn(np.zeros_like), polarities)
        weights = np.where(polarities, 1, -1) / (pooled_model.correlations**2).sum(
            axis=1
        )
        model = cls._from_moments(
            moments_fn(partial(_initial_posterior, weights)), polarities
        )
        for _ in range(iterations):
            model = cls._from_moments(moments_fn(model.posterior), polarities)
        return model

    @property
    def posterior(self) -> _Posterior:
        """A serialisable function that maps vote patterns to positive-class probabilities."""
        return partial(_posterior, self.prior, self.parents, self.rates)

    @classmethod
    def _from_moments(cls, moments: np.ndarray, polarities: np.ndarray) -> "LabelModel":
        voter_ids = np.arange(len(polarities))
        is_correct = np.stack([~polarities, polarities])
        prior_rates = np.where(is_correct, _FITS_RIGHTLY, _FITS_WRONGLY)
        prior_rates = np.stack([1 - prior_rates, prior_rates], axis=1)
        joint = moments + _PRIOR_TEXTS * np.einsum(
            "yai,ybj->yabij", prior_rates, prior_rates
        )
        marginal = joint.sum(axis=2)[..., 0]
        class_counts = marginal.sum(axis=1)[:, 0]
        independent_joint = np.einsum(
            "yai,ybj,y->yabij", marginal, marginal, 1 / class_counts
        )
        parents = _maximum_spanning_tree(
            (joint * np.log(joint / independent_joint)).sum(axis=(0, 1, 2))
        )

        parent_joint = joint[..., parents, voter_ids]
        # Smooth towards the child's marginal rate, which matters when a parent's vote is rare.
        marginal_rates = (marginal[:, 1] / class_counts[:, None])[:, None]
        rates = (parent_joint[:, :, 1] + marginal_rates) / (
            parent_joint.sum(axis=2) + 1
        )
        rates[..., 0] = marginal_rates[..., 0]

        covariance = (joint - independent_joint)[:, 1, 1].sum(axis=0)
        stddev = np.sqrt(
            (marginal[:, 0] * marginal[:, 1] / class_counts[:, None]).sum(axis=0)
        )
        correlations = covariance / np.outer(stddev, stddev)
        np.fill_diagonal(correlations, 1)
        vote_counts = marginal[:, 1].sum(axis=0)
        accuracy = (marginal[:, 1] * is_correct).sum(axis=0) / vote_counts
        prior = class_counts[1] / class_counts.sum()
        coverage = vote_counts / class_counts.sum()
        return cls(prior, parents, rates, coverage, accuracy, correlations)


def _initial_posterior(shares: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return (_unpack_votes(votes, len(shares)) @ shares / 2).clip(0, 1)


def _posterior(
    prior: float, parents: np.ndarray, rates: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    fired = _unpack_votes(votes, len(parents))
    fire_probs = rates[:, fired[:, parents], np.arange(len(parents))]
    loglik_negative, loglik_positive = np.log(
        np.where(fired, fire_probs, 1 - fire_probs)
    ).sum(axis=2)
    return logistic(loglik_positive - loglik_negative + np.log(prior / (1 - prior)))


def _make_moments_fn(
    votes_df: DataFrame, voters: int
) -> Callable[[_Posterior], np.ndarray]:
    patterns = votes_df.groupBy("votes", col("positive").cast("double")).count()
    patterns, metrics = materialize_with_metrics(patterns, patterns=count("*"))
    if metrics["patterns"] <= MAX_LOCAL_PATTERNS.of(votes_df.sparkSession):
        return partial(
            _compute_moments,
            patterns.toArrow().sort_by("positive").sort_by("votes"),
            voters,
        )

    def compute_distributed_moments(posterior: _Posterior) -> np.ndarray:
        def compute_batch_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                moments = _compute_moments(batch, voters, posterior).ravel()
                yield pa.record_batch(
                    {"cell": np.arange(len(moments)), "texts": moments}
                )

        totals = (
            patterns.mapInArrow(compute_batch_moments, "cell long, texts double")
            .groupBy("cell")
            .sum("texts")
        )
        return (
            totals.toArrow()
            .sort_by("cell")[1]
            .to_numpy()
            .reshape(2, 2, 2, voters, voters)
        )

    return compute_distributed_moments


def _compute_moments(
    patterns: pa.Table | pa.RecordBatch, voters: int, posterior: _Posterior
) -> np.ndarray:
    """Return expected text counts for each class and pair of votes.

    Entry ``[y, a, b, i, j]`` covers class ``y`` with voter ``i`` voting ``a`` and ``j`` voting ``b``.
    """
    votes, labels, counts = (
        column.to_numpy(zero_copy_only=False) for column in patterns.columns
    )
    fired = _unpack_votes(votes, voters)
    positive_prob = np.where(np.isnan(labels), posterior(votes), labels)
    one_hot = np.concatenate([1 - fired, fired], axis=1).astype(float)
    pair_counts = [
        (one_hot.T * prob * counts) @ one_hot
        for prob in (1 - positive_prob, positive_prob)
    ]
    return np.reshape(pair_counts, (2, 2, voters, 2, voters)).swapaxes(2, 3)


def _unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(voters)) & 1


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree rooted at the first voter."""
    weights, parents = weights.round(6), np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
