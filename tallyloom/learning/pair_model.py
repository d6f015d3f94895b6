"""Fellegi-Sunter record linkage model, fitted to pair counts aggregated in Spark."""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, map_from_arrays

# Maps comparison name -> comparison level -> probability or weight.
ComparisonTable = dict[str, dict[str, float]]
# A pair's comparison levels, in comparison order.
ComparisonVector = tuple[str, ...]

# Weight of the initial m-probabilities as a fraction of the pairs; prevents label switching.
_PRIOR_WEIGHT = 0.05
_MIN_PRIOR_PAIRS = 10
_FIT_ITERATIONS = 100


class PairModel(NamedTuple):
    """Model of a pair's match log odds: ``prior`` plus an ``evidence`` weight per comparison."""

    prior: float
    evidence: ComparisonTable

    @classmethod
    def fit(
        cls,
        candidates: Counter[ComparisonVector],
        non_matches: Counter[ComparisonVector],
        initial_m_probs: ComparisonTable,
        anchor: str,
    ) -> Self:
        """Fit by expectation maximisation, starting from ``initial_m_probs``.

        ``non_matches`` counts pairs known not to match; ``candidates`` counts unlabelled pairs.
        The m-probabilities of the ``anchor`` comparison stay fixed. Otherwise, when nearly all
        candidates match, the fit would explain the rest as a rare kind of match.
        """
        uniform = {
            name: dict.fromkeys(probs, 1 / len(probs))
            for name, probs in initial_m_probs.items()
        }
        u_probs = _smoothed_frequencies(non_matches, uniform, start_weight=2)
        n_pairs = candidates.total()
        m_probs, n_matches = initial_m_probs, n_pairs / 2
        for _ in range(_FIT_ITERATIONS):
            prior = math.log((n_matches + 1) / (n_pairs - n_matches + 1))
            model = cls(prior, _log_ratios(m_probs, u_probs))
            expected_matches = {
                v: count * model.probability(v)
                for v, count in sorted(candidates.items())
            }
            m_probs = _smoothed_frequencies(
                expected_matches,
                initial_m_probs,
                _MIN_PRIOR_PAIRS + _PRIOR_WEIGHT * n_pairs,
            )
            m_probs[anchor] = initial_m_probs[anchor]
            n_matches = sum(expected_matches.values())
        return model

    def probability(self, vector: ComparisonVector) -> float:
        log_odds = self.prior + sum(map(dict.get, self.evidence.values(), vector))
        return 1 / (1 + math.exp(-log_odds))

    def probability_column(self) -> Column:
        """Return :meth:`probability` as an expression over one column per comparison."""
        log_odds = lit(self.prior)
        for name, weights in self.evidence.items():
            lookup = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
            log_odds += lookup[col(name)]
        return 1 / (1 + exp(-log_odds))


def _smoothed_frequencies(
    pair_counts: Mapping[ComparisonVector, float],
    prior_probs: ComparisonTable,
    start_weight: float,
) -> ComparisonTable:
    """Return each level's frequency among weighted pairs, smoothed towards ``prior_probs``."""
    total = sum(pair_counts.values()) + start_weight
    frequencies = {
        name: {
            level: prob * start_weight / total for level, prob in level_probs.items()
        }
        for name, level_probs in prior_probs.items()
    }
    for vector, weight in pair_counts.items():
        for name, level in zip(frequencies, vector):
            frequencies[name][level] += weight / total
    return frequencies


def _log_ratios(
    numerators: ComparisonTable, denominators: ComparisonTable
) -> ComparisonTable:
    return {
        name: {
            level: math.log(prob / denominators[name][level])
            for level, prob in level_probs.items()
        }
        for name, level_probs in numerators.items()
    }
