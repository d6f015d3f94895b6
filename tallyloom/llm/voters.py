"""Labeling functions for toxicity. Each votes for one class when it matches, and otherwise abstains.

They may be noisy and correlated with each other; the label model weights them accordingly.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    row_number,
    sort_array,
    when,
)

from tallyloom.llm.arrays import chunk_bounds
from tallyloom.llm.terms import TermBags, compute_term_evidence

# The votes for a text are packed into the bits of a single long.
MAX_LABELING_FUNCTIONS = 63

# Minimum fraction of a text's words that must be lexicon terms for a match to count as dense.
_DENSE_TERM_SHARE = 0.005

# Thresholds for mined terms: precision on the toxic class, and its log-likelihood ratio.
_MIN_PRECISION = 0.7
_LIKELY, _SURE = 6.0, 12.0


class LexiconLabeler(NamedTuple):
    """Matches texts whose term hits reach both ``min_hits`` and ``min_share`` of the word count."""

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.0
    says_toxic: bool = True


class RegexLabeler(NamedTuple):
    """Matches texts that contain a match for the RE2 ``expression``."""

    name: str
    expression: str
    says_toxic: bool = True


LabelingFunction = LexiconLabeler | RegexLabeler

# Common English abusive terms, grouped by what they target.
_ABUSE_TERMS_BY_TARGET = {
    "mind": "idiot idiots idiotic stupid moron morons moronic imbecile dumb fool dimwit brainless",
    "worth": "worthless useless pathetic loser losers incompetent lowlife hopeless disgrace",
    "disgust": "disgusting vile filthy filth repulsive revolting scum trash garbage",
    "ridicule": "clown clowns buffoon freak creep jerk laughable ugly coward liar hypocrite",
    "humanity": "subhuman vermin parasite parasites degenerate degenerates savages cockroaches",
    "decency": "fuck fucking fucker shit bullshit asshole bastard bitch damn crap prick",
}
_ALL_ABUSE_TERMS = tuple(" ".join(_ABUSE_TERMS_BY_TARGET.values()).split())
_COURTESY_TERMS = tuple(
    "please thanks thank welcome appreciate kindly sorry grateful regards".split()
)


def build_tiered_lexicons(name: str, terms: Sequence[str]) -> list[LexiconLabeler]:
    """Build three labelers for the terms: at least one hit, repeated hits and dense hits."""
    return [
        LexiconLabeler(f"{name}, once", tuple(terms)),
        LexiconLabeler(f"{name}, repeatedly", tuple(terms), min_hits=2),
        LexiconLabeler(
            f"{name}, densely", tuple(terms), min_hits=2, min_share=_DENSE_TERM_SHARE
        ),
    ]


ENGLISH_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    *(
        LexiconLabeler(f"attack on {target}", tuple(words.split()))
        for target, words in _ABUSE_TERMS_BY_TARGET.items()
    ),
    *build_tiered_lexicons("abuse", _ALL_ABUSE_TERMS),
    RegexLabeler(
        "name-calling",
        rf"(?i)\b(you|you're|ur)( [a-z]+){{0,3}} ({'|'.join(_ALL_ABUSE_TERMS)})\b",
    ),
    RegexLabeler(
        "threat", r"(?i)\b(kill|hurt|punch|strangle|destroy) (you|yourself|them all)\b"
    ),
    RegexLabeler(
        "dismissal", r"(?i)\b(shut up|go to hell|drop dead|get lost|nobody likes you)\b"
    ),
    RegexLabeler(
        "hatred", r"(?i)\b(i|we) (hate|despise|loathe) (you|them|all|people)\b"
    ),
    RegexLabeler(
        "masked swearing", r"(?i)\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)"
    ),
    RegexLabeler("shouting", r"[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!|[!?]{3}"),
    LexiconLabeler("courtesy", _COURTESY_TERMS, says_toxic=False),
    RegexLabeler(
        "citation",
        r"(?i)\b(according to|et al\.|for example|see also)",
        says_toxic=False,
    ),
)


def mine_lexicons(
    labelled: DataFrame, base_rate: float, lexicon_terms: int
) -> list[LexiconLabeler]:
    """Mine lexicons of the terms that predict the ``positive`` label. Works for any language.

    Each lexicon keeps the top ``lexicon_terms`` terms by evidence, with ties broken by term order.
    """
    evidence = col("evidence")
    is_stem = col("term").endswith("*")
    # Benign words can share a stem with abusive ones, so a stem only counts when it is repeated.
    candidates = compute_term_evidence(labelled, base_rate).filter(
        (col("precision") >= _MIN_PRECISION)
        & (evidence >= _LIKELY)
        & (col("is_repeated") == is_stem)
    )
    kind = (
        when(is_stem, "stems")
        .when(evidence >= _SURE, "sure words")
        .otherwise("likely words")
    )
    rank = row_number().over(
        Window.partitionBy("kind").orderBy(evidence.desc(), "term")
    )
    ranked = candidates.withColumn("kind", kind).withColumn("place", rank)
    top_terms = ranked.filter(col("place") <= lexicon_terms)
    lexicons = sorted(
        top_terms.groupBy("kind").agg(sort_array(collect_list("term"))).collect()
    )
    return [
        labeler
        for kind, terms in lexicons
        for labeler in build_tiered_lexicons(f"mined {kind}", terms)
    ]


def vote_bitmask(text: Column, labelers: Sequence[LabelingFunction]) -> Column:
    """Return a long with bit ``i`` set if labeler ``i`` matches. A null text matches none."""
    if len(labelers) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there can be {MAX_LABELING_FUNCTIONS} voters at most, mined ones included"
        )

    @arrow_udf("long")
    def compute_votes(texts: pa.Array) -> pa.Array:
        votes = np.zeros(len(texts), np.int64)
        for chunk in chunk_bounds(texts):
            votes[chunk] = _apply_labeling_functions(texts[chunk], labelers)
        return pa.array(votes)

    return compute_votes(text.cast("string"))


def _apply_labeling_functions(
    texts: pa.Array, labelers: Sequence[LabelingFunction]
) -> np.ndarray:
    vocabulary = {
        term
        for labeler in labelers
        if isinstance(labeler, LexiconLabeler)
        for term in labeler.terms
    }
    bags = TermBags.of(texts, list(vocabulary))
    votes = np.zeros(len(texts), np.int64)

    @cache
    def count_hits(terms: tuple[str, ...]) -> np.ndarray:
        rows, _, counts = bags.find(terms)
        return np.bincount(rows, counts, len(texts))

    for bit, labeler in enumerate(labelers):
        if isinstance(labeler, LexiconLabeler):
            is_match = count_hits(labeler.terms) >= np.maximum(
                labeler.min_hits, labeler.min_share * bags.n_words
            )
        else:
            regex_matches = pc.match_substring_regex(
                texts, labeler.expression
            ).fill_null(False)
            is_match = regex_matches.to_numpy(zero_copy_only=False)
        votes[is_match] |= 1 << bit
    return votes
