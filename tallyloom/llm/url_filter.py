"""URL allowlists and blocklists, implemented as a broadcast trie.

The trie is keyed by host labels in reverse order, followed by path segments. A single traversal
visits every rule that matches a URL, from the most general to the most specific, and its cost does
not depend on the number of rules. Pages are never shuffled.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.llm.corpus import batch_for_broadcast, materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_CHARS = 8 * 1024 * 1024

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PATH_SEGMENT_RE = re.compile(r"[^/]*/|[^/]+")

# A node is a dict keyed by label or segment. These sentinel keys hold a host's path trie, the rule
# that ends at the node, and the rules that end within the next segment, grouped by prefix length.
_PATHS, _RULE, _UNFINISHED = range(3)

# Matches compare by precedence: more host labels, then a longer path, then block over allow.
_MATCH_TYPE = pa.struct(
    {
        "labels": pa.int32(),
        "chars": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each row's ``url``, keeping duplicates.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. It is ASCII-lowercased
    and keeps any port or user info. The path runs from there to ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. The rule with the longest host wins; ties go to the longest
    path, then to a block rule. If no rule matches, ``rule`` is null and the verdict is ``default``.
    URLs are never truncated. A null ``page_id`` is passed through, and empty input returns no
    rows.

    Each trie holds at most ``max_trie_chars`` characters of rules. A larger rule list, such as one
    from ``DataFrame.toLocalIterator``, is applied in multiple passes with the same result.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    parsed = pages.select(
        col("page_id").cast("long"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
    )
    best_match = lit(None)
    rule_batches = batch_for_broadcast(
        rules, lambda rule: len(rule.host) + len(rule.path) + 1, max_trie_chars
    )
    for batch_index, rule_batch in enumerate(rule_batches):
        if batch_index:
            parsed = materialize(parsed)
            best_match = col("best")
        trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rule_batch))
        parsed = parsed.withColumn("best", greatest(best_match, _best_match(trie)))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return parsed.select("page_id", "host", "path", "best.rule", verdict)


def _build_trie(rules: Iterable[UrlRule]) -> dict:
    root: dict = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"not a rule: {verdict} {host}{path}")
        host = host.translate(_LOWER_CASE)
        labels = host.split(".")
        segments = _PATH_SEGMENT_RE.findall(path)
        keys = [*reversed(labels), _PATHS, *segments, _RULE]
        if segments and not path.endswith("/"):
            keys[-2:] = [_UNFINISHED, len(segments[-1]), segments[-1]]
        node = root
        for key in keys[:-1]:
            node = node.setdefault(key, {})
        match = (len(labels), len(path), verdict, host + path)
        node[keys[-1]] = max(match, node.get(keys[-1], match))
    return root


def _best_match(trie: Broadcast) -> Column:
    """Return the highest-precedence match for each row's ``host`` and ``path``.

    Each distinct host is looked up once per batch, and paths only for hosts with path rules.
    """

    @arrow_udf(from_arrow_type(_MATCH_TYPE))
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        encoded_hosts = hosts.dictionary_encode()
        host_indices = encoded_hosts.indices.to_numpy()
        path_tries = [
            list(_iter_path_tries(trie.value, host))
            for host in encoded_hosts.dictionary.to_pylist()
        ]
        has_path_rules = np.array(
            [any(node.keys() - {_RULE} for node in roots) for roots in path_tries], bool
        )
        encoded_paths = pc.if_else(
            has_path_rules[host_indices], paths, ""
        ).dictionary_encode()
        pairs = host_indices.astype(np.int64) << 32 | encoded_paths.indices.to_numpy()
        pairs, pair_indices = np.unique(pairs, return_inverse=True)
        lookups = zip(
            pairs >> 32, encoded_paths.dictionary.take(pairs & 0xFFFFFFFF).to_pylist()
        )
        matches = [
            _find_longest_match(path_tries[host_index], path)
            for host_index, path in lookups
        ]
        return pa.array(matches, _MATCH_TYPE).take(pair_indices)

    return match_urls("host", "path")


def _iter_path_tries(node: dict, host: str) -> Iterator[dict]:
    """Yield the path tries of the host and of each of its parent domains."""
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield node[_PATHS]


def _find_longest_match(roots: list[dict], path: str) -> tuple | None:
    return max(
        (match for root in roots for match in _iter_path_matches(root, path)),
        default=None,
    )


def _iter_path_matches(node: dict, path: str) -> Iterator[tuple]:
    for segment in (*_PATH_SEGMENT_RE.findall(path), ""):
        if _RULE in node:
            yield node[_RULE]
        for length, matches_by_prefix in node.get(_UNFINISHED, {}).items():
            if segment[:length] in matches_by_prefix:
                yield matches_by_prefix[segment[:length]]
        if (node := node.get(segment)) is None:
            return
