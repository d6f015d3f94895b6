import random

import pytest

from tallyloom.llm.jobs import URL_RULES, url_verdicts
from tallyloom.llm.url_filter import ALLOW, BLOCK, MAX_TRIE_CHARS, UrlRule, filter_urls
from tests.llm.support import collect_multiset, get_plan_nodes, with_clashing_columns

# All URLs in these tests are synthetic.
CASES = {
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://A.WWW.Example.com/en/?q=/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://www.a.example.com/en/": (
        "www.a.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?to=x://example.net/es/": ("example.com", "", None, ALLOW),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
    "://É.example.net/fr/a\nb#c": ("É.example.net", "/fr/a\nb", "net/fr/", BLOCK),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def test_url_parsing_and_rule_precedence(spark):
    verdicts_df = filter_urls(make_pages_df(spark, list(enumerate(CASES))), URL_RULES)
    assert [tuple(row[1:]) for row in sorted(verdicts_df.collect())] == list(
        CASES.values()
    )


@pytest.mark.parametrize("max_trie_chars", [MAX_TRIE_CHARS, 100])
def test_matches_brute_force(spark, max_trie_chars):
    rng = random.Random(1)

    def random_host_and_path(max_labels, max_path_length):
        host = ".".join(rng.choices("ab", k=rng.randint(1, max_labels)))
        return host, "".join(
            ["/", *rng.choices("xy/", k=9)][: rng.randint(0, max_path_length)]
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *random_host_and_path(3, 4))
        for _ in range(50)
    ]
    urls = [random_host_and_path(4, 7) for _ in range(400)]

    def evaluate_rules(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, BLOCK)
        )

    pages_df = make_pages_df(
        spark, [(i, f"https://{host}{path}") for i, (host, path) in enumerate(urls)]
    )
    result = sorted(filter_urls(pages_df, iter(rules), BLOCK, max_trie_chars).collect())
    assert [(row.rule, row.verdict) for row in result] == [
        evaluate_rules(*url) for url in urls
    ]


def test_handles_duplicates_null_ids_long_urls_and_empty_inputs(spark):
    pages_df = make_pages_df(
        spark, [(None, f"http://{'a.' * 100_000}net/es/{'b/' * 100_000}")] * 2
    )
    assert collect_multiset(filter_urls(pages_df, URL_RULES), "page_id", "verdict") == {
        (None, BLOCK): 2
    }
    assert collect_multiset(filter_urls(pages_df, []), "rule", "verdict") == {
        (None, ALLOW): 2
    }
    assert filter_urls(make_pages_df(spark, []), URL_RULES).isEmpty()
    with pytest.raises(ValueError):
        filter_urls(pages_df, [UrlRule("maybe", "net")])


def test_pages_are_not_shuffled(spark, sample_data):
    assert "Exchange" not in get_plan_nodes(url_verdicts(spark, sample_data))
