"""Tests for URL rule matching. All URLs are synthetic."""

from random import Random

from tests.llm.made_up import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.support import sort_rows, plan_of, rows
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import apply_url_rules

RULES_SCHEMA = "verdict string, host string, path string"


def test_parses_urls_and_assigns_expected_verdicts(spark):
    long_path = "/de/" + "x" * 100_000
    cases = {
        "https://A.Example.ORG/en/123?x=/es/": (
            "a.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "unsure"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "unsure"),
        "x://com/fr/a://com/de/\n": ("com", "/fr/a://com/de/\n", "com/fr/", "allow"),
        "http://É.com/de": ("É.com", "/de", None, "unsure"),
        f"http://a.com{long_path}": ("a.com", long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "unsure"),
        "": ("", "", None, "unsure"),
        None: ("", "", None, "unsure"),
    }
    pages_df = with_conflicting_columns(
        table(
            spark, [(url, "old") for url in [*cases, *cases]], "url string, host string"
        )
    )
    result_df = apply_url_rules(
        pages_df, table(spark, URL_RULES * 2, RULES_SCHEMA), otherwise="unsure"
    )
    assert rows(result_df) == sort_rows(
        [
            (url, host, *CONFLICTING_COLUMNS, *rest)
            for url, (host, *rest) in cases.items()
        ]
        * 2
    )
    assert not [
        node
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
        if node in plan_of(result_df)
    ]


def test_hash_prefix_collisions_do_not_affect_results(huge_spark):
    rng = Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(5)))

    rules = [
        (rng.choice(("allow", "block")), *random_host_and_path()) for _ in range(150)
    ]
    url_parts = [random_host_and_path() for _ in range(400)]
    expected = []
    for host, path in url_parts:
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matches),
            default=("allow", None),
        )
        expected.append((f"s://{host}{path}", host, path, rule, verdict))
    pages_df = table(huge_spark, [row[:1] for row in expected], "url string")
    assert rows(
        apply_url_rules(
            pages_df, table(huge_spark, rules, RULES_SCHEMA), prefix_bytes=1
        )
    ) == sort_rows(expected)


def test_handles_malformed_rules_and_empty_inputs(spark):
    pages_df = table(spark, [("http://a.net",)], "url string")
    malformed_rules = [
        ("block", None, "/"),
        (None, "a.net", ""),
        ("allow", "a.n", "et"),
        ("block", "NET", None),
    ]
    assert rows(
        apply_url_rules(pages_df, table(spark, malformed_rules, RULES_SCHEMA)).select(
            "rule", "verdict"
        )
    ) == [("net", "block")]
    assert rows(
        apply_url_rules(pages_df, table(spark, [], RULES_SCHEMA)).select(
            "rule", "verdict"
        )
    ) == [(None, "allow")]
    assert (
        rows(apply_url_rules(pages_df.limit(0), table(spark, URL_RULES, RULES_SCHEMA)))
        == []
    )
