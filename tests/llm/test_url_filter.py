from tapewell.llm import queries
from tapewell.llm.url_filter import (
    RULE_SCHEMA,
    extract_declared_links,
    filter_urls,
    infer_redirect_links,
)
from tapewell.operators.relational import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

# All URLs in these tests are fictitious.


def run_url_filter(spark, urls, links=(), rules=queries.URL_RULES):
    pages = with_conflicting_columns(
        literal_table(spark, enumerate(urls), "page_id long, url string"),
        "host",
        "rule",
    )
    links = literal_table(spark, links, "url string, target string")
    return (
        filter_urls(pages, literal_table(spark, rules, RULE_SCHEMA), links)
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/1?x=/es/#top": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/es/a://b": ("net", "/es/a://b", "net/es/", "block"),
        "http://Ü.example.net/fr": ("Ü.example.net", "/fr", None, "allow"),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        f"http://{'a.' * 50_000}net/fr/\n": (
            "a." * 50_000 + "net",
            "/fr/\n",
            "net/fr/",
            "block",
        ),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [*expected, *expected])
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values()
    ] * 2


def test_blocks_propagate_to_aliases_but_stop_at_explicit_allow(spark):
    blocked_url = "http://example.net/es/1"
    allowed_url = "http://example.com/de/1"
    alias_chain = [f"http://example.org/{i}" for i in range(40)]
    links = [
        *zip(alias_chain, alias_chain[1:]),
        (alias_chain[20].replace("http", "https") + "#part", blocked_url),
        (blocked_url, allowed_url),
        ("http://example.org/behind", allowed_url),
        ("http://example.org/x", "http://example.org/y"),
        ("http://example.org/y", "http://example.org/x"),
        (None, blocked_url),
        ("junk", blocked_url),
    ]
    urls = [
        alias_chain[0],
        alias_chain[-1],
        allowed_url,
        "http://example.org/behind",
        "http://example.org/x",
        alias_chain[0] + "?q",
        None,
    ]
    rows = run_url_filter(spark, urls, links * 2)
    assert [row.verdict for row in rows] == ["block"] * 2 + ["allow"] * 5
    assert [row.blocked_by for row in rows] == ["example.net/es/1"] * 2 + [None] * 5
    assert [row.n_aliases for row in rows] == [40, 40, 0, 0, 1, 0, 0]
    assert [row.rule for row in rows] == [None, None, "com/", None, None, None, None]


def test_prefers_allow_rule_on_tie_and_handles_empty_input(spark):
    rules = [
        ("block", "ORG", "/"),
        ("allow", "org", "/"),
        ("block", None, "/a"),
        ("block", "org", None),
    ]
    assert [
        row.verdict
        for row in run_url_filter(spark, ["http://example.org/a"], rules=rules)
    ] == ["allow"]
    assert run_url_filter(spark, [], rules=[]) == []


def test_extracts_canonical_and_meta_refresh_links_from_html(spark):
    html_snippets = [
        '<LINK href="../b?x=1&amp;y=2" REL=Canonical>',
        """<meta http-equiv='Refresh' content="0; URL='//example.net/c'">""",
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        '<link rel="stylesheet" href="/canonical"><meta http-equiv="refresh" content="30"><link rel="canonical">',
        '<link rel="canonical" href="http://[broken">',
        "canonical " + "<!-- <link " * 50_000,
        None,
    ]
    pages = literal_table(
        spark,
        [("http://example.org/dir/a", html) for html in html_snippets],
        "url string, html string",
    )
    assert collect_sorted_rows(extract_declared_links(pages), "target") == [
        ("http://example.net/c",),
        ("http://example.org/b?x=1&y=2",),
    ]


def test_url_variants_redirect_to_normalized_url(spark):
    url_variants = [
        "http://WWW.example.org/a/index.html?utm_source=x&p=2&gclid=y#top",
        "https://m.example.org/a/?p=2",
    ]
    pages = literal_table(
        spark,
        zip([*url_variants, "http://example.org/a?p=2", "http://m.org/a", None]),
        "url string",
    )
    assert (
        collect_sorted_rows(infer_redirect_links(pages), "target")
        == [("://example.org/a?p=2",)] * 2
    )


def test_every_sample_page_gets_expected_verdict(spark, data_root):
    rows = queries.url_verdicts(spark, str(data_root / "sf0.01")).collect()
    assert (
        len(rows) == spark.read.parquet(str(data_root / "sf0.01/pages.parquet")).count()
    )
    for row in rows:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
