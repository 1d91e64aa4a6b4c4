from urllib.parse import urljoin

from pyspark.sql import functions as F

from matricula.llm import urls
from matricula.llm.url_filter import apply_url_rules, create_rules_df
from tests.support import to_multiset, make_df

# All hosts and pages are synthetic.
RULES = [
    ("allow", "good.test", "/"),
    ("block", "bad.test", ""),
    ("block", "ads.good.test", "/x"),
    ("allow", "ADS.good.test", "/x/fine"),
    ("block", "tie.test", "/a"),
    ("allow", "tie.test", "/a"),
    ("block", None, "/"),
]
PAGES_SCHEMA = "page_id long, url string, html string, rule string"


def run_url_filter(spark, pages, redirects=None):
    rows = [(page_id, url, html, "clash") for page_id, (url, html) in enumerate(pages)]
    redirects_df = redirects and make_df(spark, "old string, new string", redirects)
    return sorted(
        apply_url_rules(
            make_df(spark, PAGES_SCHEMA, rows),
            create_rules_df(spark, RULES),
            redirects_df,
        ).collect()
    )


def make_canonical_html(target):
    return f'<head><LINK href="{target}" REL=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.B.Good.test/P?q=/x#y": ("a.b.good.test", "/P", "good.test/", "allow"),
        "http://ads.good.test/x/1": (
            "ads.good.test",
            "/x/1",
            "ads.good.test/x",
            "block",
        ),
        "h://ads.good.test/x/fine": (
            "ads.good.test",
            "/x/fine",
            "ads.good.test/x/fine",
            "allow",
        ),
        "http://tie.test/ab": ("tie.test", "/ab", "tie.test/a", "allow"),
        "http://bad.test?u=http://good.test/": ("bad.test", "", "bad.test", "block"),
        "http://good.test#/": ("good.test", "", None, "allow"),
        "http://notbad.test/\n": ("notbad.test", "/\n", None, "allow"),
        "http://É.test/": ("É.test", "/", None, "allow"),
        "http://"
        + "a." * 9000
        + "bad.test": ("a." * 9000 + "bad.test", "", "bad.test", "block"),
        "//bad.test": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, [(url, None) for url in cases] * 2)
    assert [row[1:5] for row in actual] == list(cases.values()) * 2


def test_blocks_propagate_to_aliases_without_allow_rule(spark):
    meta_refresh = "<meta content='0; URL=//bad.test/gone' http-equiv='Refresh'>"
    cases = [
        ("http://a.test/1", make_canonical_html("2"), "block", "alias"),
        ("http://a.test/2", meta_refresh, "block", "alias"),
        ("https://www.a.test/2/?utm_source=x#top", None, "block", "alias"),
        ("http://hop0.test/", "", "block", "alias"),
        (
            "http://b.test/",
            make_canonical_html("http://bad.test/mirror"),
            "block",
            "alias",
        ),
        (
            "http://bad.test/mirror",
            make_canonical_html("http://good.test/home"),
            "block",
            "rule",
        ),
        (
            "http://outside.test/",
            make_canonical_html("http://good.test/home") + meta_refresh,
            "block",
            "alias",
        ),
        ("http://good.test/home", None, "allow", "rule"),
        (
            "http://c.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} -->",
            "allow",
            "default",
        ),
        ("http://a.test/2?page=3", make_canonical_html("#top"), "allow", "default"),
        (None, make_canonical_html("http://bad.test/"), "allow", "default"),
    ]
    redirects = [
        (f"http://hop{n}.test/", f"http://hop{(n + 1) % 12}.test/") for n in range(12)
    ]
    redirects += [
        ("http://bad.test/old", "http://hop6.test/"),
        (None, "http://c.test/"),
    ]
    actual = run_url_filter(spark, [case[:2] for case in cases], redirects)
    assert [(row.verdict, row.decided_by) for row in actual] == [
        case[2:] for case in cases
    ]


def test_resolve_url_matches_urljoin(spark):
    links = [
        "c",
        "./c",
        "../c?x=/../y",
        "../../../c",
        "/c/../d/",
        "//o.test/c",
        "?q",
        "ftp://o/c",
    ]
    bases = ["http://a.test/one/two/three?old", "https://a.test"]
    pairs = [(base, link) for base in bases for link in links]
    resolved = urls.resolve_url(F.col("base"), F.col("link"))
    actual_df = make_df(spark, "base string, link string", pairs).select("*", resolved)
    assert to_multiset(actual_df) == to_multiset(
        (*pair, urljoin(*pair)) for pair in pairs
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []) == []
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, "http://bad.test/", None, None)])
    assert (
        apply_url_rules(pages_df, create_rules_df(spark, [])).first().verdict == "allow"
    )
