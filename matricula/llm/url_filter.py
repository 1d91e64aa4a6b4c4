"""URL allow and block rules. Blocks propagate to aliases through redirects and canonical links.

Uses only native DataFrame functions, including for connected components.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.llm import urls
from matricula.llm.components import with_component
from matricula.llm.tables import checkpoint
from matricula.operators.graph import contract_to_stars
from matricula.operators.joins import lookup_join


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path)."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `decided_by` and `alias_group` per page.

    `pages` has `page_id`, `url` and `html`. `rules` can be any size and has a `verdict` (``allow``
    or ``block``), a `host` and a `path`. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, and ties go to ``allow``.

    URLs are aliases if they have the same `urls.normalize_url` value, or are transitively connected,
    in either direction, by canonical links, meta refreshes or the two-column `redirects`. An alias
    need not appear in `pages`. A page's own rule takes precedence, so an explicit allow overrides a
    blocked alias. A page with no matching rule is blocked if a rule blocks any of its aliases. Allow
    rules do not propagate, since any page could then bypass a block through its links. `decided_by`
    is ``rule``, ``alias`` or ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. A null URL
    has no aliases, and null HTML has no links. Duplicate rows are preserved, extra columns are
    ignored, and empty input returns no rows.
    """
    url = F.col("url")
    targets = urls.extract_redirect_targets(url, F.col("html")).alias("targets")
    page_urls = checkpoint(pages.select("page_id", "url", targets), "urls")
    links = page_urls.select("url", F.explode("targets").alias("target"))
    links = checkpoint(
        (links if redirects is None else links.union(redirects)).dropna(), "links"
    )

    endpoints = [urls.normalize_url(url), urls.normalize_url(F.col("target"))]
    edges = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    roots = contract_to_stars(edges.filter("node != root"))

    linked_urls = links.select(F.explode(F.array("url", "target")))
    all_urls = page_urls.select("url").dropna().union(linked_urls).distinct()
    url_rules = lookup_join(
        all_urls, _find_best_matching_rules(all_urls, rules), ["url"]
    )
    url_rules = url_rules.withColumn("node", urls.normalize_url(url))
    url_rules = checkpoint(
        with_component(url_rules, "node", roots, "alias_group").drop("node"), "aliases"
    )
    blocked_urls = url_rules.dropna().filter("NOT allows")
    blocked_groups = blocked_urls.selectExpr(
        "alias_group", "false AS group_allows"
    ).distinct()

    pages_with_rules = lookup_join(
        page_urls, lookup_join(url_rules, blocked_groups, ["alias_group"]), ["url"]
    )
    return pages_with_rules.select(
        "page_id",
        urls.extract_host(url).alias("host"),
        urls.path(url).alias("path"),
        "rule",
        F.expr("if(coalesce(allows, group_allows, true), 'allow', 'block') AS verdict"),
        F.expr(
            "nvl2(allows, 'rule', nvl2(group_allows, 'alias', 'default')) AS decided_by"
        ),
        "alias_group",
    )


def _find_best_matching_rules(all_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, rule, allows) with the longest matching rule for each URL that has one.

    Each URL's path is truncated to every prefix length used by the rules for its domains, then
    equi-joined to the rules. This avoids comparing a URL with every rule of a host that has many.
    """
    rules = rules.filter("verdict IN ('allow', 'block') AND host != ''").select(
        urls.extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        F.expr("verdict = 'allow' AS allows"),
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    url = F.col("url")
    url_parts = all_urls.select(
        "url", urls.extract_host(url).alias("host"), urls.path(url).alias("path")
    )
    url_domains = url_parts.withColumn(
        "domain", F.explode(urls.domain_suffixes(F.col("host")))
    )
    prefixes_expr = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n)))"
    candidates = lookup_join(
        url_domains, prefix_lengths, ["domain"], "inner"
    ).withColumn("prefix", F.expr(prefixes_expr))
    matches = lookup_join(candidates, rules, ["domain", "prefix"], "inner")
    rank = F.expr(
        "struct(length(domain || prefix) AS length, allows, domain || prefix AS rule)"
    )
    best_matches = matches.groupBy("url").agg(F.max(rank).alias("winner"))
    return best_matches.select("url", "winner.rule", "winner.allows")
