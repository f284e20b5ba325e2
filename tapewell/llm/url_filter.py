"""URL filtering with allow and block rules, propagating blocks to a page's aliases.

Redirects and canonical links indicate that two URLs are the same page. The connected components of this link
graph are computed on the cluster, and a block on one URL propagates to its whole component.
"""

import html
import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.llm.frames import compute_and_checkpoint, map_text_batches, sanitize_text
from tapewell.operators.graphs import connected_components
from tapewell.operators.joins import salted_join, splittable_join
from tapewell.operators.relational import global_aggregate, union_all
from tapewell.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# URL parts that redirects commonly strip, applied in this order: a `www.` or `m.` host prefix, tracking parameters,
# the separator that these leave behind, and a trailing index page or slash.
_URL_STRIP_PATTERNS = (
    r"(?<=\A://)(?:www|m)\.(?=[^/?]*\.)",
    r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?",
    r"[?&]\z",
    r"/(?:index\.html?)?(?=\?|\z)",
)

# Comments and scripts are matched only so that tags inside them are skipped.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta)\s([^>]*)", re.I | re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_REFRESH_TARGET = re.compile(r"[;,]\s*(?:url\s*=)?(.+)", re.I | re.S)


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Mark each `url` as allowed or blocked using `rules` (see `RULE_SCHEMA`) and `links` from `url` to `target`.

    A rule matches its host and all subdomains, by path prefix. The longest rule wins, and allow wins ties. A URL
    with no matching rule is blocked if links connect it to a URL that a rule blocks, and is allowed otherwise. An
    explicit allow takes precedence: it is never overridden, and blocks do not propagate through it. Links may pass
    through URLs that are not in `pages`, and are matched ignoring scheme and fragment.

    Every row is returned with `host`, `path`, `rule`, `verdict`, `n_aliases`, and `blocked_by`, the alias whose
    block it inherited. These replace columns of the same name. A URL that is null or has no `://` has an empty
    host and path and is allowed. Links and rules with nulls are ignored, and duplicates count once. Empty input
    produces empty output.
    """
    rules = (
        rules.select("verdict", _ascii_lower(F.col("host")).alias("host"), "path")
        .dropna()
        .filter("host != ''")
    )
    output_columns = ("host", "path", "rule", "verdict", "n_aliases", "blocked_by")
    normalized_df = pages.drop(*output_columns).withColumn(
        "_address", _normalize_url(sanitize_text("url"))
    )

    def compute_verdicts() -> DataFrame:
        edges = links.select(
            _normalize_url(sanitize_text("url")).alias("a"),
            _normalize_url(sanitize_text("target")).alias("b"),
        )
        edges = stage(
            edges.filter("a != b AND a != '://' AND b != '://'").distinct(), "links"
        )
        all_urls = normalized_df.select(F.col("_address").alias("node")).union(
            edges.select(F.explode(F.array("a", "b")))
        )
        rule_matches = stage(_with_best_rule(all_urls.distinct(), rules), "ruled")

        allowed = rule_matches.filter(F.col("verdict") == ALLOW).select("node")
        for endpoint in ("a", "b"):
            edges = splittable_join(
                edges, allowed.toDF(endpoint), [endpoint], "left_anti"
            )
        nodes = stage(
            connected_components(edges).join(rule_matches, "node", "full"), "aliases"
        )
        linked = nodes.filter(F.isnotnull("component"))
        blocked_by = F.min(
            F.when(F.col("verdict") == BLOCK, F.substr("node", F.lit(len("://") + 1)))
        )
        components = linked.groupBy("component").agg(
            blocked_by.alias("cause"), (F.count("*") - 1).alias("n_aliases")
        )
        nodes = union_all(
            [
                splittable_join(linked, components, ["component"]),
                nodes.filter(F.isnull("component")),
            ]
        )
        return nodes.select(
            F.col("node").alias("_address"),
            "rule",
            F.coalesce("verdict", F.when(F.isnotnull("cause"), BLOCK)).alias("verdict"),
            "n_aliases",
            F.when(F.isnull("rule"), F.col("cause")).alias("blocked_by"),
        )

    result_df = salted_join(
        normalized_df,
        compute_and_checkpoint(pages.sparkSession, compute_verdicts, "verdicts"),
        ["_address"],
        "left",
    )
    url_parts = {
        "host": _extract_url_part("_address", 1),
        "path": _extract_url_part("_address", 2),
    }
    return (
        result_df.withColumns(url_parts)
        .fillna({"verdict": ALLOW, "n_aliases": 0})
        .drop("_address")
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and absolute `target` of each canonical link and meta refresh redirect in `html`.

    Null or malformed markup and invalid target URLs produce no link.
    """

    def parse_links(batch: pa.RecordBatch) -> dict[str, list[str]]:
        links = [
            (url, target)
            for url, markup in zip(*batch.to_pydict().values())
            for target in _extract_link_targets(url, markup)
        ]
        return {
            "url": [url for url, _ in links],
            "target": [target for _, target in links],
        }

    texts = pages.select(
        sanitize_text("url").alias("url"), sanitize_text("html").alias("text")
    )
    candidate_pages = texts.filter(F.col("text").rlike("(?i)canonical|refresh"))
    return map_text_batches(candidate_pages, parse_links, "url string, target string")


def infer_redirect_links(pages: DataFrame) -> DataFrame:
    """Infer redirects that crawls rarely record, from each `url` to a `target` with `_URL_STRIP_PATTERNS` removed."""
    normalized_url = stripped_url = _normalize_url(sanitize_text("url"))
    for pattern in _URL_STRIP_PATTERNS:
        stripped_url = F.regexp_replace(stripped_url, pattern, "")
    return pages.select(
        normalized_url.alias("url"), stripped_url.alias("target")
    ).filter("url NOT IN (target, '://')")


def _extract_link_targets(url: str, markup: str) -> Iterator[str]:
    for tag, raw_attrs in _TAG.findall(markup):
        attributes = {
            name.lower(): html.unescape(value.strip("\"'"))
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        target = None
        if (
            tag.lower() == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
        ):
            target = attributes.get("href")
        elif (
            tag.lower() == "meta"
            and attributes.get("http-equiv", "").lower() == "refresh"
        ):
            match = _REFRESH_TARGET.search(attributes.get("content", ""))
            target = match and match[1]
        try:
            if target:
                yield urljoin(url, target.strip(" \"'"))
        except ValueError:
            continue


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(url: Column | str, group_idx: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS, group_idx)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to the parts that identify a page: `://`, the lowercased host, the path and the query."""
    return F.concat(
        F.lit("://"),
        _ascii_lower(_extract_url_part(url, 1)),
        _extract_url_part(url, 2),
        _extract_url_part(url, 3),
    )


def _with_best_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each URL that matches a rule, by joining on host suffixes."""
    n_labels = F.size(F.split("host", r"\."))
    max_labels = global_aggregate(rules, F.coalesce(F.max(n_labels), F.lit(1)))
    nodes = nodes.select(
        "node",
        _extract_url_part("node", 1).alias("host"),
        _extract_url_part("node", 2).alias("own_path"),
    )
    host_suffixes = nodes.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.least(n_labels, max_labels)))
    )
    host_suffixes = host_suffixes.withColumn(
        "host", F.expr("substring_index(host, '.', -depth)")
    )
    matches = splittable_join(host_suffixes, rules, ["host"]).filter(
        F.startswith("own_path", "path")
    )
    matches = matches.withColumn("rule", F.concat("host", "path"))
    best_match = F.max(
        F.struct(F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict")
    )
    return (
        matches.groupBy("node")
        .agg(best_match.alias("best"))
        .select("node", "best.rule", "best.verdict")
    )
