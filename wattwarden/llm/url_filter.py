"""Filter URLs with allow and block rules that also apply to a page's aliases.

Redirects and canonical links indicate that two URLs are the same page. The connected components of those links
form alias classes, and a rule that matches one URL in a class propagates to those with no matching rule.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.components import connected_components
from wattwarden.llm.markup import parse_attributes, decode_references, tokenize_html
from wattwarden.llm.tasks import make_arrow_udf, sanitize_text
from wattwarden.llm.urls import canonicalize_url, extract_host, extract_path
from wattwarden.llm.warc import header_values
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

ALLOW, BLOCK = "allow", "block"
PERMANENT_REDIRECTS = (301, 308)

_CANONICAL_LINK_PATTERN = r"""(?i)<([^<>]*+)>[^<]*?;\s*+rel\s*+=\s*+(?:"(?:[^"]*?\s)?)?canonical(?![^\s",;])"""
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*+(?:url\s*=\s*+)?+['"]?([^'"]+)""", re.IGNORECASE
)
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w+;")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `filter_urls` from a small collection of ``(verdict, host, path)`` tuples."""
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, inherited_rule, alias_class`` for each row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``, and may be of any size. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, and allow wins ties.
    An unmatched URL inherits from its aliases, where an explicit allow takes precedence over a block. With
    nothing to inherit, it is allowed. ``alias_class`` is the minimum canonical URL among the aliases.

    Aliases come from the pages' canonical links and refresh tags, and from ``redirects``, two columns of absolute
    URLs such as `extract_header_aliases` returns. Links are undirected and may pass through uncrawled URLs.

    A null URL, or one without ``://``, has an empty host and path and no aliases, so it is allowed. Null HTML
    declares no aliases. A rule with a null host matches nothing, and one with a null path matches any path.
    Rows with null or duplicate ids are preserved. Extra columns are ignored.
    """
    candidate_html = F.when(
        F.col(html).rlike("(?i)canonical|refresh"), sanitize_text(html)
    )
    extract_aliases_udf = make_arrow_udf(
        pages.sparkSession, _extract_html_aliases_batch, "array<string>"
    )
    targets = extract_aliases_udf(
        F.struct(sanitize_text(url).alias("url"), candidate_html.alias("html"))
    )
    page_targets_df = materialize(
        pages.select(F.col(page_id), sanitize_text(url), targets).toDF(
            "page_id", "url", "targets"
        )
    )

    edges_df = page_targets_df.select("url", F.explode("targets").alias("target"))
    urls_df = page_targets_df.select(
        F.explode(F.array_append("targets", F.col("url"))).alias("url")
    )
    if redirects is not None:
        edges_df = edges_df.union(redirects)
        urls_df = urls_df.union(
            redirects.select(F.explode(F.array_compact(F.array("*"))))
        )
    components_df = connected_components(
        edges_df.select(
            canonicalize_url(F.col("url")), canonicalize_url(F.col("target"))
        )
    )

    matches_df = materialize(
        _match_longest_rules(urls_df, rules).withColumn(
            "node", canonicalize_url(F.col("url"))
        )
    )
    aliases_df = salted_lookup_join(matches_df, components_df, "node", spread_by="url")
    aliases_df = materialize(
        aliases_df.select(
            "url", "allows", "rule", F.coalesce("root", "node").alias("alias_class")
        )
    )
    class_rules = aliases_df.where("rule IS NOT NULL").groupBy("alias_class")
    class_rules = class_rules.agg(F.max(F.struct("allows", "rule")).alias("inherited"))
    verdicts_df = salted_lookup_join(
        aliases_df, class_rules, "alias_class", spread_by="url"
    )
    return salted_lookup_join(
        page_targets_df, verdicts_df, "url", spread_by="page_id"
    ).select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.when(F.coalesce("allows", "inherited.allows", F.lit(True)), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict"),
        F.when(F.isnull("rule"), F.col("inherited.rule")).alias("inherited_rule"),
        "alias_class",
    )


def extract_header_aliases(
    records: DataFrame, statuses: Collection[int] = PERMANENT_REDIRECTS
) -> DataFrame:
    """Return ``url`` and absolute ``target`` for redirects and canonical ``Link`` headers in `warc.parse_records` rows.

    Only redirects with the given ``statuses`` are used, since temporary ones often send many pages to one login form.
    Records without a URL or a parseable target are dropped, and duplicate records produce duplicate rows.
    """
    location = F.when(
        F.col("status").isin(list(statuses)),
        F.get(header_values("headers", "location"), 0),
    )
    canonical = F.regexp_extract_all(
        F.array_join(header_values("headers", "link"), ","),
        F.lit(_CANONICAL_LINK_PATTERN),
    )
    references = F.explode(F.array_compact(F.array(location, F.get(canonical, 0))))
    references_df = (
        records.where("target_uri IS NOT NULL")
        .select("target_uri", references)
        .toDF("url", "reference")
    )

    def resolve_batch(links: pa.Array) -> pa.Array:
        return pa.array(
            [_resolve(link["url"], link["reference"]) for link in links.to_pylist()],
            pa.string(),
        )

    target = make_arrow_udf(records.sparkSession, resolve_batch, "string")(
        F.struct("url", "reference")
    )
    return references_df.select("url", target.alias("target")).where(
        "target IS NOT NULL"
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its longest matching ``rule`` and ``allows`` flag, both null if unmatched.

    Join keys truncate the path to each prefix length in its domains' rules, to avoid joining a URL to all of a host's rules.
    """
    allows = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == ALLOW)
    rules = rules.select(
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        allows.otherwise(
            F.raise_error(f"A rule's verdict must be {ALLOW} or {BLOCK}")
        ).alias("allows"),
    ).where("domain != '' AND (prefix = '' OR startswith(prefix, '/'))")
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    lengths_df = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    verdicts_df = rules.groupBy(F.concat("domain", "prefix").alias("rule")).agg(
        F.max("allows").alias("allows")
    )

    parsed_df = urls.distinct().select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    domains = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -1 - depth) for depth in range(max_labels))
        )
    )
    domains_df = salted_lookup_join(
        parsed_df.withColumn("domain", F.explode(domains)),
        lengths_df,
        "domain",
        spread_by="url",
    )
    join_keys = F.transform(
        "lengths", lambda length: F.concat("domain", F.left("path", length))
    )
    joined_df = salted_lookup_join(
        domains_df.select("url", F.explode_outer(join_keys).alias("rule")),
        verdicts_df,
        "rule",
        spread_by="url",
    )
    best_match = F.max(
        F.when(F.isnotnull("allows"), F.struct(F.length("rule"), "allows", "rule"))
    )
    return (
        joined_df.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.allows", "best.rule")
    )


def _extract_html_aliases_batch(pages: pa.Array) -> pa.Array:
    aliases = [
        _extract_html_aliases(page["url"], page["html"]) if page["html"] else []
        for page in pages.to_pylist()
    ]
    return pa.array(aliases, pa.list_(pa.string()))


def _extract_html_aliases(url: str, html: str) -> list[str]:
    """Return the absolute target URLs of a page's first canonical link and first refresh tag."""
    references_by_tag: dict[str, str] = {}
    for tag, is_end, attribute_text, _ in tokenize_html(html):
        if is_end or tag not in ("base", "link", "meta") or tag in references_by_tag:
            continue
        # Only decode semicolon-terminated entities in attributes: the "&copy" in "?a=1&copy=2" is not an entity.
        attributes = {
            key: _HTML_ENTITY_PATTERN.sub(
                lambda entity: decode_references(entity[0]), value
            )
            for key, value in parse_attributes(attribute_text).items()
        }
        if tag == "meta":
            target = _REFRESH_TARGET_PATTERN.match(attributes.get("content", ""))
            if target and attributes.get("http-equiv", "").lower() == "refresh":
                references_by_tag[tag] = target[1]
        elif "href" in attributes and (
            tag == "base" or "canonical" in attributes.get("rel", "").lower().split()
        ):
            references_by_tag[tag] = attributes["href"]
    base_url = _resolve(url, references_by_tag.pop("base", "")) or url
    return [
        target
        for reference in references_by_tag.values()
        if (target := _resolve(base_url, reference))
    ]


def _resolve(base_url: str, reference: str) -> str | None:
    try:
        return urljoin(base_url, reference.strip())
    except ValueError:
        return None
