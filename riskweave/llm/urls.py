"""Classify URLs using host and path rules and a blocklist of individual URLs.

The blocklist may be far too large to broadcast. A Bloom filter rules out most pages without a
shuffle; only possible matches are shuffled into a hash join, which removes the false positives.
"""

import operator
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.documents import evaluate_once
from riskweave.llm.arrays import bind, prefix_scan
from riskweave.llm.bloom import BlockedBloomFilter
from riskweave.llm.corpus import coerce_id, stored, coerce_text

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Optional parts around a host: user info, www prefix, trailing dot and default port.
_HOST_AFFIXES = r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|\z)"
# Percent-encoded # % & + / = and ?, which would change the URL's meaning if decoded.
_ESCAPED_DELIMITER = r"(?i)^%(?:2[356BF]|3[DF])"


class UrlRule(NamedTuple):
    """A `verdict` for a `host` and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return the `page_id`, `host`, `path`, `rule`, `verdict` and `listed` for each page's `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked when its canonical URL equals that of a `url` in `blocklist`. A URL that is null or has
    no `://` gets an empty host and path, is never listed, and is allowed. Duplicate pages are
    preserved, and duplicate blocklist entries have no effect.
    """
    blocked_urls = stored(
        blocklist.select(canonical_url(coerce_text("url")).alias("url"))
        .dropna()
        .distinct()
    )
    url = coerce_text("url")
    parsed = pages.select(
        coerce_id("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        evaluate_once(canonical_url(url)).alias("url"),
    )
    probed = BlockedBloomFilter(blocked_urls, max_bytes=filter_bytes).probe(
        parsed, "url", "possible"
    )
    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = probed.filter("possible").join(lookup, "url", "left")
    checked = candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )

    is_listed = F.isnotnull("listed")
    verdict = F.coalesce("fitting.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW))
    return checked.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the path, query or fragment."""
    host = F.regexp_extract(url, _HOST_PATH_QUERY, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(url, _HOST_PATH_QUERY, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, www, default port, tracking parameters, fragment and empty path
    segments, resolves `.` and `..`, and sorts the remaining parameters. Unnecessary escapes are
    decoded, except in a path or query that contains a malformed or non-UTF-8 escape.
    """
    host = F.regexp_replace(extract_host(url), _HOST_AFFIXES, "")
    params = F.split(_percent_decode(F.regexp_extract(url, _HOST_PATH_QUERY, 3)), "&")
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
    )
    query = F.nullif(F.array_join(F.sort_array(content_params), "&"), F.lit(""))
    base_url = F.concat(
        host, bind(_percent_decode(extract_path(url)), _remove_dot_segments)
    )
    return F.when(host != "", F.concat_ws("?", base_url, query))


def _percent_decode(component: Column) -> Column:
    def escape_delimiter(chunk: Column) -> Column:
        hex_code = F.substring(chunk, 2, 2)
        rest = F.substr(chunk, F.lit(4))
        double_encoded = F.concat(F.lit("%25"), F.upper(hex_code), rest)
        return F.when(chunk.rlike(_ESCAPED_DELIMITER), double_encoded).otherwise(chunk)

    def decode(text: Column) -> Column:
        chunks = F.transform(F.split(text, "(?=%)"), escape_delimiter)
        decoded = F.try_url_decode(
            F.replace(F.concat_ws("", chunks), F.lit("+"), F.lit("%2B"))
        )
        validated = bind(
            decoded, lambda value: F.when(~value.contains("\ufffd"), value)
        )
        return F.coalesce(F.when(text.contains("%"), validated), text)

    return bind(component, decode)


def _remove_dot_segments(path: Column) -> Column:
    """Normalise a path by dropping empty and `.` segments and resolving `..`."""

    def resolve_parents(segments: Column) -> Column:
        def mask_segments(depths: Column) -> Column:
            suffix_min = F.reverse(prefix_scan(F.reverse(depths), F.least))
            mask = F.zip_with(
                depths, suffix_min, lambda depth, min_depth: depth == min_depth
            )
            return F.zip_with(
                segments, mask, lambda seg, keep: F.when(keep & (seg != ".."), seg)
            )

        depth_deltas = F.transform(
            segments, lambda seg: F.when(seg == "..", -1).otherwise(1)
        )
        return bind(prefix_scan(depth_deltas, operator.add), mask_segments)

    segments = F.filter(F.split(path, "/"), lambda seg: ~seg.isin("", "."))
    resolved = F.concat_ws("/", F.lit(""), bind(segments, resolve_parents))
    return F.when(path.rlike("/[/.]"), resolved).otherwise(F.rtrim(path, F.lit("/")))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_rule)
