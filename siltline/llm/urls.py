"""URL filtering with a large blocklist and a few override rules, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import evaluate_once
from siltline.llm.bloom import MAX_BLOCKS, BloomKeySet
from siltline.llm.columns import pack_payload, let, lower_ascii, release, sanitize_text

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty without ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, leading ``www.``, fragment, tracking parameters, and empty or dot
    segments. Decodes percent-encoded unreserved characters, uppercases other escapes and sorts query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    segments = let(
        F.filter(
            F.split(_normalize_percent_encoding(url_path(url)), "/"),
            lambda segment: ~segment.isin("", "."),
        ),
        _resolve_dot_segments,
    )
    parameters = F.filter(
        F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws(
            "?", F.concat(host, F.lit("/"), F.array_join(segments, "/")), query
        ),
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify pages by URL, adding ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns.

    ``blocklist`` holds any number of URLs, canonical or not, under the same column name as ``pages``. The longest
    matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked when its canonical URL
    is in the blocklist. URLs that are null or lack ``://`` get an empty host and path and are allowed; in the blocklist
    they are ignored. Each row of ``pages`` produces exactly one output row, even if either input has duplicates.
    """
    return release(
        _with_url_verdict(pages, blocklist, rules, url, max_blocks),
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    )


def filter_allowed_pages(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
) -> DataFrame:
    """Return the pages that :func:`classify_urls` allows, unchanged."""
    return release(
        _with_url_verdict(pages, blocklist, rules, url, MAX_BLOCKS).filter(
            "verdict = 'allow'"
        )
    )


def _with_url_verdict(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule],
    url: str,
    max_blocks: int,
) -> DataFrame:
    def with_canonical_key(df: DataFrame) -> DataFrame:
        return evaluate_once(df, "key", canonical_url("url"))

    blocked_keys = BloomKeySet(
        with_canonical_key(blocklist.select(F.col(url).alias("url"))), max_blocks
    )
    flagged_df = blocked_keys.mark(
        with_canonical_key(pack_payload(pages, url=F.col(url)))
    )
    parsed_df = flagged_df.withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return parsed_df.withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], blocklist_verdict),
        }
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(sanitize_text(url), _HOST_PATH_QUERY, group)


def _resolve_dot_segments(steps: Column) -> Column:
    """Remove each ``..`` and its preceding segment from an array of path segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.array(segment))
        )

    return F.when(
        F.array_contains(steps, ".."),
        F.aggregate(steps, F.slice(steps, 1, 0), apply_segment),
    ).otherwise(steps)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        character = F.char(F.conv(F.substring(chunk, 2, 2), 16, 10).cast("int"))
        replacement = F.when(character.rlike(r"[\w.~-]"), character).otherwise(
            F.upper(F.substring(chunk, 1, 3))
        )
        return F.when(
            chunk.rlike(r"^%\p{XDigit}{2}"), F.overlay(chunk, replacement, 1, 3)
        ).otherwise(chunk)

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)
