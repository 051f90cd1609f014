"""URL allowlist and blocklist filtering by host and path, for rule sets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from tillhouse.llm.documents import wrap_rows, unwrap_rows
from tillhouse.llm.words import ascii_lower
from tillhouse.operators.skew import skew_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best-matching `rule` and the resulting `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host
    and then to a blocking rule. Unmatched URLs get a null rule and the verdict `otherwise`.

    Each distinct (host, path) is expanded into host suffixes and path prefixes of the lengths that occur in
    the rules. These are equi-joined to the rules on the first `prefix_bytes` (1 to 7) bytes of their SHA-256
    digests, and each match is verified against the full digest.

    A URL that is null or lacks `://` has an empty host and path. Hosts are ASCII-lowercased and keep any
    port. Rules without a host or verdict are ignored, and a null rule path matches every path. All rows are
    returned, including duplicates, and the new columns replace existing ones of the same name.
    """
    rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # Both sets are small enough to collect: n distinct lengths require about n * n / 2 characters of rules.
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    rule = concat("host", "path")
    precedence = struct(
        F.length(rule),
        F.length("host"),
        col("verdict") == BLOCK,
        "verdict",
        rule.alias("rule"),
    )
    rule_lookup = rules.select(
        _build_expression(col("host"), col("path")), precedence.alias("decision")
    )
    rule_lookup = _with_digest(rule_lookup, "listed", prefix_bytes)

    keyed_df = wrap_rows(pages, _parse_url(col("url")))
    candidates = _with_digest(
        _candidate_expressions(
            keyed_df.select("key").distinct(), host_depths, path_lengths
        ),
        "asked",
        prefix_bytes,
    )
    verified = when(col("asked") == col("listed"), col("decision"))
    decisions = (
        skew_join(candidates, rule_lookup, "prefix")
        .groupBy("key")
        .agg(F.max(verified).alias("decision"))
    )
    return unwrap_rows(
        skew_join(keyed_df, decisions, "key", "left"),
        {
            "host": col("key.host"),
            "path": col("key.path"),
            "rule": col("decision.rule"),
            "verdict": coalesce("decision.verdict", lit(otherwise)),
        },
    )


def _parse_url(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _candidate_expressions(
    url_keys: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL `key` into one `expression` per host suffix and path prefix that a rule could match."""
    suffixes = array(
        *(substring_index("key.host", ".", -depth) for depth in host_depths)
    ).cast("array<string>")
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("key.path"),
    )
    host_suffixes = url_keys.select(
        "key", explode(array_distinct(suffixes)).alias("suffix")
    )
    candidates = host_suffixes.select("key", "suffix", explode(lengths).alias("length"))
    return candidates.select(
        "key", _build_expression(col("suffix"), left("key.path", "length"))
    )


def _build_expression(host: Column, path: Column) -> Column:
    """Concatenate host and path with `#`, which neither URL part can contain, so no rule matches across the two."""
    return concat(host, lit("#"), path).alias("expression")


def _with_digest(df: DataFrame, digest_col: str, prefix_bytes: int) -> DataFrame:
    """Replace `expression` with its digest in `digest_col`, and add the leading bytes as the join key `prefix`."""
    hashed_df = df.withColumn(digest_col, sha2("expression", 256)).drop("expression")
    prefix = conv(substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("bigint")
    return hashed_df.withColumns({"prefix": prefix, digest_col: unhex(digest_col)})
