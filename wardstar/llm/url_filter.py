"""Allow or block URLs by a few rules and a blocklist of any size, using only DataFrame functions.

The blocklist is aggregated into a blocked Bloom filter that is broadcast to every task, so nearly
all unlisted URLs pass without a shuffle. Only possible hits are shuffled into an exact hash join
against the blocklist, which removes the false positives.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.frames import restore_input_columns, salt_column, nest_input_columns

# A block is four 64-bit words, and a URL sets two bits in each word of one block.
_BLOOM_BLOCK_WORDS = 4

# Cap the filter at 64 MB, or 33 million URLs at 16 bits each. A larger blocklist only sends more
# false positives to the exact join.
_MAX_BLOOM_BLOCKS = 2**21

# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the authority (between the first ``://`` and the path), lowercasing ASCII letters."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, ports 80 and 443, repeated and trailing slashes,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.array_remove(F.split(_extract_url_part(url, 3), "&"), "")
    parameters = F.filter(
        parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns for each ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its canonical form is in the blocklist. A URL that is null or lacks ``://`` has
    an empty host and path, and is allowed.

    Args:
        blocklist: URLs to block, in a ``url`` column. They do not need to be normalized.
        bits_per_url: Bloom filter bits per blocklist entry. Affects performance, never the result.
    """
    url = F.col("url")
    parsed = nest_input_columns(
        pages, host=url_host(url), path=url_path(url), canonical=canonical_url(url)
    )
    blocked_urls = blocklist.select(canonical_url(url).alias("canonical"))
    probed = with_possible_hits(parsed, blocked_urls, bits_per_url)

    # Salt the join key to avoid skew. A hot URL is looked up once per salt value.
    salt = salt_column(parsed, F.col("row").cast("string"))
    candidates = probed.filter("possible_hit").withColumn("salt", salt)
    candidate_keys = candidates.select("canonical", "salt").distinct()
    matched_keys = candidate_keys.join(
        blocked_urls.distinct().hint("shuffle_hash"), "canonical", "left_semi"
    )
    listed_flags = matched_keys.withColumn("listed", F.lit(True))
    verified = candidates.join(listed_flags, ["canonical", "salt"], "left")
    classified = probed.filter("NOT possible_hit").unionByName(
        verified, allowMissingColumns=True
    )

    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    output_columns = {
        "rule": F.col("ruling.rule"),
        "verdict": F.coalesce("ruling.verdict", blocklist_verdict),
        "listed": F.isnotnull("listed"),
    }
    classified = classified.withColumn("ruling", _match_rule(rules)).withColumns(
        output_columns
    )
    return restore_input_columns(classified, "host", "path", *output_columns)


def with_possible_hits(
    df: DataFrame, blocked_urls: DataFrame, bits_per_url: float
) -> DataFrame:
    """Add ``possible_hit``, true for every blocked ``canonical`` URL and a few false positives."""
    n_blocks = math.ceil(
        blocked_urls.count() * bits_per_url / (64 * _BLOOM_BLOCK_WORDS)
    )
    block_idx = F.pmod(
        F.xxhash64("canonical"), F.lit(min(max(n_blocks, 1), _MAX_BLOOM_BLOCKS))
    )
    masks = {
        f"word_{word_idx}": _bloom_mask(word_idx)
        for word_idx in range(_BLOOM_BLOCK_WORDS)
    }
    bloom_filter = blocked_urls.groupBy(block_idx.alias("block")).agg(
        *[F.bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    all_bits_set = reduce(
        and_, [F.col(word).bitwiseAND(mask) == mask for word, mask in masks.items()]
    )
    possible_hit = F.isnotnull("canonical") & F.coalesce(all_bits_set, F.lit(False))
    probed = df.withColumn("block", block_idx).join(
        F.broadcast(bloom_filter), "block", "left"
    )
    return probed.select(*df.columns, possible_hit.alias("possible_hit"))


def _bloom_mask(word_idx: int) -> Column:
    second_hash = F.xxhash64("canonical", F.lit(1))
    bit_positions = [
        F.shiftright(second_hash, 12 * word_idx + shift).bitwiseAND(63)
        for shift in (0, 6)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    ]
    return bits[0].bitwiseOR(bits[1])


def _match_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_idx)
