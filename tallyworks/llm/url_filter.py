"""URL allowlist and blocklist filtering, using a sorted digest array to avoid shuffling the pages.

Each URL takes two lookups. The first uses its host suffixes to find the path lengths that have
rules, and the second uses its path prefixes of those lengths to find the rules. Even for a host
with a million rules, a URL therefore needs at most one probe per distinct rule length.
"""

import math
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    left,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from tallyworks.llm.digest_array import DigestArray, write_segments
from tallyworks.llm.storage import stored
from tallyworks.sources.schemas import Columns

RULE_SCHEMA: Columns = {"verdict": "string", "host": "string", "path": "string"}

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Suffix of the index key that stores a host's path lengths. It cannot occur in a host or path.
_LENGTHS_MARK = "#"
_SEGMENT_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 16
_MATCH_TYPE = pa.struct([("rule", pa.string()), ("blocks", pa.bool_())])


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate on ``rule_host`` and ``rule_path``, adding ``blocks``."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter(col("verdict").isin("allow", "block"))
        .filter(host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z"))
        .groupBy(host.alias("rule_host"), path.alias("rule_path"))
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
    )


def _iter_host_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, shortest first, up to ``max_length`` characters."""
    dot_index = len(host)
    while dot_index >= 0:
        dot_index = host.rfind(".", 0, dot_index)
        if len(host) - dot_index - 1 > max_length:
            return
        yield host[dot_index + 1 :]


def _find_best_rules(
    index: DigestArray, hosts: Sequence[str], paths: Sequence[str], max_host_length: int
) -> pa.StructArray:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _iter_host_suffixes(host, max_host_length)
    ]
    candidates = []
    for key_index, length in index.find(
        [domain + _LENGTHS_MARK for _, domain in domains]
    ):
        row, domain = domains[key_index]
        if length <= len(paths[row]):
            rule = domain + paths[row][:length]
            candidates.append((len(rule), len(domain), row, rule))
    candidates.sort()
    best_matches = [None] * len(hosts)
    for key_index, is_blocked in sorted(index.find([rule for *_, rule in candidates])):
        *_, row, rule = candidates[key_index]
        best_matches[row] = (rule, bool(is_blocked))
    return pa.array(best_matches, _MATCH_TYPE)


def _match_by_index(
    urls: DataFrame, rules: DataFrame, index_bytes: int, max_host_length: int
) -> DataFrame:
    path_lengths = rules.select(
        concat("rule_host", lit(_LENGTHS_MARK)), F.length("rule_path")
    )
    verdicts = rules.select(concat("rule_host", "rule_path"), col("blocks").cast("int"))
    entries = path_lengths.distinct().union(verdicts).toDF("key", "value")
    segment_files = write_segments(
        entries, max(1, math.ceil(index_bytes / _SEGMENT_BYTES))
    )

    @arrow_udf("struct<rule: string, blocks: boolean>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = DigestArray.open(segment_files)
        return _find_best_rules(
            index, hosts.to_pylist(), paths.to_pylist(), max_host_length
        )

    return urls.withColumn("match", match("host", "path"))


def _match_by_join(
    urls: DataFrame, rules: DataFrame, max_host_length: int
) -> DataFrame:
    """Run both lookups as joins, for rule sets too large to copy to every executor."""
    depths = sequence(
        lit(1), least(size(split("host", r"\.")), lit(max_host_length + 1))
    )
    path_lengths = rules.select(
        "rule_host", F.length("rule_path").alias("length")
    ).distinct()
    rule = concat("rule_host", "rule_path")
    priority = struct(F.length(rule), F.length("rule_host"))
    best_matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("rule_host", expr("substring_index(host, '.', -depth)"))
        .join(stored(path_lengths, "path-lengths"), "rule_host")
        .withColumn("rule_path", left("path", "length"))
        .join(rules, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(max_by(struct(rule.alias("rule"), "blocks"), priority).alias("match"))
    )
    return urls.join(stored(best_matches, "best-rules"), ["host", "path"], "left")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_unlisted: bool = False,
    max_index_bytes: int = 4 * 2**30,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains by path prefix; a
    null path matches every path. The longest matching rule wins, with ties broken by the longer
    host. A rule listed with both verdicts blocks. Rules with no host, or a verdict other than allow
    or block, are ignored. If no rule matches, ``rule`` is null and the URL is allowed unless
    ``block_unlisted`` is set. Each input row produces one output row, regardless of its id.

    The rules are copied to executors only if the index needs at most ``max_index_bytes`` of disk.
    """
    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    rules = stored(_normalize_rules(rules), "url-rules")
    entry_bytes = 2 * (octet_length("rule_host") + _BYTES_PER_ENTRY) + octet_length(
        "rule_path"
    )
    rule_stats = rules.agg(F.sum(entry_bytes), F.max(F.length("rule_host")))
    index_bytes, max_host_length = rule_stats.fillna(0).first()
    if index_bytes <= max_index_bytes:
        matched = _match_by_index(urls, rules, index_bytes, max_host_length)
    else:
        matched = _match_by_join(urls, rules, max_host_length)
    is_blocked = coalesce("match.blocks", lit(block_unlisted))
    verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
    return matched.select("page_id", "host", "path", "match.rule", verdict)
