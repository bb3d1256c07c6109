"""Allow or block URLs by rule, falling back to a classifier on host and path tokens.

Host names concatenate words, so each is first segmented into its most likely words with a unigram
model and the Viterbi algorithm. A multinomial naive Bayes model, trained on the URLs that match a
rule, then scores the host's words and the path's tokens.

The rules, vocabulary and model are joined as tables, so none of them has to fit in memory. Both
sides of the joins are materialized, which lets Spark split partitions skewed by a dominant host.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.corpus import ascii_lower, find_matches, null_to_empty, read_corpus
from chalkline.session import local_table, materialize_sized

RULE_SCHEMA = "verdict string, host string, path string"

# Default rules: verdict, host (including subdomains) and path prefix.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_LETTERS = r"\p{L}+"
_TOKEN = r"\p{L}+|\p{N}+"
# A DNS label has at most 63 characters (RFC 1035). Longer runs are split into several matches.
_NAME = r"\p{L}{1,63}|\p{N}{1,63}"
_URL = r"://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path"]


def word_counts(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each lower-cased ``word`` (run of letters) in the ``text`` column."""
    words = (
        texts.select(F.explode(find_matches("text", _LETTERS)).alias("word"))
        .groupBy("word")
        .count()
    )
    return words.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    vocabulary: DataFrame,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify the URL of every row as allowed or blocked.

    Returns the ``keep`` columns plus ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_log_odds``. Other input columns are dropped.

    The host follows the first ``://`` and is lower-cased; the path ends before ``?`` or ``#``. Both
    are empty if ``url`` is null or has no ``://``. A rule (see :data:`RULE_SCHEMA`) matches its
    host and all subdomains by path prefix. The longest matching rule applies, and ties resolve to
    ``block``. An unmatched URL is blocked if its log odds are positive. Tokens not seen in training
    are ignored, and if no URL matches any rule, all are allowed.

    ``vocabulary`` is the output of :func:`word_counts`. URLs are deduplicated by host and path for
    training.
    """
    url = null_to_empty("url")
    parsed = materialize_sized(
        pages.select(
            F.struct(*keep).alias("kept"),
            ascii_lower(F.regexp_extract(url, _URL, 1)).alias("host"),
            F.regexp_extract(url, _URL, 2).alias("path"),
        )
    )
    distinct_urls = materialize_sized(parsed.select(*_URL_KEY).distinct())
    rule_results = _apply_rules(distinct_urls, rules).withColumn(
        "address", F.xxhash64(*_URL_KEY)
    )
    rule_results = materialize_sized(rule_results)
    hosts = materialize_sized(
        segment_hosts(distinct_urls.select("host").distinct(), vocabulary)
    )
    path_tokens = F.transform(
        find_matches(F.lower("path"), _TOKEN), lambda t: F.concat(F.lit("/"), t)
    )
    tokens = rule_results.join(hosts, "host").select(
        "address", "verdict", F.explode(F.concat("words", path_tokens)).alias("token")
    )
    scored = materialize_sized(
        _score_naive_bayes(rule_results, materialize_sized(tokens))
    )
    predicted = F.when(F.col("block_log_odds") > 0, "block").otherwise("allow")
    return parsed.join(scored, _URL_KEY).select(
        "kept.*",
        *_URL_KEY,
        "rule",
        F.coalesce("verdict", predicted).alias("verdict"),
        "block_log_odds"
    )


def segment_hosts(hosts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct ``host`` into ``words``, joining its substrings to the vocabulary."""
    vocabulary = materialize_sized(
        vocabulary.filter(F.col("count") > 0).select("word", "count")
    )
    total = vocabulary.agg(F.sum("count")).first()[0] or 1
    tokenized = hosts.select("host", find_matches("host", _NAME).alias("names"))
    substrings = (
        tokenized.select(F.xxhash64("host").alias("host_key"), "names")
        .select("host_key", F.explode("names").alias("name"))
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("name"))))
        .withColumn("length", F.explode(F.sequence(F.lit(1), "end")))
        .select("host_key", F.right(F.left("name", "end"), "length").alias("word"))
    )
    matches = (
        materialize_sized(substrings.distinct())
        .join(vocabulary, "word")
        .groupBy("host_key")
    )
    host_vocabulary = matches.agg(
        F.collect_list(F.struct("word", "count")).alias("found")
    )

    @F.arrow_udf("array<string>")
    def segment_udf(names: pa.Array, entries: pa.Array) -> pa.Array:
        rows = []
        for row_names, row_entries in zip(
            names.to_pylist(), entries.to_pylist(), strict=True
        ):
            counts = {entry["word"]: entry["count"] for entry in row_entries or []}
            rows.append(
                [word for name in row_names for word in segment(name, counts, total)]
            )
        return pa.array(rows, pa.list_(pa.string()))

    joined = tokenized.join(
        host_vocabulary, F.xxhash64("host") == F.col("host_key"), "left"
    )
    return joined.select("host", segment_udf("names", "found").alias("words"))


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split ``name`` into its most likely words. Unknown words get a 10x penalty per character."""

    def log_probability(word: str) -> float:
        return (
            math.log10(counts[word]) if word in counts else -len(word)
        ) - math.log10(total + 1)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            max((best[i][0] + log_probability(name[i:end]), i) for i in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using the default rules and a vocabulary built from the pages."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    return classify_urls(
        pages, local_table(spark, SITE_RULES, RULE_SCHEMA), word_counts(texts)
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each URL with its longest matching ``rule`` and ``verdict``, or nulls if unmatched."""

    def split_labels(host: str) -> Column:
        return F.split(host, r"\.")

    rules = rules.filter(
        F.col("verdict").isin("allow", "block") & F.col("host").isNotNull()
    ).select(
        ascii_lower("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(split_labels("domain")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(split_labels("host")), F.lit(max_depth))
    )
    suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    is_match = (suffix == F.col("domain")) & F.col("path").startswith(F.col("prefix"))
    rule = F.concat("domain", "prefix")
    best_match = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "winner"
    )
    joined = urls.withColumn("depth", F.explode(depths)).join(rules, is_match, "left")
    return (
        joined.groupBy(*_URL_KEY)
        .agg(best_match)
        .select(*_URL_KEY, "winner.rule", "winner.verdict")
    )


def _score_naive_bayes(urls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add the log odds of ``block`` to ``urls``, using Laplace (add-one) smoothing."""
    count_aggs = [
        F.count_if(F.col("verdict") == label).alias(label)
        for label in ("block", "allow")
    ]
    block_count, allow_count = urls.agg(*count_aggs).first()
    labelled = tokens.dropna(subset=["verdict"])
    counts = materialize_sized(labelled.groupBy("token").agg(*count_aggs))
    smoothed = [F.col(label) + 1 for label in ("block", "allow")]
    block_total, allow_total = counts.agg(*map(F.sum, smoothed)).first()
    log_ratio = F.log(smoothed[0] / (block_total or 1)) - F.log(
        smoothed[1] / (allow_total or 1)
    )
    scores = (
        tokens.join(counts, "token")
        .groupBy("address")
        .agg(F.sum(log_ratio).alias("evidence"))
    )
    log_odds = math.log((block_count + 1) / (allow_count + 1)) + F.zeroifnull(
        "evidence"
    )
    # Round so that floating-point summation order cannot break a tie.
    return urls.join(scores, "address", "left").withColumn(
        "block_log_odds", F.round(log_odds, 9)
    )
