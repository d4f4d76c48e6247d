"""URL filtering with allow/block rules and a model fallback for unmatched URLs.

URLs that match a rule are the labelled examples on which :mod:`vulnlake.llm.url_model` is trained
to distinguish accepted from rejected URLs. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.documents import unique_column_name, with_struct_fields
from vulnlake.llm.url_model import UrlModelConfig, fit_url_model, with_log_ratio
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model_config: UrlModelConfig = UrlModelConfig(),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at a ``?`` or ``#``.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule sets the verdict, and block rules win ties. If no rule matches,
    ``rule`` is null and the model sets the verdict.

    Every row is returned once with all its columns; output columns overwrite any of the same name.
    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. URLs are
    never truncated and are deduplicated before training. If the rules yield too few examples of
    either verdict, as with an empty table, every probability is 0.5.

    Args:
        pages: Rows with a ``url``.
        rules: Any number of rows with ``verdict`` (``allow`` or ``block``), ``host`` and ``path``.
            Rules with another verdict or no host are ignored; a null path is treated as empty.
        model_config: URL model hyperparameters.
        block_threshold: Probability above which the model blocks a URL.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")
    urls = materialize(pages.select(url).distinct())
    urls_with_rules = materialize(
        _match_rules(urls, rules).withColumn("text", _model_input_text())
    )
    model = fit_url_model(
        urls_with_rules.filter(F.col("rule").isNotNull()), model_config
    )
    scored = with_log_ratio(urls_with_rules, model)
    release_materialized(urls, urls_with_rules, model.counts)

    probability = model.rejection_probability(F.col("log_ratio"))
    is_blocked = F.coalesce("is_rejected", probability > block_threshold)
    result = F.struct(
        _extract_host(),
        _extract_path(),
        "rule",
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )
    temp_cols = [f"column_{i}" for i in range(len(pages.columns))]
    keyed = pages.select(url, "*").toDF("url", *temp_cols)
    lookup = scored.select("url", result)
    result_col = unique_column_name(pages, "judgement")
    joined = (
        skew_join(keyed, lookup, "url").drop("url").toDF(*pages.columns, result_col)
    )
    return with_struct_fields(joined, F.col(result_col)).drop(result_col)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``is_rejected`` flag to each distinct ``url``.

    To avoid joining a URL to every rule for its host, truncate its path to each distinct rule
    path length and equi-join on the resulting prefixes.
    """
    unique_rules = materialize(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(
            _ascii_lower(F.col("host")).alias("domain"),
            F.concat_ws("", "path").alias("prefix"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("is_rejected"))
    )
    (max_labels,) = unique_rules.select(F.max(F.size(F.split("domain", r"\.")))).first()
    domains = (
        F.substring_index("host", ".", -size)
        for size in range(1, (max_labels or 1) + 1)
    )
    url_domains = urls.select("url", _extract_host(), _extract_path()).withColumn(
        "domain", F.explode(F.array_distinct(F.array(*domains)))
    )
    prefix_lengths = unique_rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    url_prefixes = (
        skew_join(url_domains, prefix_lengths, "domain")
        .filter(F.col("length") <= F.length("path"))
        .withColumn("prefix", F.left(F.col("path"), F.col("length")))
    )
    rule = F.concat("domain", "prefix")
    best_matches = (
        skew_join(url_prefixes, unique_rules, ["domain", "prefix"])
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "is_rejected", rule.alias("rule"))).alias(
                "best"
            )
        )
    )
    return urls.join(best_matches, "url", "left").select(
        "url", "best.rule", "best.is_rejected"
    )


def _model_input_text() -> Column:
    """Strip the URL's scheme and fragment, which carry no information about the page."""
    stripped = F.concat(
        _extract_host(), _extract_path(), F.regexp_extract("url", _URL_PARTS_PATTERN, 3)
    )
    return F.when(F.col("url").contains("://"), stripped).otherwise(F.col("url"))


def _extract_host() -> Column:
    return _ascii_lower(F.regexp_extract("url", _URL_PARTS_PATTERN, 1)).alias("host")


def _extract_path() -> Column:
    return F.regexp_extract("url", _URL_PARTS_PATTERN, 2).alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
