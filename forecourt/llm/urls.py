"""Filter URLs with allow/block rules, falling back to language models that generalise them to unmatched URLs."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from forecourt.llm.frames import text_or_empty
from forecourt.llm.url_model import UrlModel, fit_url_model

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify `pages` (page_id, url), returning page_id, host, path, rule, verdict, score and block_probability.

    The longest matching rule applies, and block rules win ties. An unmatched URL is blocked if its probability exceeds
    `block_threshold`. By default, `model` is fitted on all the URLs that match a rule; if those lack either verdict,
    every probability is 0.5.

    A URL that is null or lacks `://` has an empty host and path and falls back to the model, which scores the full URL.
    Each row is classified independently, regardless of its id. Other columns are ignored, and empty input gives empty
    output.
    """
    labelled = apply_rules(pages, rules)
    model = model or fit_url_model(
        labelled.withColumn("rejected", col("verdict") == "block")
    )
    model_verdict = when(col("block_probability") > block_threshold, "block").otherwise(
        "allow"
    )
    return (
        model.with_scores(labelled)
        .withColumn("block_probability", model.rejection_probability(col("score")))
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .drop("url")
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return page_id, url, host, path, and the best matching rule and its verdict (both null if no rule matches)."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block.")
    url = text_or_empty("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.select(
        "page_id", url, host, regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    )
    parsed = parsed.toDF("page_id", "url", "host", "path")
    return parsed.withColumn("decision", _match_rule(rules)).select(
        *parsed.columns, "decision.*"
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_rule_expr(rule: Rule) -> Column:
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        decision = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(matches_host & col("path").startswith(rule.path), decision)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return coalesce(
        *map(build_rule_expr, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
