"""Document quality filtering with adaptive thresholds per language and source.

Fixed cutoffs reject entire code sources for their symbols and entire languages for their long words. Instead, each
signal gets a quantile sketch per language and source, and a document fails only if it is an outlier by its own group's
interquartile range (IQR). Unlike a percentile cutoff, this removes nothing from an entirely clean group. Only built-in
Spark operations are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from forecourt.llm.expressions import bind
from forecourt.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
    pack_row,
)
from forecourt.llm.quantiles import build_sketches, estimate_quantiles
from forecourt.operators.lookup import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Base rules, applied to every group.
MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """Which tails of a signal to reject, and a minimum IQR so that low-variance groups tolerate small deviations."""

    low_is_bad: bool
    high_is_bad: bool
    least_spread: float


SIGNALS = {
    "word_length": Signal(True, True, 0.75),
    "symbols_per_word": Signal(False, True, 0.04),
    "duplicate_line_share": Signal(False, True, 0.125),
    "letter_share": Signal(True, False, 0.08),
    "capital_share": Signal(False, True, 0.1),
    "word_variety": Signal(True, False, 0.07),
}


def evaluate_documents(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Return doc_id, `COUNT_COLUMNS`, base_failed, kept and failed_signals for `docs` (doc_id, text, lang, source).

    A document is kept if it passes the base rules and no signal is more than `iqr_multiplier` IQRs beyond its group's
    quartiles; a value exactly on a threshold passes. Null or empty texts have no words and fail, and long texts are not
    truncated. A null language or source forms its own group. Every row is counted and evaluated separately, regardless
    of its id. Other columns are ignored, and empty input returns no rows.
    """
    return _fit_and_apply_thresholds(docs, iqr_multiplier, min_group_docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def filter_documents(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, with all columns unchanged."""
    rejected = (
        _fit_and_apply_thresholds(docs, iqr_multiplier, min_group_docs)
        .filter(~col("kept"))
        .select(*DOCUMENT_KEY)
    )
    return (
        docs.select(pack_row(), *_document_key_columns())
        .join(rejected, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Compute each row's keys, `group`, `COUNT_COLUMNS`, base_failed and `SIGNALS`. Only this step reads the texts."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = docs.select(
        col("doc_id").cast("long"),
        *_document_key_columns(),
        _group_key().alias("group"),
        bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), _count_words).alias(
            "words"
        ),
        bind(lines, _count_lines).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        (length(text) - length(regexp_replace(text, r"[\p{L}\p{M}]+", ""))).alias(
            "n_letters"
        ),
    ).select("*", "words.*", "lines.*")

    n_words = col("n_words")
    signals = {
        "word_length": try_divide("word_chars", n_words),
        "symbols_per_word": try_divide("n_symbols", n_words),
        "duplicate_line_share": try_divide("n_dup_lines", "n_lines"),
        "letter_share": try_divide("n_letters", "word_chars"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        # Unlike the plain type-token ratio, the ratio of logarithms barely decreases with text length.
        "word_variety": try_divide(log("n_distinct_words"), log(n_words)),
    }
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        counts.withColumns({name: col(name).cast("long") for name in COUNT_COLUMNS})
        .withColumns({"base_failed": base_failed, **signals})
        .select(
            "doc_id", *DOCUMENT_KEY, "group", *COUNT_COLUMNS, "base_failed", *SIGNALS
        )
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a mergeable quantile sketch per lang, source and signal from the documents that pass the base rules."""
    passing = metrics.filter(~col("base_failed")).select("group.*", *SIGNALS)
    values = passing.unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
    return build_sketches(values, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_group_docs: int = 50
) -> DataFrame:
    """Compute the `low` and `high` thresholds for each lang, source and signal.

    A group with fewer than `min_group_docs` documents falls back to the merged sketches of its language, or to those of
    the whole corpus if the language is also too small.
    """

    def estimate_quartiles(name: str, keys: list[str], min_docs: int) -> DataFrame:
        estimates = estimate_quantiles(
            by_language, [*keys, "signal"], lower=0.25, upper=0.75
        )
        reliable_quartiles = when(col("total") >= min_docs, struct("lower", "upper"))
        return estimates.select(*keys, "signal", reliable_quartiles.alias(name))

    # Wrap lang in a struct to make the join key null-safe.
    by_language = checkpoint_and_free_shuffle(sketches).withColumn(
        "language", struct("lang")
    )
    group_quartiles = estimate_quartiles("own", ["language", "source"], min_group_docs)
    fallbacks = estimate_quartiles("of_language", ["language"], min_group_docs).join(
        broadcast(estimate_quartiles("of_corpus", [], 0)), "signal"
    )
    quartiles = coalesce("own", "of_language", "of_corpus")
    min_iqrs = map_from_arrays(
        lit(list(SIGNALS)), lit([signal.least_spread for signal in SIGNALS.values()])
    )
    margin = iqr_multiplier * greatest(
        quartiles["upper"] - quartiles["lower"], min_iqrs[col("signal")]
    )
    low = (quartiles["lower"] - margin).alias("low")
    high = (quartiles["upper"] + margin).alias("high")
    return join_lookup(group_quartiles, fallbacks, ["language", "signal"]).select(
        "language.lang", "source", "signal", low, high
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add failed_signals and kept to `metrics`. Groups without thresholds are checked against the base rules only."""
    by_signal = map_from_entries(collect_list(struct("signal", struct("low", "high"))))
    by_group = thresholds.groupBy(_group_key().alias("group")).agg(
        by_signal.alias("limits")
    )

    def flag_outlier(name: str, signal: Signal) -> Column:
        value, limits = col(name), col("limits")[name]
        too_low = value < limits["low"]
        too_high = value > limits["high"]
        return when(
            (too_low & signal.low_is_bad) | (too_high & signal.high_is_bad), name
        )

    return (
        join_lookup(metrics, by_group, ["group"], "left")
        .withColumn(
            "failed_signals",
            concat_ws(",", *(flag_outlier(*entry) for entry in SIGNALS.items())),
        )
        .withColumn("kept", ~col("base_failed") & (col("failed_signals") == ""))
        .drop("limits")
    )


def _fit_and_apply_thresholds(
    docs: DataFrame, iqr_multiplier: float, min_group_docs: int
) -> DataFrame:
    metrics = checkpoint_and_free_shuffle(compute_document_metrics(docs))
    return apply_thresholds(
        metrics, fit_thresholds(sketch_signals(metrics), iqr_multiplier, min_group_docs)
    )


def _group_key() -> Column:
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )


def _document_key_columns() -> list[Column]:
    return document_key(text_or_empty(), to_json(_group_key()))


def _count_lines(lines: Column) -> Column:
    n_lines = size(lines)
    return struct(
        n_lines.alias("n_lines"),
        (n_lines - size(array_distinct(lines))).alias("n_dup_lines"),
    )


def _count_words(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW_WORDS)
    windows = transform(
        starts,
        lambda start: concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW_WORDS)),
    )
    n_repeat_words = when(
        size(words) > REPEAT_WINDOW_WORDS, bind(windows, _count_repeated_window_words)
    ).otherwise(0)
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        size(array_distinct(words)).alias("n_distinct_words"),
        n_repeat_words.alias("n_repeat_words"),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-gram windows.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based distinct check runs first.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                get(sorted_windows, i - 1)["text"], get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    sorted_windows = sort_array(
        transform(
            windows, lambda text, start: struct(text.alias("text"), start.alias("at"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind(bind(sorted_windows, find_duplicate_starts), count_covered_words)
    )
