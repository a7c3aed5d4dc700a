"""Score URLs by the calibrated likelihood ratio of character language models for rejected and accepted URLs.

Each is a variable-order Markov model with Witten-Bell smoothing: a byte is predicted from the longest context seen in
training, interpolated with all the shorter ones. The counts are stored in Spark tables and URLs are scored with joins,
so no n-grams need to be pruned, however many there are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import split_batches, flatten_bytes, concat_ranges
from forecourt.llm.frames import (
    checkpoint_and_free_shuffle,
    text_or_empty,
    unpack_row,
    pack_row,
)
from forecourt.operators.lookup import LookupTable, join_lookup

BATCH_BYTES = 1024 * 1024

# Labelled URLs are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5
SCORE_BIN_NATS = 0.01

# An n-gram (context plus next symbol) is bit-packed into an integer. No symbol is 0, so lengths cannot collide.
_SYMBOL_BITS = 9
_START, _END = 258, 257
_N_OUTCOMES = 257
_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram counts (`grams`) and each context's total and distinct next-symbol counts (`contexts`)."""

    order: int
    grams: LookupTable
    contexts: LookupTable
    # The log-odds of rejection are slope * score + intercept.
    slope: float = 1.0
    intercept: float = 0.0

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `score`, the rejected/accepted log-likelihood ratio in nats per symbol. A null `url` counts as empty."""
        indexed = checkpoint_and_free_shuffle(
            df.select(pack_row(), monotonically_increasing_id().alias("number"))
        )
        urls = indexed.select("number", text_or_empty("row.url").alias("url"))
        symbols = urls.mapInArrow(
            partial(_extract_longest_grams, self.order), "number long, longest long"
        )
        scored_symbols = join_lookup(
            symbols,
            self._log_ratios(
                checkpoint_and_free_shuffle(symbols.select("longest").distinct())
            ),
            ["longest"],
        )
        scores = checkpoint_and_free_shuffle(
            scored_symbols.groupBy("number").agg(avg("log_ratio").alias("score"))
        )
        return unpack_row(indexed.join(scores, "number"), score=col("score"))

    def rejection_probability(self, score: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * score + self.intercept)))

    def _log_ratios(self, longest_grams: DataFrame) -> DataFrame:
        """Compute the rejected/accepted probability `log_ratio` for each distinct `longest` n-gram's last symbol."""
        masks = [
            (1 << _SYMBOL_BITS * length) - 1 for length in range(1, self.order + 2)
        ]
        suffix_array = array(*(col("longest").bitwiseAND(mask) for mask in masks))
        suffixes = longest_grams.withColumn("gram", explode(suffix_array)).withColumn(
            "context", _gram_context()
        )
        suffixes = self.contexts.attach_to(
            self.grams.attach_to(suffixes, "left"), "left"
        )

        def probability(label: str) -> Column:
            def interpolate(backoff_prob: Column, stats: Column) -> Column:
                total = stats[f"{label}_total"]
                n_followers = stats[f"{label}_followers"]
                smoothed = try_divide(
                    zeroifnull(stats[label]) + n_followers * backoff_prob,
                    total + n_followers,
                )
                return coalesce(smoothed, backoff_prob)

            return aggregate("steps", lit(1 / _N_OUTCOMES), interpolate)

        # Shorter n-grams pack into smaller integers, so sorting orders them from shortest to longest.
        gram_stats = struct(
            "gram", *suffixes.drop("gram", "context", "longest").columns
        )
        chains = suffixes.groupBy("longest").agg(
            sort_array(collect_list(gram_stats)).alias("steps")
        )
        return chains.select(
            "longest",
            log(probability("rejected") / probability("accepted")).alias("log_ratio"),
        )


def fit_url_model(labelled: DataFrame, order: int = 4) -> UrlModel:
    """Fit both models on `labelled` (url, rejected), with contexts of up to `order` bytes.

    Rows with a null in either column are dropped. If either class has no examples, every URL scores 0.
    """
    if not 0 <= order < 63 // _SYMBOL_BITS:
        raise ValueError("The order must be 0 to 6.")
    labelled = labelled.select("url", "rejected").where(
        col("url").isNotNull() & col("rejected").isNotNull()
    )
    is_held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    grams = _aggregate_gram_counts(labelled.where(~is_held_out), order)
    model = UrlModel(
        order,
        LookupTable(grams, ["gram"]),
        LookupTable(_aggregate_context_counts(grams), ["context"]),
    )
    return _calibrate(model, labelled.where(is_held_out))


def _aggregate_gram_counts(labelled: DataFrame, order: int) -> DataFrame:
    """Count each n-gram per class. Return an empty DataFrame if either class has no examples."""
    counts = checkpoint_and_free_shuffle(
        labelled.mapInArrow(
            partial(_count_grams, order), "gram long, accepted long, rejected long"
        )
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    has_both_classes = all(counts.agg(*map(F.max, _CLASSES)).first())
    return counts if has_both_classes else counts.where(lit(False))


def _aggregate_context_counts(grams: DataFrame) -> DataFrame:
    return grams.groupBy(_gram_context().alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_followers") for label in _CLASSES),
    )


def _gram_context() -> Column:
    return shiftright("gram", _SYMBOL_BITS)


def _calibrate(model: UrlModel, held_out: DataFrame) -> UrlModel:
    """Fit Platt scaling on binned held-out scores, balancing the classes so one large site cannot skew the prior."""
    score_bin = F.round(col("score") / SCORE_BIN_NATS) * SCORE_BIN_NATS
    histogram = (
        model.with_scores(held_out).groupBy(score_bin, "rejected").count().collect()
    )
    scores, rejected, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    class_sizes = np.bincount(rejected.astype(int), counts, minlength=2)
    if not class_sizes.all() or not scores.any():
        return model

    bin_class_sizes = class_sizes[rejected.astype(int)]
    targets = np.where(rejected, bin_class_sizes + 1, 1) / (bin_class_sizes + 2)
    weights = counts / bin_class_sizes
    features = np.column_stack([scores, np.ones_like(scores)])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "url", BATCH_BYTES):
        row_idx, grams_by_order = _extract_grams(batch["url"], order)
        rejected = batch["rejected"].to_numpy(zero_copy_only=False)[row_idx]
        for grams in grams_by_order:
            codes, unique_grams = pd.factorize(grams)
            counts = np.bincount(2 * codes + rejected, minlength=2 * len(unique_grams))
            yield pa.record_batch(
                {
                    "gram": unique_grams,
                    "accepted": counts[::2],
                    "rejected": counts[1::2],
                }
            )


def _extract_longest_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "url", BATCH_BYTES):
        row_idx, grams_by_order = _extract_grams(batch["url"], order)
        yield pa.record_batch(
            {
                "number": batch["number"].to_numpy()[row_idx],
                "longest": grams_by_order[-1],
            }
        )


def _extract_grams(urls: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return, per byte and end marker, the URL index and the n-grams ending there with context lengths 0 to `order`."""
    data, offsets = flatten_bytes(urls)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], _END)
    lengths = np.diff(offsets) + 1
    position = concat_ranges(0, lengths)
    grams = [symbols]
    for lag in range(1, order + 1):
        lagged_symbols = np.where(position >= lag, np.roll(symbols, lag), _START)
        grams.append(grams[-1] | lagged_symbols << (lag * _SYMBOL_BITS))
    return np.repeat(np.arange(len(lengths)), lengths), grams
