"""Quality rules with adaptive thresholds per language and source.

A threshold tuned for English prose would reject German compounds or table-heavy sources. Instead,
each signal's distribution is summarised per language and source, and a document is rejected when it
is an outlier within its own group::

    sketches = sketch_signals(compute_document_metrics(docs))
    results = apply_quality_rules(todays_docs, history=sketches)

A sketch is a histogram with logarithmic bins (Masson, Rim and Lee, 2019). It has a bounded number
of rows, gives quantiles to within one per cent, and merges by addition, so thresholds do not depend
on how the corpus is partitioned. Only built-in functions are used, and texts are never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expm1,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from revloom.functions.expressions import bind, or_empty, null_to_zero
from revloom.llm.lookups import LookupTable
from revloom.sources.scratch import snapshot

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_GROUP_KEYS = ["lang", "source"]

# Sketch bin widths grow geometrically at this rate. Below _BIN_UNIT they are roughly constant.
_BIN_GROWTH = math.log(1.02)
_BIN_UNIT = 0.001


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers, and also for low ones if ``two_sided``.

    ``min_spread`` is a floor on the interquartile range for groups where most documents have the
    same value, so that a single symbol is not an outlier in a source that usually has none.
    """

    count: str
    per: str
    min_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = {
    "word_length": QualitySignal(
        "word_chars", "n_words", min_spread=0.8, two_sided=True
    ),
    "symbols": QualitySignal("n_symbols", "n_words", min_spread=0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", min_spread=0.08),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", min_spread=0.15),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", min_spread=0.06),
    "stutter": QualitySignal("n_stutters", "n_words", min_spread=0.08),
}


def apply_quality_rules(
    docs: DataFrame,
    tolerance: float = 3.0,
    min_group_docs: int = 100,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return each document's metrics, the signals that are ``outliers``, and a ``kept`` flag.

    A document is kept if it passes the base rules and no signal is more than ``tolerance``
    interquartile ranges beyond the quartiles of its language and source. ``history`` can supply
    sketches of earlier documents, which are merged in before computing thresholds.

    The result has one row per input row, including duplicates and null ids; extra columns are
    ignored. Null text is treated as empty and fails the base rules. A null language or source is
    grouped under ``''``. Thresholds are inclusive. Texts are never truncated, and empty input
    produces empty output.
    """
    metrics = snapshot(compute_document_metrics(docs), "measures").rows
    sketches = sketch_signals(metrics)
    if history is not None:
        sketches = merge_sketches(sketches.unionByName(history))
    thresholds = compute_group_thresholds(
        snapshot(sketches, "sketches").rows, tolerance, min_group_docs
    )
    group_stats = (
        metrics.groupBy(_GROUP_KEYS).count().join(thresholds, _GROUP_KEYS, "left")
    )
    joined = LookupTable(group_stats, _GROUP_KEYS, uses="count").attach(
        metrics, spread_by="doc_id"
    )

    def flag_outlier(name: str) -> Column:
        bounds = col("limits")[name]
        return when(
            ~_signal_ratio(QUALITY_SIGNALS[name]).between(
                bounds["low"], bounds["high"]
            ),
            name,
        )

    outliers = array_join(array(*map(flag_outlier, QUALITY_SIGNALS)), ",")
    return joined.select(*metrics.columns, outliers.alias("outliers")).withColumn(
        "kept", ~col("base_failed") & (col("outliers") == "")
    )


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Compute the signals' input counts and set ``base_failed`` for short or repetitive texts."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    filled = docs.select(
        "doc_id", *(or_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    tokenised = filled.withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    metrics = tokenised.select(
        "doc_id",
        *_GROUP_KEYS,
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Count documents passing the base rules by language, source, ``signal`` and ``bin``."""
    bins = create_map(
        *_signal_map_entries(lambda signal: _log_bin_index(_signal_ratio(signal)))
    )
    passing = metrics.filter("NOT base_failed")
    binned = passing.select(*_GROUP_KEYS, explode(bins).alias("signal", "bin"))
    return binned.groupBy(binned.columns).agg(F.count("*").alias("n_docs"))


def merge_sketches(sketches: DataFrame, keys: list[str] = _GROUP_KEYS) -> DataFrame:
    """Merge sketches across shards or groups by summing their bin counts per ``keys``."""
    return sketches.groupBy(*keys, "signal", "bin").agg(F.sum("n_docs").alias("n_docs"))


def compute_group_thresholds(
    sketches: DataFrame, tolerance: float, min_group_docs: int
) -> DataFrame:
    """Compute ``limits`` per language and source, mapping each signal to ``low`` and ``high``.

    Groups smaller than ``min_group_docs`` fall back to language-level, then corpus-level limits.
    """

    def compute_limits(keys: list[str], output_col: str, min_docs: int) -> DataFrame:
        quartiles = _compute_quartiles(merge_sketches(sketches, keys), keys)
        bounds = when(col("n_docs") >= min_docs, _outlier_bounds(tolerance))
        return quartiles.select(*keys, "signal", bounds.alias(output_col))

    # Safe to broadcast: the corpus-level limits have only one row per signal.
    corpus_limits = broadcast(compute_limits([], "of_corpus", 0))
    group_limits = compute_limits(_GROUP_KEYS, "own", min_group_docs)
    lang_keys = ["lang", "signal"]
    lang_limits = compute_limits(["lang"], "of_language", min_group_docs)
    source_counts = group_limits.groupBy(lang_keys).count()
    lang_lookup = LookupTable(
        source_counts.join(lang_limits, lang_keys), lang_keys, uses="count"
    )
    limit_entry = struct("signal", coalesce("own", "of_language", "of_corpus"))
    return (
        lang_lookup.attach(group_limits, spread_by="source")
        .join(corpus_limits, "signal")
        .groupBy(_GROUP_KEYS)
        .agg(map_from_entries(collect_list(limit_entry)).alias("limits"))
    )


def _compute_quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    sketch_window = Window.partitionBy(*keys, "signal")
    cdf = F.sum("n_docs").over(sketch_window.orderBy("bin")) / F.sum("n_docs").over(
        sketch_window
    )

    def quantile(probability: float) -> Column:
        first_bin = F.min(when(col("share") >= probability, col("bin")))
        return _BIN_UNIT * expm1(first_bin * _BIN_GROWTH)

    return (
        sketches.withColumn("share", cdf)
        .groupBy(*keys, "signal")
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.75).alias("q3"),
            F.sum("n_docs").alias("n_docs"),
        )
    )


def _outlier_bounds(tolerance: float) -> Column:
    min_spread = create_map(*_signal_map_entries(lambda signal: lit(signal.min_spread)))
    two_sided = create_map(*_signal_map_entries(lambda signal: lit(signal.two_sided)))
    margin = tolerance * greatest(col("q3") - col("q1"), min_spread[col("signal")])
    low = when(two_sided[col("signal")], col("q1") - margin).otherwise(0.0)
    return struct(low.alias("low"), (col("q3") + margin).alias("high"))


def _signal_map_entries(value_fn: Callable[[QualitySignal], Column]) -> list[Column]:
    return [
        expr
        for name, signal in QUALITY_SIGNALS.items()
        for expr in (lit(name), value_fn(signal))
    ]


def _signal_ratio(signal: QualitySignal) -> Column:
    return null_to_zero(try_divide(signal.count, signal.per))


def _log_bin_index(value: Column) -> Column:
    return rint(log1p(value / _BIN_UNIT) / _BIN_GROWTH).cast("int")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the same text."""

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def count_repeated(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("at"))
        )
        starts = sort_array(
            bind(sort_array(indexed), _filter_adjacent_duplicates)["at"]
        )
        # Most texts have no repeats, and a hash-based check detects that faster than sorting.
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(has_repeats, bind(starts, _count_covered_words)).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - WINDOW_WORDS), ngram_at)
    return when(size(words) > WINDOW_WORDS, bind(ngrams, count_repeated)).otherwise(0)


def _filter_adjacent_duplicates(ordered: Column) -> Column:
    def is_repeated(ngram: Column, i: Column) -> Column:
        return ngram["words"].isin(
            get(ordered, i - 1)["words"], get(ordered, i + 1)["words"]
        )

    return F.filter(ordered, is_repeated)


def _count_covered_words(starts: Column) -> Column:
    ngram_size = lit(WINDOW_WORDS)
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), ngram_size)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
