"""Mixing sources to target weights by entropy balancing.

Sampling rates minimize the relative entropy to sampling every document once, subject to each
source meeting its target word count (Hainmueller, "Entropy Balancing for Causal Effects", 2012).
The solution is an exponential tilt, min(max_copies, exp(multiplier * size)), with one multiplier
per source from Newton's method on the convex dual. Rates are then rounded to integer copy counts
that preserve the targets. Long documents affect a source's total most, so their rates deviate
furthest from one.

Only built-in Spark functions are used. Sources stay in DataFrames because there may be millions.
Documents are only ever summed per source because the data may be heavily skewed to one source.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    ltrim,
    octet_length,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from needledrop.llm.corpus import text_or_empty
from needledrop.operators.joins import broadcast_if_small, null_safe_join
from needledrop.operators.running import running_count, with_running_values
from needledrop.plans.workspace import materialize

Weighting = Callable[[DataFrame], DataFrame]

_SPACES = " \t\n\v\f\r"
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
# Number of radix digits in a rounding priority, and bits per digit.
_DIGITS, _DIGIT_BITS = 3, 12


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats `cycle` over source names in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [isnull("source"), "source"]
        numbered = with_running_values(sources, [], order_by, number=running_count())
        cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
        return numbered.select(
            "source", get(lit(list(cycle)), cycle_index).alias("weight")
        )

    return assign_weights


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    # Replacing each word with one character uses far less memory than splitting a very large text.
    trimmed = ltrim(text_or_empty(text), lit(_SPACES))
    return octet_length(
        regexp_replace(trimmed, f"[^{_SPACES}]+[{_SPACES}]*", ".")
    ).cast("long")


def compute_copy_counts(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weight_fn` maps a DataFrame of `source` and `source_size` to one of `source` and `weight`.
    `budget` times the total word count is allocated to sources by weight. Each target is capped
    at `max_copies` times the source's size, and the excess is redistributed to the other sources.
    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `rate` and
    `copies` for each row. Each source is within half a document of its target, and results are
    deterministic for a given `seed`.

    Null is treated as a separate source, and a source without a positive weight is allocated no
    words. Null and empty texts have size 0 and get one copy; long texts are not truncated. Rows
    with the same source, id and size (including null ids) are all counted and rounded together,
    as if they were one larger document. Other columns are ignored. Empty input gives empty output.
    """
    doc_sizes = materialize(_select_doc_sizes(docs))
    mixed = _with_copies(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weight_fn, budget, max_copies, seed),
        max_copies,
        seed,
    )
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def resample_documents(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by the count that `compute_copy_counts` assigns, preserving all columns."""
    plan = _build_sampling_plan(
        materialize(_select_doc_sizes(docs)), weight_fn, budget, max_copies, seed
    )
    mixed = _with_copies(
        _select_doc_sizes(docs, struct("*").alias("row")), plan, max_copies, seed
    )
    return mixed.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _select_doc_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select("doc_id", "source", word_count().alias("size"), *extra_cols)


def _build_sampling_plan(
    doc_sizes: DataFrame,
    weight_fn: Weighting,
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute `source_size`, `target`, `multiplier` and the rounding cutoffs for each source."""
    if budget < 0 or max_copies < 1:
        raise ValueError("budget must not be negative, and max_copies must be positive")
    words_by_size = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = materialize(
        words_by_size.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    weights = (
        weight_fn(sources)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    weighted_sources = null_safe_join(sources, weights, ["source"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    multipliers = _solve_dual(
        words_by_size,
        _allocate_targets(materialize(weighted_sources), budget, max_copies),
        max_copies,
    )

    rate = _rate(max_copies)
    priority = _rounding_priority(max_copies, seed)
    first_pass = _with_cutoff(doc_sizes, multipliers, rate, priority, overshoot=0)
    first_pass = first_pass.withColumnsRenamed(
        {"cutoff": "first_cutoff", "gap": "first_gap"}
    )
    return _with_cutoff(
        doc_sizes, first_pass, rate, _top_up_priority(priority), overshoot=0.5
    )


def _allocate_targets(
    weighted_sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water-filling, redistributing the excess from capped sources."""
    capacity = col("source_size") * max_copies
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        num_capped, remaining_words, uncapped_weight = weighted_sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(col("weight") * words_per_weight, capacity)
            return weighted_sources.select(
                "source", "source_size", target.alias("target")
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _solve_dual(
    words_by_size: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's `multiplier`. Each iteration sums the gradient and Hessian over all sizes.

    Sources don't share documents, so the Hessian is diagonal. Newton steps use the log of the
    expected word count and fall back to bisection when they leave the current bracket. The
    initial bracket spans rates from zero to the cap for a single-word document.
    """
    low = lit(-50.0)
    high = log(lit(max_copies + 1.0))
    initial_guess = when(col("target") >= col("source_size") * max_copies, high)
    initial_guess = initial_guess.when(col("target") == 0, low).otherwise(0.0)
    state = targets.withColumns({"multiplier": initial_guess, "low": low, "high": high})
    state_cols = state.columns
    rate = _rate(max_copies)

    multiplier = col("multiplier")
    gradient = col("expected") - col("target")
    converged = F.abs(gradient) <= _TOLERANCE * greatest("target", lit(1.0))
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton = multiplier - log(try_divide("expected", "target")) * try_divide(
        "expected", "hessian"
    )
    next_multiplier = when(converged, multiplier).when(
        (low < newton) & (newton < high), newton
    )
    updates = {
        "multiplier": next_multiplier.otherwise((low + high) / 2),
        "low": low,
        "high": high,
    }

    state = broadcast_if_small(state)
    for _ in range(_MAX_NEWTON_STEPS):
        expected_words = col("words") * rate
        state = broadcast_if_small(
            null_safe_join(words_by_size, state, ["source"])
            .groupBy(*state_cols)
            .agg(
                _deterministic_sum(expected_words).alias("expected"),
                _deterministic_sum(
                    when(rate < max_copies, expected_words * col("size"))
                ).alias("hessian"),
            )
            .withColumns({"solved": converged, **updates})
        )
        if state.filter(~col("solved")).isEmpty():
            return state.select(*targets.columns, "multiplier")
    raise ArithmeticError("the multipliers did not converge")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and identical across reruns."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")


def _with_cutoff(
    doc_sizes: DataFrame,
    plan: DataFrame,
    rate: Column,
    priority: Column,
    overshoot: float,
) -> DataFrame:
    """Add the priority `cutoff` below which documents round up, and the `gap` to the target.

    The last document rounded up may exceed the target by `overshoot` times its size. The cutoff
    is found by radix selection over priority histograms, which avoids sorting a source's documents.
    """
    plan = plan.withColumn("cutoff", lit(0).cast("long"))
    plan_cols = plan.columns
    for shift in range((_DIGITS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS):
        # The underflow bucket (-1) always rounds up; the overflow bucket never does.
        digit = shiftright(priority - col("cutoff"), shift)
        digit = greatest(least(digit, lit(2**_DIGIT_BITS)), lit(-1))
        histogram = (
            null_safe_join(doc_sizes, plan, ["source"])
            .groupBy(*plan_cols, digit.alias("digit"))
            .agg(
                F.sum("size").alias("words"),
                F.sum(floor(rate) * col("size")).alias("sure"),
            )
        )
        source_window = Window.partitionBy("source")
        running_total = F.sum("sure").over(source_window) + F.sum("words").over(
            source_window.orderBy("digit")
        )
        allowance = 0 if shift else overshoot * col("words")
        exceeds_target = col("taken") > col("target") + allowance
        first_excess_digit = F.min(when(exceeds_target, col("digit")))
        gap = F.max(when(exceeds_target, col("target") - col("taken") + col("words")))
        cutoff_digit = greatest(
            coalesce(first_excess_digit, lit(2**_DIGIT_BITS)), lit(0)
        )
        plan = broadcast_if_small(
            histogram.withColumn("taken", running_total)
            .groupBy(*plan_cols)
            .agg(
                shiftleft(cutoff_digit, shift).alias("more"),
                zeroifnull(gap).alias("gap"),
            )
            .withColumn("cutoff", col("cutoff") + col("more"))
            .drop("more")
        )
    return plan


def _with_copies(
    doc_sizes: DataFrame, plan: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    rounds_up = _top_up_priority(_rounding_priority(max_copies, seed)) < col("cutoff")
    copies = when(rounds_up, ceil("rate")).otherwise(floor("rate"))
    doc_rates = null_safe_join(doc_sizes, plan, ["source"]).withColumn(
        "rate", _rate(max_copies)
    )
    return doc_rates.withColumn("copies", copies.cast("int"))


def _rate(max_copies: int) -> Column:
    return least(exp(col("multiplier") * col("size")), lit(float(max_copies)))


def _rounding_priority(max_copies: int, seed: int) -> Column:
    """Return the priority for rounding up (lowest first); integer rates rank above every cutoff.

    Selecting the lowest priorities includes each document with probability close to its rate's
    fractional part. See Rosén, "On sampling with probability proportional to size" (1997).
    """
    fraction = _rate(max_copies) % 1
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    down_weight = uniform * (1 - fraction)
    up_weight = (1 - uniform) * fraction
    priority = floor(
        down_weight / (down_weight + up_weight) * (2 ** (_DIGITS * _DIGIT_BITS) - 1)
    )
    return when(fraction > 0, priority).otherwise(2**62)


def _top_up_priority(priority: Column) -> Column:
    """Keep first-pass selections, then prioritize documents of at most half the remaining gap."""
    too_long = (2 * col("size") > col("first_gap")).cast("long")
    adjusted_priority = shiftright(
        too_long * 2 ** (_DIGITS * _DIGIT_BITS) + priority, 1
    )
    return when(priority < col("first_cutoff"), -1).otherwise(adjusted_priority)
