"""Exact decimal arithmetic for prices.

Event prices are floating-point numbers, whose sums depend on the order of addition. A mean on a
half-cent boundary could therefore round differently across runs or batch splits.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    try_divide,
    try_mod,
    try_multiply,
    when,
    zeroifnull,
)

_HALF_CENT = 0.005
# Integer and fractional parts are summed separately because one decimal can't hold both. Prices
# over 24 integer digits, where a double is already off by millions, use the double `price_excess`.
_PRICE_SUM_COLUMNS = ("price_count", "price_wholes", "price_fractions", "price_excess")


def price_sums(price: Column) -> list[Column]:
    """Return additive partial aggregates over finite prices, for use with `with_mean_price`."""
    finite = when(F.abs(price) < float("inf"), price)
    int_part = (finite - finite % 1).try_cast("decimal(24,0)")
    frac_part = finite.try_cast("decimal(34,18)") - int_part.try_cast("decimal(16,0)")
    overflow = when(F.abs(finite) >= 1e24, finite)
    aggs = [
        F.count(finite),
        F.sum(int_part),
        F.sum(frac_part.cast("decimal(28,18)")),
        F.sum(overflow),
    ]
    return [agg.alias(name) for name, agg in zip(_PRICE_SUM_COLUMNS, aggs)]


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Replace `price_sums` with `avg_price`, rounded half up to cents, or null if no prices."""
    count, int_sum, frac_sum, overflow = map(zeroifnull, _PRICE_SUM_COLUMNS)
    # Plain decimal division would lose precision. Any half-cent boundary times the count is a
    # multiple of 0.001, so integer division in those units rounds exactly.
    low, high = (
        int_sum.cast("decimal(34,0)") + fn(frac_sum, lit(3)) for fn in (floor, ceil)
    )
    biased = when(low < 0, -high).otherwise(low) + count * lit(Decimal("0.005"))
    rounded = try_divide(biased - try_mod(biased, count * lit(Decimal("0.01"))), count)
    mean = when(low < 0, -rounded).otherwise(rounded).cast("double") + try_divide(
        overflow, count
    )
    return totals.withColumn("avg_price", mean).drop(*_PRICE_SUM_COLUMNS)


def weighted_price(weight: Column, price: Column) -> Column:
    """Multiply an integer weight by a price rounded to cents, avoiding floating-point error."""
    exact = try_multiply(weight, price.try_cast("decimal(26,2)"))
    return coalesce(exact.cast("double"), weight * price)


def exact_revenue(weight: Column, catalog_price: Column) -> Column:
    """Multiply an integer weight by a decimal catalog price."""
    return (weight * catalog_price).cast("decimal(30,2)")


def prices_differ(left: Column, right: Column) -> Column:
    """Check whether two prices differ by at least half a cent, using null-safe comparison."""
    exact_diff = left.try_cast("decimal(37,18)") - right.try_cast("decimal(37,18)")
    diff = coalesce(
        exact_diff.cast("double"), left.cast("double") - right.cast("double")
    )
    return coalesce(F.abs(diff) >= _HALF_CENT, left.isNull() != right.isNull())


def price_text(price: Column) -> Column:
    """Format a price for display, such as $0.99, or N/A if it is null."""
    rounded = price.try_cast("decimal(38,2)").cast("string")
    formatted = concat(lit("$"), coalesce(rounded, format_string("%.2f", price)))
    return when(price.isNull(), "N/A").otherwise(formatted)
