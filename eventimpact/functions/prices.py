"""Price arithmetic and display formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    call_function,
    col,
    concat,
    floor,
    isnan,
    lit,
    lpad,
    ltrim,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

COMPARISON_DECIMALS = 9
# At or above this magnitude, adjacent doubles differ by more than 0.01, and Spark prints their
# shortest representation instead of the exact digits.
LOW_PRECISION_THRESHOLD = 2.0**46
# Limbs needed to represent the largest double, in both base 2 ** 30 and base 10 ** 9.
NUM_LIMBS = 35


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite prices with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def percent_change(before_col: str, after_col: str) -> Column:
    """Return the percent change between two prices; null if either is null or the first is 0."""
    start_price = col(before_col)
    return try_divide(col(after_col) - start_price, start_price) * 100


def round_for_comparison(value: Column | str) -> Column:
    """Round a value so that floating-point summation order does not affect ranking."""
    return F.round(value, COMPARISON_DECIMALS)


def direction(change_col: str) -> Column:
    """Return 'green' for a gain and 'red' for a loss, no change or a missing value."""
    return when((col(change_col) > 0) & ~isnan(change_col), "green").otherwise("red")


def format_two_decimals(col_name: str) -> Column:
    """Format a number to two decimal places, using half-even rounding on its binary value."""
    value = col(col_name)
    magnitude = F.abs(col_name)

    def format_number(number: Column) -> Column:
        return call_function("format_number", number, lit("0.00"))

    sign = when(value < 0, "-").otherwise("")
    exact_text = concat(
        sign,
        _format_integer_part(magnitude),
        substring(format_number(magnitude % 1), 2, 3),
    )
    return when(
        (magnitude >= LOW_PRECISION_THRESHOLD) & (magnitude < math.inf), exact_text
    ).otherwise(format_number(value))


def format_price(currency_col: str, price_col: str) -> Column:
    """Format a price like 'USD 12.30'; null if the currency or price is null."""
    return concat(col(currency_col), lit(" "), format_two_decimals(price_col))


def change_label(change_col: str) -> Column:
    """Format a percent change like '-1.25%'; null if the change is null."""
    return concat(format_two_decimals(change_col), lit("%"))


def finish_band(position: str) -> Column:
    """Bucket a finishing position into 'win', 'podium', 'top_ten', 'other' or 'unplaced' (null)."""
    finish_position = col(position)
    return (
        when(finish_position.isNull(), "unplaced")
        .when(finish_position == 1, "win")
        .when(finish_position.between(2, 3), "podium")
        .when(finish_position.between(4, 10), "top_ten")
        .otherwise("other")
    )


def _format_integer_part(magnitude: Column) -> Column:
    """Return the exact decimal digits of a double's integer part.

    Converts from base 2 ** 30 to base 10 ** 9 using Horner's rule.
    """

    def propagate_carry(acc: Column, limb: Column) -> Column:
        total = limb * 2**30 + acc["carry"]
        carry = call_function("div", total, lit(10**9))
        output_limbs = array_append(acc["done"], total % 10**9)
        return struct(carry.alias("carry"), output_limbs.alias("done"))

    def shift_and_add_digit(limbs: Column, digit_index: Column) -> Column:
        digit = floor(magnitude / F.pow(2.0, 30 * digit_index) % 2**30)
        initial_state = struct(digit.alias("carry"), F.slice(limbs, 1, 0).alias("done"))
        return aggregate(limbs, initial_state, propagate_carry)["done"]

    zero_limbs = lit([0] * NUM_LIMBS).cast("array<bigint>")
    limbs = aggregate(
        sequence(lit(NUM_LIMBS - 1), lit(0)), zero_limbs, shift_and_add_digit
    )
    padded = transform(reverse(limbs), lambda limb: lpad(limb.cast("string"), 9, "0"))
    return ltrim(array_join(padded, ""), lit("0"))
