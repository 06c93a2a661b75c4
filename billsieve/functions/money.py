"""Exact money arithmetic.

Prices are stored as doubles, whose sums depend on row order. This module casts each price to a decimal with
scale 6, sums and compares exactly, and rounds half away from zero, so labels and amounts do not depend on
input partitioning. A mean price is represented by its sum and count and compared by cross-multiplying.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

# All amounts share one type: Spark loses precision when comparing wide decimals with different scales.
AMOUNT = DecimalType(38, 6)


def to_price(value: str) -> str:
    """Cast a stored price to decimal; null unless it is finite and its magnitude is below 10^12."""
    return f"try_cast({value} AS DECIMAL(18, 6))"


def to_amount(value: str) -> str:
    """Cast an exact numeric value to `AMOUNT`."""
    return f"CAST({value} AS {AMOUNT.simpleString()})"


def round_to_cents(value: str) -> str:
    """Round an exact numeric value to two decimal places."""
    return to_amount(f"round({value}, 2)")


def total(quantity: str, unit_price: str = "unit_price") -> str:
    """Build an aggregate that sums quantity times price and rounds once to two decimal places."""
    return round_to_cents(f"sum(({quantity}) * {to_price(unit_price)})")


def line_total(quantity: str, unit_price: str) -> str:
    """Compute the stored invoice line amount as a double, rounded half to even to the nearest cent."""
    return f"rint({quantity} * {unit_price} * 100) / 100"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two exact numeric values and return a double; null if the denominator is zero.

    Both are scaled by 10^6 to integers, which doubles hold exactly for inputs up to billions, so only the division rounds.
    """
    return f"try_divide(rint(double({numerator}) * 1e6), rint(double({denominator}) * 1e6))"


def divide_and_round(numerator: str, denominator: str, scale: int) -> str:
    """Divide exactly and round once to `scale` decimal places; null for a zero divisor or a numerator near 10^29.

    Uses doubles when floating-point error cannot affect the result. Near a rounding tie it uses the remainder,
    because decimal division would round to six places first and so turn 0.0004999996 into 0.001.
    """
    dividend = to_amount(numerator)
    divisor = to_amount(denominator)
    approx = f"(double({dividend}) * {10**scale} / double({divisor}))"
    is_unambiguous = f"abs({approx}) < 1e9 AND abs({approx} - rint({approx})) < 0.499"
    shifted = f"try_add(try_multiply(abs({dividend}), {2 * 10**scale}), abs({divisor}))"
    modulus = f"(abs({divisor}) * 2)"
    exact = f"({shifted} - {shifted} % {modulus}) / {modulus} / {10**scale} * int(sign({approx}))"
    fast_path = to_amount(f"int(rint({approx})) * {Decimal(1).scaleb(-scale):f}BD")
    return f"CASE WHEN {divisor} = 0 THEN NULL WHEN {is_unambiguous} THEN {fast_path} ELSE {to_amount(exact)} END"


def _decimal_product(factors: Sequence[object]) -> str:
    return reduce(lambda left, right: f"try_multiply({left}, {right})", factors)


def _double_product(factors: Sequence[object]) -> str:
    return " * ".join(f"double({factor})" for factor in factors)


def _sum_is_negative(*products: Sequence[object]) -> str:
    """Check whether a sum of products (see `products_differ`) is negative. Factors must not be null.

    Uses long multiplication on arrays of signed digits, least significant first. Carry propagation is deferred
    to the end, where the final carry gives the sign.
    """
    factor_lists = (
        ", ".join(f"string({factor})" for factor in (to_amount(first), *rest))
        for first, *rest in products
    )
    terms = ", ".join(f"array({factors})" for factors in factor_lists)
    digits = "transform(reverse(split(translate(n, '-.', ''), '')), d -> bigint(d) * IF(n LIKE '-%', -1, 1))"
    coefficient = "aggregate(transform(b, (d, j) -> d * nvl(get(a, k - j), 0)), 0L, (x, y) -> x + y)"
    convolution = f"transform(sequence(0, size(a) + size(b) - 2), k -> {coefficient})"
    product = (
        f"aggregate(transform(term, n -> {digits}), array(1L), (a, b) -> {convolution})"
    )
    partial_sum = f"zip_with(so_far, {product}, (x, y) -> nvl(x, 0) + nvl(y, 0))"
    coefficients = (
        f"aggregate(array({terms}), array(0L), (so_far, term) -> {partial_sum})"
    )
    return f"aggregate({coefficients}, 0L, (carry, c) -> (carry + c - pmod(carry + c, 10)) div 10) < 0"


def products_differ(left: Sequence[str], right: Sequence[str]) -> str:
    """Check whether two products differ, with arbitrary precision. Each is an amount followed by integer factors."""
    decimal_check = f"{_decimal_product(left)} <> {_decimal_product(right)}"
    all_not_null = " AND ".join(f"{factor} IS NOT NULL" for factor in (*left, *right))
    overflow_fallback = f"exists(array(1, -1), side -> {_sum_is_negative([*left, 'side'], [*right, '-side'])})"
    return f"coalesce({decimal_check}, IF({all_not_null}, {overflow_fallback}, NULL))"


def deviates_by_tolerance(
    left: Sequence[str], right: Sequence[str], base: Sequence[str], tolerance: float
) -> str:
    """Check whether |(left - right) / base| >= tolerance, for products as in `products_differ`; false for a zero base.

    The check is exact at any magnitude. It uses doubles when floating-point error cannot affect the result, and
    falls back to long multiplication otherwise.
    """
    tol_num, tol_denom = Fraction(str(tolerance)).as_integer_ratio()
    lhs, rhs, threshold = map(
        _double_product, ([*left, tol_denom], [*right, tol_denom], [*base, tol_num])
    )
    margin = f"(abs({lhs} - {rhs}) - abs({threshold}))"
    error_bound = f"1e-12 * (abs({lhs}) + abs({rhs}) + abs({threshold}))"
    negative_threshold = [*base, tol_num, f"-int(sign({threshold}))"]
    is_below_threshold = _sum_is_negative(
        [*left, tol_denom, "side"], [*right, tol_denom, "-side"], negative_threshold
    )
    exact_check = f"NOT forall(array(1, -1), side -> {is_below_threshold})"
    base_is_not_zero = " AND ".join(f"{factor} <> 0" for factor in base)
    return f"({base_is_not_zero} AND IF(abs({margin}) <= {error_bound}, {exact_check}, {margin} > 0))"


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast all `AMOUNT` columns to double, as the final step before returning results."""
    amount_columns = [field.name for field in df.schema if field.dataType == AMOUNT]
    return df.selectExpr(
        *(
            f"double(`{name}`) AS `{name}`" if name in amount_columns else f"`{name}`"
            for name in df.columns
        )
    )
