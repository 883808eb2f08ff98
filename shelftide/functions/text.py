"""String expressions for the keys and messages exposed to external systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute_value_key(attribute_id: Column, value: Column) -> Column:
    """Build the external id of an attribute value from the attribute id and the URL-encoded value."""
    # Spark's form encoding keeps '*' and escapes '~'; RFC 3986 does the opposite.
    escaped = F.replace(
        F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )
    return F.concat(attribute_id, F.lit("-"), escaped)


def alert_key(user_id: str = "user_id", product_id: str = "product_id") -> Column:
    """Build the message key used to publish alerts for a user and product."""
    return F.concat_ws("-", F.lit("price-drop"), user_id, product_id)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double with a fixed number of decimal places, rounding its exact binary value half to even."""

    def format_number(number: Column) -> Column:
        return F.call_function("format_number", number, F.lit("0." + "0" * decimals))

    # format_number is limited to 17 significant digits, so handle the integer part of large values separately.
    integer_part = F.when(F.abs(value) < 2.0**63, value).cast("bigint")
    exact_decimal = integer_part + format_number(value - integer_part).cast(
        f"decimal({decimals + 1},{decimals})"
    )
    overflow_str = F.concat(
        F.when(value < 0, "-").otherwise(""),
        _format_large_double(F.abs(value)),
        F.lit("." + "0" * decimals),
    )
    is_large = (F.abs(value) > 1e12) & (F.abs(value) < float("inf"))
    return F.when(
        is_large, F.coalesce(exact_decimal.cast("string"), overflow_str)
    ).otherwise(format_number(value))


def _format_large_double(value: Column) -> Column:
    """Return the exact digits of a double that overflows bigint by repeatedly doubling its mantissa in base 10**18."""
    base = 10**18

    def double_limbs(limbs: Column, _: Column) -> Column:
        def carry(index: Column) -> Column:
            return F.when(F.get(limbs, index + 1) >= base // 2, 1).otherwise(0)

        return F.transform(limbs, lambda limb, index: 2 * limb % base + carry(index))

    exponent = F.log2(value).cast("int") - 55
    mantissa_limbs = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), 17),
        (value / F.pow(2, exponent)).cast("bigint"),
    )
    limbs = F.aggregate(F.sequence(F.lit(1), exponent), mantissa_limbs, double_limbs)
    return F.regexp_replace(
        F.array_join(F.transform(limbs, lambda limb: F.lpad(limb, 18, "0")), ""),
        "^0+",
        "",
    )


def price_drop_message() -> Column:
    """Build the user-facing message from the columns of an alert record."""
    return F.format_string(
        "Price drop alert: %s is now %s (was %s, %s%% discount)",
        "product_name",
        format_fixed_point(F.col("new_price"), 2),
        format_fixed_point(F.col("previous_price"), 2),
        format_fixed_point(F.col("discount_percent"), 1),
    )


def parse_int_param(column: str) -> Column:
    """Parse a query-string parameter as an int, returning 0 if it is missing or not an integer of at most 9 digits."""
    return F.when(
        F.col(column).rlike(r"\A[+-]?[0-9]{1,9}\z"), F.col(column).cast("int")
    ).otherwise(0)
