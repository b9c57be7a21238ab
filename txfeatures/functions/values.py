"""Column expressions for the keys, counts and amounts in topics and the key-value store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts of this magnitude or greater are treated as data errors.
IMPLAUSIBLE_AMOUNT_THRESHOLD = 1e12


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def padded_key(user: Column) -> Column:
    """Return the transaction record key: the user id, zero-padded to two characters."""
    user_str = user.cast("string")
    return F.when(user.between(0, 9), F.lpad(user_str, 2, "0")).otherwise(user_str)


def served_count(store_value: Column) -> Column:
    """Parse a stored count as a long, returning null unless it is 1 to 18 ASCII digits."""
    return F.when(
        is_full_match(store_value, "[0-9]{1,18}"), store_value.try_cast("long")
    )


def to_lower_hex(data: Column) -> Column:
    """Encode bytes as lowercase hexadecimal."""
    return F.lower(F.hex(data))


def is_finite(amount: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")


def is_debit(amount: Column) -> Column:
    return amount < 0


def is_credit(amount: Column) -> Column:
    return (amount > 0) & ~F.isnan(amount)


def abs_amount(amount: Column) -> Column:
    """Return the absolute amount as a double."""
    return F.abs(amount.cast("double"))


def rounded_amount(amount: Column) -> Column:
    """Round an amount half-even to two decimals for publishing, and normalize negative zero."""
    return F.bround(amount, 2) + 0.0


def canonicalize_amount(amount: Column) -> Column:
    """Normalize NaN and zero to one bit pattern each, for bytewise comparisons."""
    return (
        F.when(F.isnan(amount), float("nan")).when(amount == 0, 0.0).otherwise(amount)
    )


def cents(amount: Column) -> Column:
    """Convert an amount to cents, rounded half-even, or 0 if non-finite or implausibly large."""
    amount_cents = F.rint(amount.cast("double") * 100).cast("long")
    return F.when(
        abs_amount(amount) < IMPLAUSIBLE_AMOUNT_THRESHOLD, amount_cents
    ).otherwise(0)
