"""Amount parsing: currency sign, decimal comma and spaces to a signed double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.constants import CURRENCY_SIGN
from ledgerlake.functions.text import strip_white_space

# Plain decimal number: optional sign, digits with at most one '.', at least one
# digit, optional exponent. Stricter than Spark's cast, which also takes '1d'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What most amounts are once spaces and the currency sign are gone: always a finite number.
USUAL_PATTERN = r"^-?[0-9]{1,15}\.[0-9]{1,4}\z"


def _bare(c: Column, currency_sign: str) -> Column:
    """',' to '.', no spaces, no currency sign."""
    for old, new in ((",", "."), (" ", ""), (currency_sign, "")):
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def amount_text(c: Column, currency_sign: str = CURRENCY_SIGN) -> Column:
    """The amount text as it is converted: trimmed, ',' to '.', no spaces, no sign."""
    return strip_white_space(_bare(strip_white_space(c), currency_sign))


def parse_amount(c: Column, currency_sign: str = CURRENCY_SIGN) -> Column:
    """Signed double of a raw amount cell, or null when it is not a finite number."""
    text = amount_text(c, currency_sign)
    # The pattern admits only plain decimal text, so the cast cannot fail.
    number = F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
    finite = F.when(F.abs(number) < F.lit(float("inf")), number)
    bare = _bare(c, currency_sign)
    return F.when(bare.rlike(USUAL_PATTERN), bare.try_cast("double")).otherwise(finite)


def cents(c: Column) -> Column:
    """A double amount taken to two decimals (half away from zero), as a decimal.

    The cast rounds the shortest decimal form of the double, so 2.675 gives 2.68.
    An amount too large for the type stops the job; it is never left out of a sum.
    """
    exact = c.try_cast("decimal(38,2)")
    return F.when(exact.isNull() & c.isNotNull(), F.raise_error(F.concat(F.lit("amount too large to add up: "), c))).otherwise(exact)
