"""Date-text expressions: reformatting, settlement months and month indexes.

Dates in statements are free text. Nothing here goes through ``to_date``: the
settlement month never reads the day and never checks ranges, so '2024-02-30'
and '2024-13-01' still settle (the latter in January 2025).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.constants import CARD_DOC_TYPE
from ledgerlake.functions.binding import bind

# Optional sign and ASCII digits. Numbers are decimals of 30 digits, so that a year
# times 12 stays exact in the widest decimal.
INTEGER_PATTERN = r"^[+-]?0*[0-9]{1,30}$"

# How most dates and installments are written. They need no wide decimals.
USUAL_DATE = r"^(?:[0-9]{4}-(?:0?[1-9]|1[0-2])-[0-9]{1,2}|[0-9]{1,2}-(?:0?[1-9]|1[0-2])-[0-9]{4})\z"
USUAL_INSTALLMENT = r"^[1-9][0-9]{0,2}/[0-9]{1,3}\z"


def _as_int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.cast("decimal(30,0)"))


def year_first_to_day_first(c: Column) -> Column:
    """'YYYY-M-D' (three '-' parts, the first four characters long) to 'D-M-YYYY'."""
    return F.regexp_replace(c, r"^([^-]{4})-([^-]*)-([^-]*)$", "$3-$2-$1")


def purchase_month_index(date_text: Column) -> Column:
    """year * 12 + month - 1 of a purchase date, or null when unreadable.

    Parts are split on '-': with a four-character first part the year comes first,
    otherwise the year is the third part; the month is always the second part.
    """


    def index(parts: Column) -> Column:
        first = F.get(parts, 0)
        year = F.when(F.length(first) == 4, first).otherwise(F.get(parts, 2))
        return bind(year, _as_int) * 12 + bind(F.get(parts, 1), _as_int) - 1

    return bind(F.split(date_text, "-", -1), index)


def installment_number(installment_text: Column) -> Column:
    """k of an installment 'k/n' with exactly one '/' and an integer k, else null."""
    return bind(F.split(installment_text, "/", -1), lambda parts: F.when(F.size(parts) == 2, _as_int(F.get(parts, 0))))


def installment_offset(installment_text: Column, doc_type: Column) -> Column:
    """Months a card installment settles after the purchase: k - 1, else 0."""
    return F.when(doc_type == F.lit(CARD_DOC_TYPE), F.coalesce(installment_number(installment_text) - 1, F.lit(0))).otherwise(F.lit(0))


def period_of_index(t: Column) -> Column:
    """'MM-YYYY' for a month index t = year * 12 + month - 1 (null stays null)."""


    def text(index: Column) -> Column:
        month = F.pmod(index, F.lit(12)).cast("int")
        # The division of an exact multiple of 12 is exact.
        year = ((index - month).cast("decimal(32,0)") / F.lit(12)).cast("decimal(32,0)")
        return F.concat(F.lpad((month + 1).cast("string"), 2, "0"), F.lit("-"), year.cast("string"))

    return bind(t, text)


def _usual_settlement_period(date_text: Column, installment_text: Column, doc_type: Column) -> Column:
    """``settlement_period`` of texts that match the usual patterns, in whole numbers of fixed size."""
    year = F.when(F.length(F.substring_index(date_text, "-", 1)) == 4, F.substring(date_text, 1, 4)).otherwise(F.substring_index(date_text, "-", -1)).try_cast("int")
    month = F.substring_index(F.substring_index(date_text, "-", 2), "-", -1).try_cast("int")
    later = F.when(doc_type == F.lit(CARD_DOC_TYPE), F.substring_index(installment_text, "/", 1).try_cast("int") - 1).otherwise(0)
    # months from January of the purchase year; never negative, as the patterns leave out month and installment 0
    months = month - 1 + later
    number = (months % 12 + 1).cast("string")
    return F.concat(F.lpad(number, 2, "0"), F.lit("-"), (year + F.floor(months / 12)).cast("string"))


def settlement_period(date_text: Column, installment_text: Column, doc_type: Column) -> Column:
    """Month in which a statement line settles, as 'MM-YYYY'.

    The purchase month, plus k - 1 months for installment k/n of a card statement.
    """
    usual = date_text.rlike(USUAL_DATE) & ((doc_type != F.lit(CARD_DOC_TYPE)) | installment_text.rlike(USUAL_INSTALLMENT))
    any_text = period_of_index(purchase_month_index(date_text) + installment_offset(installment_text, doc_type))
    # without a '-' there is no month
    return F.when(usual, _usual_settlement_period(date_text, installment_text, doc_type)).when(date_text.contains("-"), any_text)


def period_month_index(period: Column, strict: bool = True) -> Column:
    """year * 12 + month of an 'MM-YYYY' period, or null for anything else.

    With ``strict=False`` the year may have any number of digits, as derived
    periods of odd dates do.
    """
    pattern = r"^([0-9]{2})-([0-9]{4})$" if strict else r"^([0-9]{2})-([0-9]{1,30})$"
    m = F.regexp_extract(period, pattern, 1)
    y = F.regexp_extract(period, pattern, 2)
    return F.when(m != "", y.cast("long" if strict else "decimal(30,0)") * 12 + m.cast("long"))


def period_of_month_index(idx: Column) -> Column:
    """Inverse of ``period_month_index`` (year * 12 + month) to 'MM-YYYY'."""
    return period_of_index(idx - 1)


def calendar_date(date_text: Column) -> Column:
    """The Gregorian date a purchase-date text names, or null.

    Accepts Y-M-D with a four-digit year and one- or two-digit month and day, or
    D-M-Y with one- or two-digit day and month and a four-digit year.
    """
    ymd = F.regexp_extract(date_text, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 0) != ""
    dmy = F.regexp_extract(date_text, r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", 0) != ""
    parts = F.split(date_text, "-", -1)
    y = F.when(ymd, F.get(parts, 0)).when(dmy, F.get(parts, 2)).cast("int")
    m = F.get(parts, 1).cast("int")
    d = F.when(ymd, F.get(parts, 2)).when(dmy, F.get(parts, 0)).cast("int")
    made = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ymd | dmy, F.to_date(made))
