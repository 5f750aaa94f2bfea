"""Format-preserving pseudonyms for personal data in free text.

E-mail addresses, phone and card numbers, IPv4 addresses, dates, US social security
numbers and credentials are found by pattern and checked (Luhn digit, calendar date,
octet range). Each one is then moved to another value of the same format by a Feistel
permutation keyed with a secret: the same value gets the same pseudonym in every
document, different values never share one, and nobody can turn them back without the
key. Numbers that fail their check are not personal data and stay as they are.

Everything is a column expression inside one row, so no document moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.binding import bind

ROUNDS = 10

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"
CREDENTIAL = (
    r"(?i:\b(?:api[_-]?key|access[_-]?key|secret|token|password|passwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?)"
    r"[A-Za-z0-9+/_-]{16,}"
)
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# A single digit after a digit and a dot is part of a longer version number.
DATE = r"(?<!\d)(?:\d{4}-\d{1,2}-\d{1,2}|(?:\d{2}|(?<!\d\.)\d)(?<mark>[/.-])\d{1,2}\k<mark>\d{4})(?!\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PRIVATE = "|".join((EMAIL, CREDENTIAL, IPV4, DATE, SOCIAL_SECURITY, CARD, PHONE))

# Dates are moved within these two centuries, each day and month inside its range (first
# number, how many): a date without leading zeros stays one, and a day above 12 stays above
# 12, so a month-first date cannot turn into one that reads as day-first.
FIRST_YEAR, YEARS = 1900, 200
DAY_RANGES, MONTH_RANGES = ((1, 9), (10, 3), (13, 19)), ((1, 9), (10, 3))
# A move to a day that the month lacks (1 in 30) is repeated, at most so many times.
DATE_MOVES = 16

# Characters beyond ASCII move among those of their class in the same 256 code points.
WIDE_CLASSES = (r"\p{Lu}", r"[\p{L}&&[^\p{Lu}]]", r"\p{N}")


def _keyed_hash(key: Column, kind: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), value.cast("string")), 512)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def permute_number(value: Column, factors: tuple[int, int], key: Column, kind: str) -> Column:
    """Keyed permutation of 0 .. factors[0] * factors[1] - 1."""
    high, low = factors

    def step(x: Column, i: Column) -> Column:
        moved_high = (x.h + _number(F.substring(_keyed_hash(key, kind, i, x.l), 1, 12))) % high
        moved_low = (x.l + _number(F.substring(_keyed_hash(key, kind, i, x.h), 1, 12))) % low
        even = i % 2 == 0
        return F.struct(F.when(even, moved_high).otherwise(x.h).alias("h"), F.when(even, x.l).otherwise(moved_low).alias("l"))

    start = bind(value.cast("long"), lambda v: F.struct(F.floor(v / low).cast("long").alias("h"), (v % low).alias("l")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda x: x.h * low + x.l)


def _shifted_wide(c: Column, by: Column) -> Column:
    """A letter or number beyond ASCII, moved ``by`` places in its alphabet."""
    first = F.ascii(c) - F.ascii(c) % 256
    near = F.transform(F.sequence(first, first + 255), lambda p: F.decode(F.unhex(F.lpad(F.hex(p), 8, "0")), "UTF-32"))
    out = c
    for kind in WIDE_CLASSES:
        alphabet = F.filter(near, lambda x: x.rlike(kind))
        moved = bind(alphabet, lambda a: F.get(a, ((F.array_position(a, c) - 1 + by) % F.size(a)).cast("int")))
        out = F.when(c.rlike(kind), moved).otherwise(out)
    return out


def permute_characters(value: Column, key: Column, kind: str, letters: int = 26) -> Column:
    """Keyed permutation of texts that keeps each character's class and place.

    Digits stay digits, small and capital letters stay such, those beyond ASCII also stay
    in their part of Unicode; all else is unchanged.
    ``letters`` limits how many letters of the alphabet are used (6 for hexadecimal).
    """

    def shifted(c: Column, by: Column) -> Column:
        def within(first: str, size: int) -> Column:
            return F.char((F.ascii(c) - ord(first) + by) % size + ord(first))

        last = letters - 1
        return (
            F.when(c.between("0", "9"), within("0", 10))
            .when(c.between("a", chr(97 + last)), within("a", letters))
            .when(c.between("A", chr(65 + last)), within("A", letters))
            .when(F.ascii(c) > 127, _shifted_wide(c, by))
            .otherwise(c)
        )

    def step(x: Column, i: Column) -> Column:
        moved = bind(
            _keyed_hash(key, kind, i, x.r),
            lambda noise: F.array_join(
                F.transform(F.split(x.l, "", -1), lambda c, j: shifted(c, _number(F.substr(noise, (j * 2) % 126 + 1, F.lit(2))))), ""
            ),
        )
        return F.struct(x.r.alias("l"), moved.alias("r"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.left(value, half).alias("l"), F.substr(value, half + 1, F.length(value)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda x: F.concat(x.l, x.r))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(
        F.transform(
            F.split(form, "", -1),
            lambda c, i: F.when(
                c.between("0", "9"), F.substr(digits, F.length(digits_of(F.substr(form, F.lit(1), i + 1))), F.lit(1))
            ).otherwise(c),
        ),
        "",
    )


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes ``payload`` followed by it a valid card number."""

    def weighed(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (F.lit(2) - i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(payload), "", -1), weighed), F.lit(0), lambda a, b: a + b)
    return ((F.lit(10) - total % 10) % 10).cast("string")


def _card(value: Column, key: Column) -> Column:
    def judged(digits: Column) -> Column:
        payload = F.left(digits, F.length(digits) - 1)
        moved = bind(permute_characters(payload, key, "card"), lambda p: F.concat(p, luhn_digit(p)))
        return F.when(luhn_digit(payload) == F.right(digits, F.lit(1)), bind(moved, lambda d: with_digits(value, d))).otherwise(value)

    return bind(digits_of(value), judged)


def _phone(value: Column, key: Column) -> Column:
    """Keeps the country code: the last ten digits (or all but two, if fewer) are moved."""

    def moved(digits: Column) -> Column:
        code = F.greatest(F.length(digits) - 10, F.lit(0))
        code = F.when(value.startswith("+") & (code == 0), 2).otherwise(code)
        own = F.substr(digits, code + 1, F.length(digits))
        return with_digits(value, F.concat(F.left(digits, code), permute_characters(own, key, "phone")))

    return bind(digits_of(value), lambda d: bind(moved(d), lambda x: x))


def _address(value: Column, key: Column) -> Column:
    def judged(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
        octets = bind(
            permute_number(number, (65536, 65536), key, "ipv4"),
            lambda n: F.concat_ws(".", *[F.floor(n / 256**i % 256).cast("string") for i in (3, 2, 1, 0)]),
        )
        return F.when(F.exists(parts, lambda p: p > 255), value).otherwise(octets)

    return bind(F.transform(F.split(value, r"\."), lambda p: p.cast("long")), judged)


def _social_security(value: Column, key: Column) -> Column:
    """Moved among the numbers that can exist: no part is zero, and areas 666 and 900 on are never issued."""

    def judged(parts: Column) -> Column:
        area, group, serial = (parts[i] for i in range(3))
        issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

        def written(n: Column) -> Column:
            place = F.floor(n / (99 * 9999))
            numbers = [place + F.when(place >= 665, 2).otherwise(1), F.floor(n / 9999) % 99 + 1, n % 9999 + 1]
            return F.concat_ws("-", *[F.lpad(x.cast("string"), size, "0") for x, size in zip(numbers, (3, 2, 4))])

        return F.when(issued, bind(permute_number(number, (898 * 99, 9999), key, "ssn"), written)).otherwise(value)

    return bind(F.transform(F.split(value, "-"), lambda p: p.cast("long")), judged)


def _days_in_month(year: Column, month: Column) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))


def _moved_date(date: Column, key: Column) -> Column:
    """Another date for the struct ``date`` of ``year``, ``month`` and ``day``, in the same ranges."""

    def within(months: tuple[int, int], days: tuple[int, int]) -> Column:
        (first_month, n_months), (first_day, n_days) = months, days
        size = YEARS * n_months * n_days
        low = max(n for n in range(1, math.isqrt(size) + 1) if size % n == 0)

        def date_of(n: Column) -> Column:
            return F.struct(
                (F.floor(n / (n_months * n_days)) + FIRST_YEAR).cast("int").alias("year"),
                (F.floor(n / n_days) % n_months + first_month).cast("int").alias("month"),
                (n % n_days + first_day).cast("int").alias("day"),
            )

        def move(n: Column, i: Column) -> Column:
            exists = bind(date_of(n), lambda d: d.day <= _days_in_month(d.year, d.month))
            moved = permute_number(n, (size // low, low), key, f"date {first_month} {first_day}")
            return F.when((i > 1) & exists, n).otherwise(moved)

        number = ((date.year - FIRST_YEAR) * n_months + date.month - first_month) * n_days + date.day - first_day
        return F.aggregate(F.sequence(F.lit(1), F.lit(DATE_MOVES)), number.cast("long"), move, date_of)

    out = F.lit(None)
    for months in MONTH_RANGES:
        for days in DAY_RANGES:
            inside = date.month.between(months[0], sum(months) - 1) & date.day.between(days[0], sum(days) - 1)
            out = F.when(inside, within(months, days)).otherwise(out)
    return out


def _date(value: Column, key: Column) -> Column:
    """Year first, else day first, or month first if the second number is no month."""

    def judged(parts: Column) -> Column:
        a, b, c = (parts[i].cast("int") for i in range(3))
        year_first, month_first = F.length(parts[0]) == 4, b > 12
        mark = F.substr(value, F.length(parts[0]) + 1, F.lit(1))

        def written(d: Column) -> Column:
            numbers = F.when(year_first, F.array(d.year, d.month, d.day)).when(month_first, F.array(d.month, d.day, d.year))
            numbers = numbers.otherwise(F.array(d.day, d.month, d.year))
            padded = F.zip_with(numbers, parts, lambda n, old: F.lpad(n.cast("string"), F.length(old), F.lit("0")))
            return bind(padded, lambda p: F.concat(p[0], mark, p[1], mark, p[2]))

        def checked(d: Column) -> Column:
            known = d.year.between(FIRST_YEAR, FIRST_YEAR + YEARS - 1) & d.month.between(1, 12) & (d.day >= 1)
            valid = F.when(known, d.day <= _days_in_month(d.year, d.month)).otherwise(False)
            return F.when(valid, bind(_moved_date(d, key), written)).otherwise(value)

        def date(year: Column, month: Column, day: Column) -> Column:
            return F.struct(year.alias("year"), month.alias("month"), day.alias("day"))

        return bind(F.when(year_first, date(a, b, c)).when(month_first, date(c, a, b)).otherwise(date(c, b, a)), checked)

    return bind(F.split(value, "[/.-]"), judged)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one text that matched ``PRIVATE``, or the text itself if it is not valid."""
    person, site = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    secret = F.regexp_extract(value, "[A-Za-z0-9+/_-]{16,}$", 0)
    label = F.left(value, F.length(value) - F.length(secret))
    hexadecimal = secret.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    return (
        F.when(value.contains("@"), F.concat(permute_characters(person, key, "email"), F.lit("@"), site))
        .when(value.rlike("^[A-Za-z]") & hexadecimal, F.concat(label, permute_characters(secret, key, "hex", 6)))
        .when(value.rlike("^[A-Za-z]"), F.concat(label, permute_characters(secret, key, "secret")))
        .when(value.rlike(f"^(?:{IPV4})$"), _address(value, key))
        .when(value.rlike(r"^\d{4}-\d\d?-\d\d?$|^\d\d?([/.-])\d\d?\1\d{4}$"), _date(value, key))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social_security(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str = "n_private") -> DataFrame:
    """Replace personal data in ``text_column``; all rows and other columns stay.

    ``count_column`` (replaced if the input has it) says how many values were changed.
    A null text stays null with a count of 0; a text without personal data is unchanged.
    The key is read from a table of one row, so plans and event logs name only its column.
    """
    text, held = F.col(text_column), "_secret"
    while held in docs.columns:
        held = f"_{held}"
    secret = F.col(held)

    def rebuilt(found: Column) -> Column:
        def joined(new: Column) -> Column:
            between = F.split(text, PRIVATE, -1)
            return F.struct(
                F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "").alias("text"),
                F.size(F.filter(F.arrays_zip(found.alias("a"), new.alias("b")), lambda x: x.a != x.b)).cast("long").alias("n"),
            )

        same = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))
        return F.when(F.size(found) > 0, bind(F.transform(found, lambda v: pseudonym(v, secret)), joined)).otherwise(same)

    result = bind(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PRIVATE), F.lit(0)), rebuilt)
    keys = docs.sparkSession.createDataFrame([(key,)], "secret string")
    both = docs.withColumn(held, keys.scalar()).withColumn(count_column, result).drop(held)
    return both.withColumns({text_column: both[count_column]["text"], count_column: both[count_column]["n"]})
