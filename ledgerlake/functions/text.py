"""String cleaning expressions built from Spark's own functions (no Python UDFs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.constants import (
    HOMOGLYPHS_FROM,
    HOMOGLYPHS_TO,
    UNCASED_CLASS,
    WHITE_SPACE_CHARS,
)

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Plain ``trim`` only removes U+0020; given the set of white-space characters
    it removes any of them from both ends, in generated code.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def trim_cell(c) -> Column:
    """Strip Unicode white space and turn an absent cell into ''."""
    return F.coalesce(strip_white_space(c), F.lit(""))


def fold_homoglyphs(c) -> Column:
    """Replace Greek and Cyrillic look-alike letters by their Latin twins."""
    return F.translate(_col(c), HOMOGLYPHS_FROM, HOMOGLYPHS_TO)


# Inserted after every uncased character so that ``initcap`` (which capitalises
# after a space) capitalises the letter that follows; removed afterwards.
_MARK = "\u0000 "


def title_case(c) -> Column:
    """Python-style title case: a cased letter after a non-letter is upper-cased.

    ``initcap`` only capitalises after spaces ('c6bank' would stay 'C6bank'), so a
    marker ending in a space goes after every uncased character first.
    """
    marked = F.regexp_replace(_col(c), f"({UNCASED_CLASS})", "$1" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))


def first_word(c) -> Column:
    """First run of non-white-space characters; '' when there is none."""
    spaced = F.translate(strip_white_space(c), WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    return F.substring_index(spaced, " ", 1)


def file_base_name(c) -> Column:
    """Part of an object key after its last '/', kept exactly as stored."""
    return F.substring_index(_col(c), "/", -1)


def is_untrimmed(c) -> Column:
    """True when the text has leading or trailing Unicode white space."""
    return _col(c) != strip_white_space(c)
