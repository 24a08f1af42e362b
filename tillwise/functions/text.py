"""Text expressions for formatting names, truncating values and normalising email addresses."""

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    translate,
    when,
)

from tillwise.schema import Table

# Unicode blocks of combining diacritical marks, followed by combining marks from other scripts:
# Hebrew points, Arabic madda and hamza, Indic nuktas, and kana voicing marks.
_ACCENTS = r"[̀-ͯ᪰-᫿᷀-᷿" r"ְ-ֽֿׁׂٓ-़়਼଼゙゚ٕ]"


def full_name() -> Column:
    """Concatenate a customer's first and last name, separated by a space."""
    return concat("first_name", lit(" "), "last_name")


def truncate_text_columns(table: Table) -> dict[str, Column]:
    """Truncate each text column of ``table`` to its maximum length in code points."""
    return {
        name: substring(name, 1, length) for name, length in table.max_lengths.items()
    }


def row_text(table: Table) -> Column:
    """Concatenate non-key values with ``|`` so rows of different schemas can be listed together."""
    return concat_ws("|", *(col(name).cast("string") for name in table.columns[1:]))


def fold(text: Column) -> Column:
    """Normalise text to a case- and accent-insensitive comparison key.

    An accent-insensitive collation is too permissive: it also ignores control characters and
    treats full-width and standard letters as equal.
    """
    lowered = lower(text)
    unaccented = regexp_replace(
        translate(lowered, *_build_letter_folding_table()), _ACCENTS, ""
    )
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lowered).otherwise(unaccented)


@cache
def _build_letter_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map non-uppercase letters to their folded forms."""
    translations = {}
    for letter in map(chr, range(sys.maxunicode + 1)):
        if letter.islower() or (letter.isalpha() and letter == letter.lower()):
            folded, accent_count = re.subn(
                _ACCENTS, "", unicodedata.normalize("NFD", letter)
            )
            folded = folded.casefold()
            if (
                len(folded) == 1
                and folded != letter
                and (accent_count or letter.islower())
            ):
                translations[letter] = folded
    return "".join(translations), "".join(translations.values())
