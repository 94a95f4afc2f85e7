"""String cleaning and normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, column
from tillworks.functions.nulls import non_empty

# Every character with the Unicode White_Space property. Spark's built-in trim only strips spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fast path: most strings are already trimmed, and checking that is cheaper than searching for 25 characters.
_TRIMMED_TEXT_PATTERN = r"(?sU)\S.*+(?<=\S)"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_blank(text: ColumnOrName) -> Column:
    """Return the trimmed string, or null if it is blank."""
    return trimmed_match(text, _TRIMMED_TEXT_PATTERN)


def exported_text(text: ColumnOrName) -> Column:
    """Like `non_blank`, but also return null for the string NULL, which database exports use for missing values."""
    return trimmed_match(text, rf"(?!(?i:null)\z){_TRIMMED_TEXT_PATTERN}")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def trimmed_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed string if it fully matches, else null. The pattern must reject surrounding whitespace."""
    text, trimmed = column(text), trim(text)
    return F.when(matches(text, pattern), text).when(
        (text != "") & matches(trimmed, pattern), trimmed
    )


def email_key(address: ColumnOrName) -> Column:
    """Normalise an email address for comparison by trimming and lowercasing it. Null if blank."""
    return F.lower(non_blank(address))


def phone_number(text: ColumnOrName) -> Column:
    """Normalise a phone number to digits, prefixed with + if it began with + or 00. Null if the result is empty."""
    international = F.regexp_replace(trim(text), r"\A00", "+")
    return non_empty(F.regexp_replace(international, r"(?!\A\+)[^0-9]", ""))


def words(text: ColumnOrName) -> Column:
    """Split the string into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space. Null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each sequence of letters, so "o'neil 12a" becomes "O'Neil 12A"."""

    def capitalise(segment: Column) -> Column:
        return F.concat(
            F.upper(F.left(segment, F.lit(1))), F.lower(F.substr(segment, F.lit(2)))
        )

    segments = F.regexp_extract_all(text, F.lit(r"\p{L}++\P{L}*+|\P{L}++"), 0)
    return F.array_join(F.transform(segments, capitalise), "")


def translate(code: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up the code in a small literal map, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)),
        code,
    )
