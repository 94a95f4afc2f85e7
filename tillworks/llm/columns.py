"""Built-in expressions that all corpus operators share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName
from tillworks.functions.nulls import fill_null


def sanitize_text(text: ColumnOrName) -> Column:
    """The text with null read as empty, and with bytes that are not UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(fill_null(text, ""))


def fold(identifier: str, folds: int) -> Column:
    """The CRC-32 of the id as text, modulo `folds`. Any tool can work out the same split."""
    return F.crc32(F.col(identifier).cast("string").cast("binary")) % folds
