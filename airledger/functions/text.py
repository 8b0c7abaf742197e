"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_digits(text: Column) -> Column:
    """Return whether the text consists of one or more ASCII digits."""
    return text.rlike(r"^[0-9]++\z")


def decode_file(content: Column) -> Column:
    """Decode file content as UTF-8, replacing invalid bytes with U+FFFD and dropping a leading byte-order mark."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
