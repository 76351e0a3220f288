"""Text normalization for wallets, actions and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, lower, nullif, substring, when

# The characters with Unicode's White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's default ``trim`` removes only spaces."""
    text = col(text) if isinstance(text, str) else text
    # Trimming by a character set decodes the whole string. Nearly all values start and end with a
    # visible ASCII byte, and checking for that first is three times as fast.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize(text: Column | str) -> Column:
    """Strip and lowercase a string, preserving nulls."""
    return lower(strip(text))


def normalize_token(token: Column | str) -> Column:
    """Normalize a token symbol, returning null if it is blank."""
    return nullif(normalize(token), lit(""))


def quoted_col(name: str) -> Column:
    """Return the top-level column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
