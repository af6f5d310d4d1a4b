"""String cleaning. *Trim* removes surrounding spaces only; *strip* removes all surrounding whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since source headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def strip(text: Column) -> Column:
    """Remove surrounding whitespace, including tabs and non-breaking spaces."""
    # Fast path: most values start and end with a visible ASCII character, which is much cheaper to check.
    is_unpadded = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_unpadded, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize(text: Column) -> Column:
    """Strip and lowercase so that variants of the same status or level compare equal."""
    return F.lower(strip(text))


def fit(text: Column, width: int) -> Column:
    """Truncate to `width` and then trim, so leading spaces count toward the width."""
    return F.trim(F.substring(text, 1, width))
