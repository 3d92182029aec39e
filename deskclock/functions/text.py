"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode spaces.

    Spark's ``trim`` is ten times faster but only strips U+0020, so it is used for ASCII text only.
    """
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def keyword(text: ColumnOrName) -> Column:
    """Normalize a categorical value by trimming and lowercasing it."""
    return F.lower(trim_spaces(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def split_labels(label_list: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, non-empty, normalized labels; null stays null."""
    labels = F.transform(F.split(label_list, ","), keyword)
    return F.array_remove(F.array_distinct(labels), "")
