"""Word shape features that capture the format of text without retaining its content."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

_MIXED_ALNUM_START = "(?<![A-Za-z0-9])(?=[A-Za-z]++[0-9]|[0-9]++[A-Za-z])"


def coarse_word_shape(text: Column) -> Column:
    """Map each word to ``a``, each digit to ``0``, and each mixed alphanumeric token to ``*`` (``**`` if long)."""
    shape = regexp_replace(text, _MIXED_ALNUM_START + "[A-Za-z0-9]{16,}+", "**")
    shape = regexp_replace(shape, _MIXED_ALNUM_START + "[A-Za-z0-9]++", "*")
    return regexp_replace(regexp_replace(shape, r"[\p{L}\p{M}]++", "a"), r"\p{Nd}", "0")
