"""Column expressions for free text. Lengths are counted in code points."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, when

_ELLIPSIS = "..."


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of letters and combining marks, without normalization."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)


def truncate_text(text: Column, width: int) -> Column:
    """Limit text to ``width`` characters for display, ending in an ellipsis if truncated."""
    if width < len(_ELLIPSIS):
        raise ValueError(f"width must be at least {len(_ELLIPSIS)}, not {width}")
    truncated = concat(text.substr(1, width - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)
