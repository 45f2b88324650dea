"""The detector's tokenizer as a column expression.

A line splits at every single ASCII whitespace character (space, tab, line
feed, vertical tab, form feed, carriage return) or '+'.  Each delimiter is one
character, so two in a row make an empty token.  Trailing empty tokens are
dropped, leading and inner ones kept; an empty line gives one empty token and
a line of only delimiters gives none.  Case, punctuation and Unicode spaces
such as the no-break space are kept inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter characters: the six ASCII whitespace characters and '+'.
DELIMITERS = " \t\n\u000b\f\r+"
# The same set as a Java regular expression class (Java's \s is ASCII-only).
DELIMITER_PATTERN = r"[\s+]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """array<string> of the line's tokens; null for a null line."""
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(DELIMITERS))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, DELIMITER_PATTERN, -1))
    )


def empty_token_count(token_array) -> Column:
    return F.size(F.filter(_col(token_array), lambda t: t == ""))
