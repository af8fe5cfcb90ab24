"""Single-space tokenizing, as a plain ``split(" ")`` that drops trailing empty tokens.

Rules for one line: null gives no tokens; ``''`` gives one empty token; a line that is
empty once trailing U+0020 characters are removed gives none; otherwise the trimmed text
is split at every U+0020, keeping empty tokens between adjacent spaces and before a
leading space. Only U+0020 separates; tabs and other white space stay inside tokens.
Everything is a built-in expression, so tokenizing stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """ARRAY<STRING> of the line's tokens (null for a null line)."""
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
