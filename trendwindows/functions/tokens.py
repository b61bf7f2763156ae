"""Whitespace tokenising with the line-splitting rule of the word-count job.

The rule is that of splitting a string on every single whitespace character
with Java's ``String.split("\\s")``:

* an empty line gives one empty token;
* a line made only of whitespace gives no token;
* otherwise trailing whitespace is dropped and the line is cut at every single
  whitespace character, so leading or doubled whitespace yields empty tokens.

Whitespace is exactly the six ASCII characters below; no-break space (U+00A0)
and ideographic space (U+3000) are ordinary characters.  Words keep their case,
punctuation and Unicode form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(line: Column) -> Column:
    """Array of the tokens of ``line``, in order (JVM-side, no Python)."""
    trimmed = F.regexp_replace(line, WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )
