"""Splitting export lines into fields.

Export lines are split at every comma that is followed by an even number of
double quotes later in the line.  Quotes stay in the fields, nothing is
trimmed and empty fields stay empty strings, so ``a,"b,c",`` has the three
fields ``a``, ``"b,c"`` and the empty string.

The textbook way to say that is a look-ahead regular expression that rescans
the rest of the line at every comma, which costs O(commas x length) per
line.  Spark evaluates the equivalent single left-to-right scan below instead:

* when a line holds an even number of quotes, a comma is followed by an even
  number of quotes exactly when it is preceded by an even number, i.e. when it
  lies outside a quoted run, so a field is a run of non-comma characters and
  complete quoted runs;
* when the count is odd, the rule flips: a comma splits when an odd number of
  quotes precede it.  Prefixing the line with one extra quote restores the
  even case, and the extra quote is then taken off the first field again.

Both branches are one ``regexp_extract_all`` over the line plus one appended
comma, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field (runs of non-comma, non-quote characters or complete quoted
# runs) and the comma that ends it.  The two alternatives start with
# different characters, so possessive quantifiers lose no match and spare
# the regex engine its backtracking bookkeeping.
_FIELD_THEN_COMMA = '((?:[^",]++|"[^"]*+")*+),'


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in ``line``."""
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def split_fields(line: Column) -> Column:
    """Array of the fields of ``line`` under the even-quotes-after rule.

    A null line gives null.  An empty line gives one empty field, like a
    split that keeps trailing empty strings.
    """
    odd = (quote_count(line) % 2) == 1
    scanned = F.when(odd, F.concat(F.lit('"'), line)).otherwise(line)
    fields = F.regexp_extract_all(F.concat(scanned, F.lit(",")), F.lit(_FIELD_THEN_COMMA), 1)
    first = F.get(fields, 0)
    return F.when(
        odd,
        F.concat(F.array(F.substring(first, 2, 1 << 30)), F.slice(fields, 2, 1 << 30)),
    ).otherwise(fields)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when it is absent."""
    return F.get(fields, index)
