"""Text clean-up as Spark column expressions.

Portal cells carry tabs, new lines and no-break spaces around their values,
and names arrive in any case. These helpers run inside the JVM (no Python
per row) and match the semantics of Python's ``str.strip`` and a
letter-run title case.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point for which Python's str.isspace() is true (29 characters,
# U+00A0 no-break space among them); stripping removes these from both ends.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_case(c) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    A run is a maximal sequence of Unicode letters; digits, marks, spaces and
    punctuation end it, so ``s.k.verma`` becomes ``S.K.Verma``. The input's
    case does not matter. NULL stays NULL.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda x: F.when(
            x.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30))),
        ).otherwise(x),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def upper_strip(c) -> Column:
    """Stripped and upper-cased; a value that strips to '' becomes NULL."""
    s = F.upper(strip(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
