"""Column-name rules for delivery headers.

A delivery file's header names carry units and punctuation (``Humidity(%)``,
``Distance(mi)``).  Bronze stores them under a cleaned name that every engine
accepts as a column identifier.  The same rule exists twice: as a Python
function for schema-level decisions (a header has a few dozen names) and as a
Column expression for reports that clean every name of every header on the
cluster.  Both are derived from one table of replacements so they cannot
drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header cleaning rule: these characters become "_" ...
UNDERSCORED = ("(", ")", ".", " ")
# ... "%" becomes "pct" ...
PERCENT_WORD = "pct"
# ... and these characters are deleted.  Case and trailing underscores stay.
DELETED = ("[", "]", ";", ":", "{", "}")


def clean_header_name(name: str) -> str:
    """Clean one header name: ``Humidity(%)`` -> ``Humidity_pct_``."""
    out = []
    for ch in name:
        if ch in UNDERSCORED:
            out.append("_")
        elif ch == "%":
            out.append(PERCENT_WORD)
        elif ch in DELETED:
            continue
        else:
            out.append(ch)
    return "".join(out)


def clean_header_name_col(col: Column) -> Column:
    """Column version of :func:`clean_header_name`."""
    underscored = "[" + "".join("\\" + c for c in UNDERSCORED) + "]"
    deleted = "[" + "".join("\\" + c for c in DELETED) + "]"
    out = F.regexp_replace(col, underscored, "_")
    out = F.regexp_replace(out, "%", PERCENT_WORD)
    return F.regexp_replace(out, deleted, "")


def record_column_name(name: str) -> str:
    """Name of the record-store column holding a header's field.

    Parsed delivery records are kept with lower-case, unit-suffixed column
    names: the header name lower-cased, ``(%)`` written ``_pct``, ``(``
    written ``_`` and ``)`` dropped, so ``Temperature(F)`` is stored as
    ``temperature_f``.
    """
    return name.lower().replace("(%)", "_pct").replace("(", "_").replace(")", "")


def record_column_name_col(col: Column) -> Column:
    """Column version of :func:`record_column_name`."""
    out = F.replace(F.lower(col), F.lit("(%)"), F.lit("_pct"))
    out = F.replace(out, F.lit("("), F.lit("_"))
    return F.replace(out, F.lit(")"), F.lit(""))
