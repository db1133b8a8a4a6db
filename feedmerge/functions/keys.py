"""Film key derivation and lenient text-to-number conversion.

All functions map a Column to a Column and compile to built-in Spark
expressions (regular expressions and try_cast), so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
The one exception is ``loose_key``, which needs Unicode canonical
decomposition; it is an Arrow-batched pandas UDF meant for distinct keys only.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The pandas UDF below is shipped by value, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters U+0000 to U+0020: what a Java String.trim() removes at both ends.
# \z is the very end; $ would also match before a last line terminator such as U+0085.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# ASCII whitespace as Java's \s defines it: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = r"\t\n\x0B\f\r "
_NOT_KEY_CHAR = r"[^\p{L}\p{N}" + _ASCII_SPACE + r"]"
_SPACE_RUN = r"[" + _ASCII_SPACE + r"]+"

# A lenient integer: optional sign, then digits with an optional fraction or a bare fraction,
# surrounded only by characters U+0000 to U+0020 or U+007F.
_LENIENT_INT = r"^[\x00-\x20\x7f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]*))[\x00-\x20\x7f]*\z"
# A decimal floating point number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_key(c: Column | str) -> Column:
    """Normalised title key: lower-case, trim U+0000-U+0020, drop punctuation, collapse whitespace.

    The steps run in this order and there is no second trim, so ``"Red Fox !"``
    gives ``"red fox "``. Punctuation is deleted, not replaced by a space
    (``"Red-Fox"`` gives ``"redfox"``). A title of only punctuation gives ``""``;
    NULL stays NULL.
    """
    lowered = F.lower(_col(c))
    trimmed = F.regexp_replace(lowered, _EDGE_CONTROL, "")
    kept = F.regexp_replace(trimmed, _NOT_KEY_CHAR, "")
    return F.regexp_replace(kept, _SPACE_RUN, " ")


def year_key(c: Column | str) -> Column:
    """Release-year key: the first run of ASCII digits as an int; NULL without digits or on overflow."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("int")


def lenient_int(c: Column | str) -> Column:
    """Text to int the lenient way: edge controls trimmed, fraction truncated toward zero, junk NULL."""
    number = F.regexp_extract(_col(c), _LENIENT_INT, 1)
    whole = F.regexp_replace(number, r"\.[0-9]*\z", "")
    return (
        F.when(number == "", F.lit(None).cast("int"))
        .when(whole.isin("", "+", "-"), F.lit(0))
        .otherwise(whole.try_cast("int"))
    )


def lenient_double(c: Column | str) -> Column:
    """Text to double: edge controls trimmed, then a plain decimal with optional exponent; else NULL."""
    trimmed = F.regexp_replace(_col(c), _EDGE_CONTROL, "")
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def strict_bigint(c: Column | str) -> Column:
    """Text to bigint accepting only an optional minus and digits (no spaces, no fraction)."""
    col = _col(c)
    return F.when(col.rlike(r"^-?[0-9]+\z"), col.try_cast("bigint"))


def _loose(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return " ".join(part for part in stripped.split(" ") if part)


@F.pandas_udf(T.StringType())
def _loose_udf(s: pd.Series) -> pd.Series:
    return s.map(_loose, na_action="ignore")


def loose_key(c: Column | str) -> Column:
    """Loose form of a title key: NFD, combining marks (Mn) removed, edge spaces trimmed, space runs collapsed.

    Spark has no built-in canonical decomposition, so this is a vectorised
    pandas UDF; apply it to distinct keys, not to every feed row.
    """
    return _loose_udf(_col(c))


# DuckDB forms of the same conversions, as templates over a column ``{x}``. They state what the
# Spark expressions above compute and serve as independent checks of them.
TITLE_KEY_SQL = (
    r"regexp_replace(regexp_replace(regexp_replace(lower({x}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),"
    r" '[^\p{{L}}\p{{N}}\t\n\x0B\f\r ]', '', 'g'), '[\t\n\x0B\f\r ]+', ' ', 'g')"
)
YEAR_KEY_SQL = r"try_cast(nullif(regexp_extract({x}, '([0-9]+)', 1), '') as int)"
LENIENT_INT_SQL = (
    r"try_cast(regexp_replace(regexp_replace(nullif(regexp_extract({x},"
    r" '^[\x00-\x20\x7f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]*))[\x00-\x20\x7f]*$', 1), ''),"
    r" '\.[0-9]*', ''), '^[+-]?$', '0') as int)"
)
LENIENT_DOUBLE_SQL = (
    r"(case when regexp_matches(regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),"
    r" '^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')"
    r" then try_cast(regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') as double) end)"
)
