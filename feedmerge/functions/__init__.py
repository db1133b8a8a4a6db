"""Column functions: film keys and lenient number parsing, all JVM-side expressions."""

from feedmerge.functions.keys import (
    lenient_double,
    lenient_int,
    loose_key,
    strict_bigint,
    title_key,
    year_key,
)

__all__ = ["title_key", "year_key", "lenient_int", "lenient_double", "strict_bigint", "loose_key"]
