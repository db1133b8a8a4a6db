"""feedmerge: merge overlapping film-data feeds from several providers into one table.

The library is a set of Spark DataFrame operators (key derivation, lenient casts,
conforming, skew-safe outer merges, source precedence, quality rules, publishing)
and the jobs built from them. Everything runs as Spark plans; no rows are
collected to the driver.
"""

from feedmerge.schemas import UNIFIED_COLUMNS, UNIFIED_SCHEMA

__all__ = ["UNIFIED_COLUMNS", "UNIFIED_SCHEMA"]
