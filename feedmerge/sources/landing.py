"""Parse delivered feed files (CSV and JSON text held one file per row) with Spark's own parsers.

CSV files: the first line is a header and is skipped whatever its names;
fields split at commas outside double quotes and bind by position to the feed's
declared schema (short lines padded with NULL, extra fields dropped, empty
fields NULL); a bigint field that is not an optional minus and digits is NULL.

Audience files: one JSON array of objects, fields bound by name: a missing
field, a JSON null or a value of another type is NULL, unknown fields are
ignored, and an element that is no object gives a row of NULLs. A body of JSON
lines yields its first record and a cut-off body one all-NULL row. Half of a surrogate
pair, which no text can hold, becomes U+FFFD. Numbers keep
their literal text where text is declared, which Spark's JSON functions lose, so
files are read by Python's parser in Arrow batches.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.keys import strict_bigint
from feedmerge.sources.feeds import AUDIENCE, BUDGET, CRITIC, CSV_FEEDS, DOMESTIC, FEEDS, FEEDS_BY_NAME, INTERNATIONAL, Feed

# The pandas UDF below is shipped by value, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_COLUMNS = [
    "path",
    "feed",
    "title",
    "year",
    "critic_score_percentage",
    "top_critic_score",
    "total_critic_reviews_counted",
    "box_office_gross_usd",
    "budget",
    "marketing",
]


def expected_header(feed: Feed) -> str:
    """The declared column names of a CSV feed joined by commas."""
    return ",".join(feed.column_names)


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: the file's columns plus line_no (1-based) and line (no CR/LF)."""
    return files.select(
        *[c for c in files.columns if c != "body"],
        F.posexplode(F.split(F.col("body"), "\n")).alias("__pos", "__line"),
    ).select(
        *[c for c in files.columns if c != "body"],
        (F.col("__pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("__line", r"\r\z", "").alias("line"),
    )


def _is_blank(line: Column) -> Column:
    return line.rlike(r"^[ \t\x0B\f]*\z")


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line, split at commas outside double quotes, without enclosing quotes.

    A doubled quote inside a quoted field is one quote; a quote that is never
    closed runs to the end of the line and stays in its field.
    """
    part = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(part), F.lit(1))
    quoted = lambda f: f.rlike(r'^"(?:[^"]|"")*+"\z')
    return F.transform(fields, lambda f: F.when(quoted(f), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def csv_records(files: DataFrame) -> DataFrame:
    """Data lines of CSV files (header and blank lines skipped) with their raw positional fields.

    ``record_no`` counts a file's data lines from 1.
    """
    csv = files.where(F.col("feed").isin([f.name for f in CSV_FEEDS]))
    lines = F.transform(F.split(F.col("body"), "\n"), lambda line: F.regexp_replace(line, r"\r\z", ""))
    data = F.filter(lines, lambda line, i: (i > 0) & ~_is_blank(line))
    others = [c for c in files.columns if c != "body"]
    records = csv.select(*others, F.posexplode(data).alias("__pos", "line"))
    return records.select(*others, (F.col("__pos") + 1).cast("int").alias("record_no"), csv_fields(F.col("line")).alias("__f"))


def _field(i: int, fields: Column | str = "__f") -> Column:
    return F.nullif(F.get(fields, F.lit(i)), F.lit(""))


def csv_row(line: Column, feed: Feed) -> list[Column]:
    """The provider columns of one CSV line, bound by position."""
    fields = csv_fields(line)
    typed = {"string": lambda field: field, "bigint": strict_bigint}
    return [typed[f.dataType.simpleString()](_field(i, fields)).alias(f.name) for i, f in enumerate(feed.provider_schema.fields)]


def csv_feed_scan(files: DataFrame) -> DataFrame:
    """Rows of the critics, domestic, international and budget files, bound by position."""
    recs = csv_records(files)
    feed = F.col("feed")
    return recs.select(
        "path",
        "feed",
        _field(0).alias("title"),
        _field(1).alias("year"),
        F.when(feed == CRITIC.name, _field(2)).alias("critic_score_percentage"),
        F.when(feed == CRITIC.name, _field(3)).alias("top_critic_score"),
        F.when(feed == CRITIC.name, _field(4)).alias("total_critic_reviews_counted"),
        F.when(feed.isin(DOMESTIC.name, INTERNATIONAL.name), strict_bigint(_field(2))).alias("box_office_gross_usd"),
        F.when(feed == BUDGET.name, strict_bigint(_field(2))).alias("budget"),
        F.when(feed == BUDGET.name, strict_bigint(_field(3))).alias("marketing"),
        "record_no",
        *[c for c in ("feed_date", "delivered_at") if c in recs.columns],
    )


# Plain values, so that workers need no other module of this package.
_AUDIENCE_TYPES = {f.name: f.dataType.simpleString() for f in AUDIENCE.provider_schema.fields}


class _Number(str):
    """A JSON number as written."""


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject)


_BIGINT = range(-(2**63), 2**63)
_BLANK = " \t\r\n"
_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _typed(value, kind: str):
    """A JSON value as the declared type, or None if it has another."""
    number = isinstance(value, _Number)
    if kind == "string":
        return _HALF_PAIR.sub("\ufffd", value) if isinstance(value, str) else None
    if kind == "double":
        return float(value) if number else None
    if number and value.lstrip("-").isdigit() and len(value) < 21 and int(value) in _BIGINT:
        return int(value)
    return None


_BRACKET = re.compile(r"""[\[{]|[\]}]|"(?:[^"\\]|\\.)*+(?:"|\\?\Z)""", re.DOTALL)
_LEVELS = 200  # brackets within brackets that the parser surely takes


def _shallow(text: str) -> str:
    """``text`` with null for every value inside more than 200 brackets; what is no JSON there stays none."""
    parts, depth, at = [[]], 0, 0
    for token in _BRACKET.finditer(text):
        if token[0] in "[{":
            if depth and depth % _LEVELS == 0:
                parts[-1].append(text[at : token.start()])
                parts.append([])
                at = token.start()
            depth += 1
        elif token[0] in "]}" and depth:
            depth -= 1
            if depth and depth % _LEVELS == 0:
                value = "".join([*parts.pop(), text[at : token.end()]])
                parts[-1].append("null" if _first_value(value)[1] else "!")
                at = token.end()
    return "".join([*parts[0], text[at:] if len(parts) == 1 else "!"])


def _first_value(text: str):
    """The JSON value that ``text`` begins with, and whether nothing follows it; (None, False) if there is none."""
    try:
        value, end = _decoder().raw_decode(text)
        return value, end == len(text)
    except RecursionError:
        return _first_value(_shallow(text))
    except ValueError:
        return None, False


def _record(item) -> dict:
    return {name: _typed(item.get(name), kind) if isinstance(item, dict) else None for name, kind in _AUDIENCE_TYPES.items()}


def audience_records(body: str) -> list[dict]:
    """The records of a delivered audience file; see the module's description for broken ones."""
    value, whole = _first_value(body.strip(_BLANK))
    if isinstance(value, dict):
        value = [value]
    elif not isinstance(value, list) or not whole:
        value = [None]
    return [_record(item) for item in value]


def _values(text: str) -> Iterator:
    """The values of ``text`` one by one, an outermost array's elements in its place, up to where it stops being JSON."""
    decoder, after_blank = _decoder(), re.compile(f"[{_BLANK}]*").match
    at = after_blank(text).end()
    while at < len(text):
        array = text[at] == "["
        if array:
            at = after_blank(text, at + 1).end()
        if not array or text[at : at + 1] != "]":
            while True:
                try:
                    value, at = decoder.raw_decode(text, at)
                except ValueError:
                    return
                yield value
                if not array:
                    break
                at = after_blank(text, at).end()
                if text[at : at + 1] != ",":
                    break
                at = after_blank(text, at + 1).end()
        if array and text[at : at + 1] != "]":
            return
        end = at + array
        at = after_blank(text, end).end()
        if at == end:
            return


def whole_records(body: str) -> list[dict]:
    """Every object that an audience file holds whole before it stops being JSON, typed as ``audience_records`` does."""
    try:
        return [_record(value) for value in _values(body) if isinstance(value, dict)]
    except RecursionError:
        return whole_records(_shallow(body))


def _parsed(bodies: pa.Array, records: Callable[[str], list[dict]]) -> pa.Array:
    fields = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
    record = pa.struct([(name, fields[kind]) for name, kind in _AUDIENCE_TYPES.items()])
    return pa.array([records(b.as_py() or "") for b in bodies], pa.list_(record))


@F.arrow_udf(T.ArrayType(AUDIENCE.provider_schema))
def _records_udf(bodies: pa.Array) -> pa.Array:
    return _parsed(bodies, audience_records)


@F.arrow_udf(T.ArrayType(AUDIENCE.provider_schema))
def _whole_records_udf(bodies: pa.Array) -> pa.Array:
    return _parsed(bodies, whole_records)


def json_feed_scan(files: DataFrame, recover: bool = False) -> DataFrame:
    """Rows of the audience files: one per array element, fields bound by name.

    With ``recover``, damaged files give every object that they hold whole: each line
    of a file of JSON lines, and all objects before the place where a file is cut off.
    Elements that are no objects then give no row.
    """
    audience = files.where(F.col("feed") == AUDIENCE.name)
    extra = [c for c in ("feed_date", "delivered_at") if c in audience.columns]
    parse = _whole_records_udf if recover else _records_udf
    rows = audience.select("path", *extra, F.posexplode(parse(F.col("body"))).alias("__pos", "__r"))
    return rows.select(
        "path",
        *[F.col(f"__r.{f.name}").alias(f.name) for f in AUDIENCE.fields],
        (F.col("__pos") + 1).cast("int").alias("record_no"),
        *extra,
    )


def loaded_rows(files: DataFrame) -> dict[str, DataFrame]:
    """Parsed rows of delivered files as records of the loaded feeds, delivery columns included."""
    csv_rows = csv_feed_scan(files)
    out = {}
    for feed in FEEDS:
        if feed is AUDIENCE:
            rows = json_feed_scan(files)
            cols = [F.col(c) for c in feed.column_names]
        else:
            rows = csv_rows.where(F.col("feed") == feed.name)
            first = [F.col("title").alias(feed.title), F.col("year").alias(feed.year)]
            cols = first + [F.col(c) for c in feed.column_names[2:]]
        out[feed.name] = rows.select(*cols, F.col("path").alias("source_file"), "record_no", "feed_date", "delivered_at")
    return out


def feeds_from_files(files: DataFrame) -> dict[str, DataFrame]:
    """The five provider feeds parsed from delivered files, under their provider column names."""
    return {name: rows.select(*FEEDS_BY_NAME[name].column_names) for name, rows in loaded_rows(files).items()}


def header_mismatch_report(files: DataFrame) -> DataFrame:
    """Per CSV file: its header line, the declared names and whether they are equal."""
    csv = files.where(F.col("feed").isin([f.name for f in CSV_FEEDS]))
    header = F.regexp_replace(F.regexp_extract(F.col("body"), r"^([^\n]*)", 1), r"\r\z", "")
    expected = F.create_map(*[x for f in CSV_FEEDS for x in (F.lit(f.name), F.lit(expected_header(f)))])[F.col("feed")]
    return csv.select("path", "feed", header.alias("header"), expected.alias("expected")).withColumn(
        "matches", F.col("header") == F.col("expected")
    )


def malformed_csv_lines(files: DataFrame) -> DataFrame:
    """Non-blank data lines whose field count differs from their feed's column count."""
    lines = file_lines(files.where(F.col("feed").isin([f.name for f in CSV_FEEDS])))
    expected = F.create_map(*[x for f in CSV_FEEDS for x in (F.lit(f.name), F.lit(len(f.fields)))])[F.col("feed")]
    counted = lines.where((F.col("line_no") > 1) & ~_is_blank(F.col("line"))).select(
        "path", "line_no", F.size(csv_fields(F.col("line"))).cast("int").alias("field_count"),
        expected.cast("int").alias("expected_count"), "line",
    )
    return counted.where(F.col("field_count") != F.col("expected_count"))


def _classify(body: str | None) -> tuple[str | None, int]:
    text = (body or "").strip(_BLANK)
    value, whole = _first_value(text)
    if whole:
        return (None, 0) if isinstance(value, list) else ("not_array", 0)
    lines = [_first_value(line) for line in (line.strip(_BLANK) for line in text.split("\n")) if line]
    if lines and all(whole and isinstance(value, dict) for value, whole in lines):
        return "json_lines", len(lines)
    return "unparsable", 0


_CLASS = T.StructType([T.StructField("reason", T.StringType()), T.StructField("records", T.IntegerType())])


@F.pandas_udf(_CLASS)
def _classify_udf(bodies: pd.Series) -> pd.DataFrame:
    pairs = [_classify(b) for b in bodies]
    return pd.DataFrame({"reason": [p[0] for p in pairs], "records": [p[1] for p in pairs]})


def broken_json_files(files: DataFrame) -> DataFrame:
    """Audience files that are not one complete JSON array, with why and how many JSON-lines records.

    Strict validation of a whole file is a per-file check in Python's json
    parser (Arrow-batched); Spark's JSON functions accept trailing content.
    """
    audience = files.where(F.col("feed") == AUDIENCE.name)
    classified = audience.select("path", _classify_udf(F.col("body")).alias("c"))
    return classified.where(F.col("c.reason").isNotNull()).select("path", "c.reason", "c.records")

