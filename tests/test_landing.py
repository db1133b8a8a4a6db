"""Landing-file parsing checked against plain-Python parsing of the same bodies."""

import csv
import io
import json
import re

from feedmerge.plans import landing as J
from feedmerge.schemas import UNIFIED_COLUMNS
from feedmerge.sources import landing as L
from feedmerge.sources.feeds import CSV_FEEDS, DOMESTIC
from feedmerge.sources.files import read_csv_feed
from tests.compare import assert_same_rows, rows_of_spark

COUNTS = {f.name: len(f.fields) for f in CSV_FEEDS}


def _bodies(spark, folder, feeds):
    df = spark.read.parquet(f"{folder}/landing_files.parquet").where(f"feed in ({','.join(repr(f) for f in feeds)})")
    return [(r.path, r.feed, r.body) for r in df.collect()]


def _bigint(text):
    if text is None:
        return None
    t = text
    if t.startswith("-"):
        t = t[1:]
    return int(text) if t.isdigit() and t.isascii() else None


def _fields(line):
    return next(csv.reader(io.StringIO(line), quotechar='"'))


def expected_csv(rows):
    out = []
    for path, feed, body in rows:
        for i, line in enumerate(body.split("\n")):
            line = line[:-1] if line.endswith("\r") else line
            if i == 0 or line.strip(" \t\x0b\f") == "":
                continue
            f = [x if x != "" else None for x in _fields(line)]
            f = (f + [None] * 5)[:5]
            crit = feed == "critic"
            out.append(
                (
                    path, feed, f[0], f[1],
                    f[2] if crit else None, f[3] if crit else None, f[4] if crit else None,
                    _bigint(f[2]) if feed in ("domestic", "international") else None,
                    _bigint(f[2]) if feed == "budget" else None,
                    _bigint(f[3]) if feed == "budget" else None,
                )
            )
    return out


def test_csv_scan_matches_python_parser(spark, odd):
    rows = _bodies(spark, odd, COUNTS)
    assert_same_rows(rows_of_spark(J.csv_feed_scan(spark, odd)), expected_csv(rows))


def test_json_scan_binds_by_name(spark, odd):
    want = []
    for path, _, body in _bodies(spark, odd, ["audience"]):
        try:
            items = json.loads(body)
        except ValueError:
            items = None
        if items is None:
            continue
        for it in items:
            def typed(k, kind):
                v = it.get(k)
                if kind == "s":
                    return None if v is None else (v if isinstance(v, str) else json.dumps(v))
                if kind == "d":
                    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                return v if isinstance(v, int) and not isinstance(v, bool) else None

            want.append((path, typed("title", "s"), typed("year", "s"), typed("audience_avg", "d"),
                         typed("audience_count", "i"), typed("domestic_gross", "i")))
    got = [r for r in rows_of_spark(J.json_feed_scan(spark, odd))]
    valid_paths = {w[0] for w in want}
    assert_same_rows([r for r in got if r[0] in valid_paths], want)


def test_broken_json_files(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(J.broken_json_files(spark, odd))}
    for path, _, body in _bodies(spark, odd, ["audience"]):
        try:
            ok = isinstance(json.loads(body), list)
        except ValueError:
            ok = False
        assert (path not in got) == ok
    # A cut-off or JSON-lines file still parses to rows without stopping the scan.
    for path, (reason, records) in got.items():
        n = J.json_feed_scan(spark, odd).where(f"path = '{path}'").count()
        assert n == 1


def test_header_and_malformed_lines(spark, odd):
    headers = rows_of_spark(J.header_mismatch_report(spark, odd))
    for path, feed, header, expected, matches in headers:
        assert matches == (header == expected)
    bad = rows_of_spark(J.malformed_csv_lines(spark, odd))
    want = []
    for path, feed, body in _bodies(spark, odd, COUNTS):
        for i, line in enumerate(body.split("\n")):
            line = line[:-1] if line.endswith("\r") else line
            if i == 0 or line.strip(" \t\x0b\f") == "":
                continue
            n = len(_fields(line))
            if n != COUNTS[feed]:
                want.append((path, i + 1, n, COUNTS[feed], line))
    assert_same_rows(bad, want)


def test_landing_refresh_publishes_unified_rows(spark, odd, tmp_location):
    out = J.landing_refresh(spark, odd, output_dir=tmp_location)
    assert out.count() == J.landing_unified(spark, odd).count()
    assert out.where("year < 1888 or year is null").count() == 0
    assert set(out.columns) == set(UNIFIED_COLUMNS)


def _files(spark, feed, body):
    return spark.createDataFrame([("p", feed, body)], "path string, feed string, body string")


def test_csv_fields_with_odd_quotes(spark, tmp_path):
    # Deliberately odd lines, made up for the test.
    lines = ['"Up\\",2010,5', 'x "a, b" y,2011,6', '"say ""hi""",2012,7', '"open,2013,8', 'a,"b,c', ',,', '"",2014,9']
    want = [("Up\\", "2010", 5), ('x "a, b" y', "2011", 6), ('say "hi"', "2012", 7), ('"open,2013,8', None, None), ("a", '"b,c', None), (None, None, None), (None, "2014", 9)]
    files = _files(spark, "domestic", "\n".join(["h,h,h", *lines]))
    got = L.csv_feed_scan(files).orderBy("record_no").select("title", "year", "box_office_gross_usd").collect()
    assert [tuple(r) for r in got] == want
    path = tmp_path / "gross.csv"
    path.write_bytes("\r\n".join(["h,h,h", "", *lines, " \t"]).encode())
    assert [tuple(r) for r in read_csv_feed(spark, str(path), DOMESTIC).collect()] == want
    assert {(r.line_no, r.field_count) for r in L.malformed_csv_lines(files).collect()} == {(5, 1), (6, 2)}


def test_json_elements_of_every_kind(spark):
    # Deliberately mistyped values, made up for the test.
    def scan(body):
        return [tuple(r)[1:6] for r in L.json_feed_scan(_files(spark, "audience", body)).orderBy("record_no").collect()]

    good, nothing = '{"title": "A", "year": 2010.50, "audience_avg": 7, "audience_count": 5, "domestic_gross": 6}', (None,) * 5
    row = ("A", "2010.50", 7.0, 5, 6)
    assert scan(f"[{good}, 5, \"s\", null]") == [row, nothing, nothing, nothing]
    assert scan('[{"title": true, "year": "1e3", "audience_avg": "NaN", "audience_count": "7", "domestic_gross": 1.5}]') == [(None, "1e3", None, None, None)]
    assert scan('[{"title": {"x": 1}, "year": 1e3, "domestic_gross": 99999999999999999999}]') == [(None, "1e3", None, None, None)]
    assert scan(f"{good}\n{good}") == [row]
    assert scan(f"[{good}, {good[:30]}") == [nothing]
    assert scan("[]") == []


def test_broken_files_are_told_apart(spark):
    # Deliberately broken bodies, made up for the test.
    def reason(body):
        return [(r.reason, r.records) for r in L.broken_json_files(_files(spark, "audience", body)).collect()]

    assert reason('[{"audience_avg": NaN}]') == [("unparsable", 0)]
    assert reason('{"title": "a\u2028b"}\n{"title": "c\x85d"}\n') == [("json_lines", 2)]
    assert reason("[1]") == [] and reason("5") == [("not_array", 0)]


HALF = r'{"title": "cut \ud83d", "year": "\udc00"}'  # halves of emoji, made up for the test
DEEP = '{"title": "deep", "x": ' + "[" * 50_000 + '{"y": "]"}' + "]" * 50_000 + "}"


def test_no_body_stops_a_job(spark):
    # Deliberately hostile bodies, made up for the test: (body, titles, titles of whole records, why it is broken).
    cases = [
        (f"[{HALF}]", ["cut \ufffd"], ["cut \ufffd"], None),
        (f'[{DEEP}, {{"title": "b"}}]', ["deep", "b"], ["deep", "b"], None),
        (f"[{DEEP[:-70]}]", [None], [], "unparsable"),
        (f'{{"title": "a"}}\n{DEEP}', ["a"], ["a", "deep"], "json_lines"),
        ("[" * 100_000, [None], [], "unparsable"),
        ("[" * 100_000 + "]" * 100_000, [None], [], None),
        ('[{"title": "a"}, {"x": ' + "[" * 500 + "5 5" + "]" * 500 + "}]", [None], ["a"], "unparsable"),
        ('"' + '\\"' * 100_000, [None], [], "unparsable"),
        (None, [None], [], "unparsable"),
        ("", [None], [], "unparsable"),
    ]
    files = spark.createDataFrame([(str(i), "audience", body) for i, (body, *_) in enumerate(cases)], "path string, feed string, body string")
    reasons = {r.path: r.reason for r in L.broken_json_files(files).collect()}
    for recover in (False, True):
        found = L.json_feed_scan(files, recover).orderBy("record_no").collect()
        for i, (_, *titles, reason) in enumerate(cases):
            assert [r.title for r in found if r.path == str(i)] == titles[recover], i
            assert reasons.get(str(i)) == reason, i


def test_recovery_keeps_what_ended_before_a_cut():
    # Made up for the test: an array whose first values are no records, then further values.
    good = ['{"title": "a]}", "x": {"title": "inner"}}', '{"title": "b", "year": 7}', '{"title": "c"}']
    body = f'\n[ 5, [{good[0]}], {good[0]} ,\n{good[1]}]\t"x" {good[2]} '
    ends = [body.index(good[0], 30) + len(good[0]), body.index(good[1]) + len(good[1]), body.index(good[2]) + len(good[2])]
    for cut in range(len(body) + 1):
        assert [r["title"] for r in L.whole_records(body[:cut])] == ["a]}", "b", "c"][: sum(end <= cut for end in ends)]
    for wrong in (f"[{good[1]} {good[2]}]", f"[{good[1]},]{good[2]}", f"{good[1]}{good[2]}", f"{good[1]}, {good[2]}", f"[{good[1]}, nan, {good[2]}]"):
        assert [r["title"] for r in L.whole_records(wrong)] == ["b"], wrong


def test_recovered_files_hold_the_scanned_records(spark, odd):
    found, intact = rows_of_spark(J.audience_file_recovery(spark, odd)), []
    for path, _, body in _bodies(spark, odd, ["audience"]):
        own = sorted(r for r in found if r[0] == path)
        assert [r[1] for r in own] == list(range(1, len(own) + 1)) and len(own) == len(re.findall(r"^ *\},?\s*$|^\{.*\}$", body, re.MULTILINE))
        try:
            intact += [path] * isinstance(json.loads(body), list)
        except ValueError:
            pass
    assert_same_rows([(r[0], *r[2:]) for r in found if r[0] in intact], [r for r in rows_of_spark(J.json_feed_scan(spark, odd)) if r[0] in intact])
