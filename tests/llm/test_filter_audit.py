"""The filter audit against applying the filters in every order, over small documents made up for the test."""

import re
from collections import Counter
from itertools import permutations
from math import factorial

import pytest

from feedmerge.llm.filter_audit import audit, failure_counts, rank_intervals
from tests.llm.rows import WORD, prose

SCHEMA = "doc_id long, text string, lang string, mask int, digest string"
LONG = prose(150, 1)
TEXTS = [LONG, LONG, LONG.upper(), LONG + " #", "same " * 120, "SAME " * 120 + "&", "few words", "FEW WORDS |", None, "", " \n\t", LONG, prose(99, 2), prose(100, 3), "é\x85ü " * 60, LONG]
LANGS = ["en", "de", None, "", "en"]


def failures(rows):
    """The failed filters of each row, as letters."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
        }
        out.append({f for f, failing in failed.items() if failing})
    return out


@pytest.mark.parametrize("repeats", [1, 2])
def test_audit_matches_applying_filters_in_every_order(spark, repeats):
    rows = [(i, text, LANGS[i % len(LANGS)]) for i, text in enumerate(TEXTS)] * repeats
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)] + [(4, 1, None), (None, 1, 1), (99, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed, want, removed_by = failures(rows), [], Counter()
    for part in {lang or "" for _, _, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, failed, strict=True) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[part, name] += len(gone)
                failing, alone = sum(name in f for _, f in own), sum(f == {name} for _, f in own)
                want.append((part, order, step, len(left), len(gone), failing - len(gone), alone, sum(i in good for i in gone), sum(i in toxic for i in gone)))
    want = sorted((*row, removed_by[row[0], row[1][row[2] - 1]]) for row in want)
    documents = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)
    got = audit(failure_counts(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert sorted(map(tuple, got.collect())) == want


def test_intervals_cover_each_order_once_for_every_set_of_failures():
    orders = list(permutations(range(4)))
    found = Counter((mask, rank, step) for mask, step, start, stop in rank_intervals("ABCD") for rank in range(start, stop))
    assert len(orders) == factorial(4) and set(found.values()) == {1}
    assert set(found) == {(m, r, next(s for s, f in enumerate(o, 1) if m >> f & 1)) for m in range(1, 16) for r, o in enumerate(orders)}


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(failure_counts(spark.createDataFrame([], SCHEMA), labels)).count() == 0
