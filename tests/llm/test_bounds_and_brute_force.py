"""Scans against plain patterns on random strings, and limits that must hold whatever the rows are."""

import re
from collections import Counter
from random import Random

import numpy as np

from pyspark.sql import GroupedData

from feedmerge.llm import components, near_duplicates, secret_scan
from feedmerge.llm.labelled import labelled_sample
from feedmerge.llm.metric_tree import MetricTree
from feedmerge.llm.near_duplicates import near_duplicate_groups
from feedmerge.llm.personal_data import pattern_matches
from feedmerge.llm.substring_dedup import repeated_windows
from tests.llm.rows import WORD, documents, prose

SECRETS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(text):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits(text)[::-1])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}


def plain(text, patterns):
    return sorted((*m.span(), kind) for kind, (pattern, keep) in patterns.items() for m in re.finditer(pattern, text) if keep(m))


def test_pattern_spans_match_plain_patterns():
    # Random strings of fragments that matches are made of, none of them real.
    random = Random(5)
    secret = ["password", "PassWD", "api_key", "token", "secret", '"', " ", "=", ":", "AKIA", "ABCDEFGH12", "0a1b2c3d", "ff", "-", "_", "x.y", "G", "\n"]
    personal = ["1", "23", "4111 1111", "-", " ", ".", "255", "256", "10.0", "+", "(", ")", "@", "a", "b.c", "%", "x-y", "0", "00", "\n"]
    for _ in range(20_000):
        text = "".join(random.choices(secret, k=12))
        assert sorted(secret_scan.find_secrets(text.encode())[0]) == plain(text, SECRETS), text
        text = "".join(random.choices(personal, k=14))
        assert sorted(pattern_matches(text.encode())) == plain(text, PERSONAL), text


def test_texts_full_of_key_beginnings_take_linear_time(monkeypatch):
    # Made-up beginnings of keys that never go on; the work is counted in decoded characters.
    seen, decode = [], secret_scan.decoded
    monkeypatch.setattr(secret_scan, "decoded", lambda text: seen.append(len(text)) or decode(text))
    openssh = b"b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAEbm9uZQAAAAAAAAABAAAz"
    for head in (openssh, openssh[:44] + b"P///", b"MIM/////AgEA" + b"A" * 40, b"MIIg//8CAQAA" + b"A" * 40):
        work = []
        for times in (2000, 4000):
            seen.clear()
            secret_scan.encoded_keys(b"\n".join([head] * times))
            work.append(sum(seen))
        assert work[1] < 2.2 * work[0], head


def test_a_label_on_many_rows_gives_one(spark):
    docs = documents(spark, ["a", "b", "c"])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (2, 0)], "doc_id long, toxic int")
    many = docs.union(documents(spark, ["x", "y"]).crossJoin(spark.range(500)).drop("id"))
    assert labelled_sample(many, labels, "toxic", 2).count() == 2
    assert sorted(map(tuple, labelled_sample(many, labels, "toxic", 9).collect())) == [(0, "x", 1), (1, "y", 0), (2, "c", 1)]


def _largest_group(df, keys):
    """The most rows that one group function of ``df``'s plan gets."""
    return max((r["count"] for r in df.groupBy(*keys).count().collect()), default=0)


def test_equal_rows_spread_over_blocks_and_meet_once(spark, monkeypatch):
    # One made-up text repeated in full 2,000 times, without ids, beside near copies of it.
    text = prose(60, 1)
    rows = [(None, text)] * 2000 + [(i, text + f" end{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sizes, apply = [], GroupedData.applyInArrow

    def watched(self, function, schema):
        name = function.__name__
        if name in ("ask_anchors", "verify"):
            keys = ["block"] if name == "ask_anchors" else ["band", "value", "one", "two"]
            sizes.append(_largest_group(self._df, keys))
        return apply(self, function, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", watched)
    found = repeated_windows(docs, block_bytes=40_000)
    assert found.where("n_removed >= 60").count() == 2005 and sizes[0] < 2005 / 5
    classes = near_duplicate_groups(docs)
    assert {(r.class_id, r.n_links) for r in classes.collect()} == {(0, 2004)} and sizes[1] == 6


def test_tree_search_with_large_components():
    random = np.random.default_rng(1)
    for size in (1, 1e5):
        vectors = np.floor(random.normal(size=(3000, 8)) * 64 * size)
        vectors[100:200] = vectors[:100]
        ids = random.permutation(3000)
        found = MetricTree(vectors, ids).search(vectors[:50], ids[:50], 20)
        for query, (near, scores) in enumerate(found):
            want = vectors @ vectors[query]
            order = [i for i in np.lexsort((ids, -want)) if i != query][:20]
            assert near.tolist() == ids[order].tolist() and scores.tolist() == want[order].tolist()


def test_near_duplicates_of_a_whole_table(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    grams, holders = {}, {}
    for row in rows:
        words = re.findall(WORD, row.text or "")
        grams[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {None}
        for gram in grams[row.doc_id]:
            holders.setdefault(gram, []).append(row.doc_id)
    links = dict.fromkeys(grams, 0)
    for one, held in grams.items():
        common = Counter(other for gram in held for other in holders[gram] if other != one)
        links[one] = sum(n >= 0.8 * (len(held) + len(grams[other]) - n) for other, n in common.items())
    got = {r.doc_id: r.n_links for r in near_duplicate_groups(docs).collect()}
    assert got.keys() == links.keys() and all(got[i] <= links[i] for i in links)
    assert sum(got.values()) >= 0.995 * sum(links.values()) > 0


def test_near_duplicates_in_several_tiles_and_a_chain(spark, monkeypatch):
    # Made-up near copies, more than a tile holds, and a chain in which only neighbours are alike.
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    common, long = prose(100, 1), prose(400, 2).split()
    texts = [f"{common} end{i}" for i in range(80)] + [" ".join(long[i * 10 : i * 10 + 200]) for i in range(20)]
    sizes, apply = [], GroupedData.applyInArrow

    def watched(self, function, schema):
        sizes.append(_largest_group(self._df, ["band", "value", "one", "two"]))
        return apply(self, function, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", watched)
    found = near_duplicate_groups(documents(spark, texts), recall=0.99999)
    chain = [(80, sum(0 < abs(i - j) <= 2 for j in range(20))) for i in range(20)]
    assert [(r.class_id, r.n_links) for r in found.orderBy("doc_id").collect()] == [(0, 79)] * 80 + chain
    assert sizes[0] <= 64


def test_near_duplicates_gather_no_table_on_the_driver(spark, monkeypatch):
    joined = []
    stored = near_duplicates.stored
    for module in (near_duplicates, components):
        monkeypatch.setattr(module, "stored", lambda df, name: joined.append(df) or stored(df, name))
    joined.append(near_duplicate_groups(documents(spark, ["a b c d e f g"] * 3 + ["a b c d e f g h", "another text", None])))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in joined]
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
