"""Filters on held-out labels, scans against plain patterns, searches against brute force."""

import base64
import hashlib
import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmerge.llm.char_tagger import CharTagger
from feedmerge.llm.metric_tree import exact_neighbours, top_inner_products
from feedmerge.llm.multi_index import cell_products, near_embeddings
from feedmerge.llm.personal_data import find_personal_data, pattern_matches, redacted, train_tagger, with_personal_data
from feedmerge.llm.quality import quality_filter
from feedmerge.llm.secret_scan import find_secrets, with_secrets
from feedmerge.llm.toxicity import with_toxicity
from feedmerge.llm.trees import isotonic
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


@pytest.fixture(scope="module")
def sf1(sf01):
    return sf01.replace("sf0.01", "sf0.1")


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_quality_filter_keeps_good_documents(spark, sf1):
    labels = table(spark, sf1, "labels")
    seen, unseen = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    found = quality_filter(table(spark, sf1, "documents"), seen).join(unseen, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in found.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_toxicity_on_unseen_labels(spark, sf1):
    labels = table(spark, sf1, "labels")
    found = with_toxicity(table(spark, sf1, "documents"), labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert found.score.between(0, 1).all()
    assert found[found.toxic == 1].predicted.mean() > 0.8 and found[found.toxic == 0].predicted.mean() < 0.02


def test_toxic_words_are_learned_from_few_labels(spark):
    # Made-up words stand for insults in a language without a word list; the other texts get words of the same length.
    docs = documents(spark, [prose(40, i) + (" zorbak vremlit" if i % 8 == 0 else " frolim kantrup") for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    found = with_toxicity(docs, labels.where("doc_id < 240")).where("doc_id >= 240").toPandas()
    assert (found.predicted == (found.doc_id % 8 == 0)).mean() > 0.95


def test_isotonic_curve_rises():
    scores, chances = isotonic(np.array([3.0, 1, 2, 4]), np.array([0.0, 0, 1, 1]))
    assert (np.diff(scores) > 0).all() and (np.diff(chances) >= 0).all() and len(scores) == 3


def test_tagger_gradients():
    tagger = CharTagger(3, hidden=4, embedding=3)
    windows, tags = (np.random.default_rng(s).integers(0, n, (5, 7)) for s, n in ((1, 129), (2, 3)))

    def loss():
        scores, moves = tagger._run(windows)[2].astype(float), tagger.weights["moves"]
        ahead = scores[0]
        for score in scores[1:]:
            ahead = np.log(np.exp(ahead[:, :, None] + moves).sum(1)) + score
        own = scores[np.arange(7)[:, None], np.arange(5), tags.T].sum(0) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
        return (np.log(np.exp(ahead).sum(1)) - own).mean()

    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    for name, gradient in tagger.gradients(windows, tags).items():
        weight, at = tagger.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, sides = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = old + step
            sides.append(loss())
        weight[at] = old
        assert abs((sides[0] - sides[1]) / 2e-3 - gradient[at]) < 1e-3


def test_personal_data(spark):
    # Made-up addresses and numbers for the test.
    text = "é a.b@c.d.%x@e.f, 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111-1111 1111 +1 (555) 010-9999 x@y +12"
    found = [(text.encode()[a:b].decode(), k) for a, b, k in pattern_matches(text.encode())]
    assert found == [("a.b@c.d", "email"), (".%x@e.f", "email"), ("1.2.3.4", "ip"), ("5.6.7.8", "ip"), ("4111 1111-1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    docs = documents(spark, [text, *odd_texts()])
    row = with_personal_data(docs).where("doc_id = 0").first().personal
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 2, 1, 1) and row.spans.startswith("email:2:9,email:9:16,ip:18:25")
    texts = {r.doc_id: r.text for r in docs.withColumn("text", redacted(F.col("text"), train_tagger(docs))).collect()}
    assert texts[0].startswith("é <email><email>, <ip>.<ip>") and "4111" not in texts[0]
    assert [texts[i + 1] for i in (5, 6, 7, 8)] == [None, "", " \n ", "one two"]


def test_tagged_values_beside_pattern_matches_are_kept():
    class Tagger:
        def tag(self, windows):
            return np.where(np.isin(windows, list(b"0123456789+-. ")), 4, 0)

    # A made-up number and address for the test.
    text = b"call +1 555 010 9999 10.20.30.40 now"
    assert find_personal_data([text], Tagger()) == [([(21, 32, "ip")], [(5, 20, "phone")])]


def test_secrets_are_confirmed_by_structure(spark):
    # Made-up credentials for the test.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'someone'})}.{'A' * 43}"
    integer = lambda n: bytes([2, n]) + b"\x11" * n
    inner = b"\x02\x01\x00" + b"".join(integer(20) for _ in range(8))
    key = b"\x30\x81" + bytes([len(inner)]) + inner
    for good, kind in ((token, "signed_token"), (base64.b64encode(key).decode(), "key"), (key.hex(), "key")):
        assert [s[2] for s in find_secrets(f"x {good} y".encode())[1]] == [kind]
    assert find_secrets(f"{part({'typ': 'x'})}.{part({'a': 1})}.{'A' * 43} {base64.b64encode(key[:-1]).decode()}".encode())[1] == []
    text = 'é password:token: abcdefghijklmnop API_KEY = "0123456789ab" AKIAABCDEFGHIJKLMN'
    row = with_secrets(documents(spark, [text, *odd_texts()])).where("doc_id = 0").first().secrets
    want = f"assign:{text.index('API')}:{text.index(chr(34) + ' AKIA')},access:{text.index('AKIA')}:{len(text)}"
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (1, 1, 0, want)
    assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest()


@pytest.mark.parametrize("after", ["\n-----END PRIVATE KEY-----\n", "\r\n-----END PRIVATE KEY-----", "\nplain words follow", "\nword", " y", ""])
def test_armoured_keys_end_where_their_length_says(after):
    # Made-up keys for the test: Ed25519 and P-256 in PKCS#8 need no padding, the others one or two signs.
    item = lambda tag, *parts: bytes([tag, *([0x81] if len(b"".join(parts)) > 127 else []), len(b"".join(parts))]) + b"".join(parts)
    field = lambda value: len(value).to_bytes(4, "big") + value
    number, algorithm = item(2, b"\0"), item(0x30, item(6, b"\x2b\x65\x70"))
    ed25519 = item(0x30, number, algorithm, item(4, item(4, b"\x11" * 32)))
    curve = item(0x30, item(6, b"\x2a\x86\x48\xce\x3d\x02\x01"), item(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07"))
    p256 = item(0x30, number, curve, item(4, item(0x30, item(2, b"\1"), item(4, b"\x22" * 32), item(0xA1, item(3, b"\0\4" + b"\x33" * 64)))))
    rsa = [item(0x30, number, *(item(2, b"\x11" * 12) for _ in range(7)), item(2, b"\x11" * n)) for n in (12, 13, 14)]
    openssh = [b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"\x11" * 51) + field(b"\x22" * n) for n in (136, 137, 138)]
    assert (len(ed25519), len(p256)) == (48, 138) and {len(k) % 3 for k in rsa} == {len(k) % 3 for k in openssh} == {0, 1, 2}
    for key in (ed25519, p256, *rsa, *openssh):
        encoded = base64.b64encode(key).decode()
        lines = ("\r\n" if "\r" in after else "\n").join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
        head = "-----BEGIN PRIVATE KEY-----\n"
        assert find_secrets(f"{head}{lines}{after}".encode())[1] == [(len(head), len(head + lines), "key")]


def brute(ids, vectors, query, k=20):
    others = ids != ids[query]
    scores = vectors[others] @ vectors[query]
    order = np.lexsort((ids[others], -scores))[:k]
    return ids[others][order].tolist(), scores[order].tolist()


def test_only_visited_cells_are_scored():
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self) * other.shape[1])
            return np.asarray(self) @ other

    queries, rows = np.array([[1.0, 0], [0, 1]]), np.arange(10.0).reshape(5, 2)
    found = cell_products(queries.view(Counted), rows, np.array([0, 0, 2, 3, 3]), np.array([[True, True, False, False], [True, False, True, False]]))
    none = -np.inf
    assert found.tolist() == [[0, 2, none, none, none], [1, 3, 5, none, none]] and sum(scored) == 5


def test_searches_match_brute_force(spark, sf1):
    rows = table(spark, sf1, "embeddings").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    exact, near = (f(spark, sf1).toPandas().sort_values("rank").groupby("query_id") for f in (exact_neighbours, near_embeddings))
    recall = []
    for query in np.flatnonzero(ids % 20 == 0):
        found = exact.get_group(ids[query])
        assert (found.vec_id.tolist(), found.score.tolist()) == brute(ids, np.floor(vectors * 64), query)
        recall.append(len(set(near.get_group(ids[query]).vec_id) & set(brute(ids, vectors, query)[0])) / 20)
    assert np.mean(recall) >= 0.9


def test_searches_with_odd_vectors(spark):
    from feedmerge.llm.vectors import usable

    rows = [(i, [1.0, float(i % 3)]) for i in range(700)] + [(0, [1.0, 0.0]), (None, [1.0, 1.0]), (800, None), (801, [1.0, None]), (802, [float("nan"), 1.0]), (820, [2.0]), (821, [])]
    vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = top_inner_products(vectors, every=20, k=3, part=200).where("query_id in (0, 20, 820)").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (20, 1, 2, 5.0), (20, 2, 5, 5.0), (20, 3, 8, 5.0)]


def test_empty_tables_and_missing_labels(spark):
    none, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(spark, odd_texts())
    assert quality_filter(none, labels).count() == with_toxicity(none, labels).count() == with_secrets(none).count() == with_personal_data(none).count() == 0
    assert quality_filter(docs, labels).where("kept").count() == docs.count() == with_toxicity(docs, labels).where("score = 0").count()
