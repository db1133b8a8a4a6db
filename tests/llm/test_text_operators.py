"""Deduplication, joins, mixing and packing against brute force on small rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmerge.llm.components import connected_components
from feedmerge.llm.mixing import document_mix, least_cost_flow, mixed_documents, weighted_quotas
from feedmerge.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from feedmerge.llm.packing import pack_examples, packed_documents, read_tokenizer
from feedmerge.llm.substring_dedup import COVERS, repeated_windows
from tests.llm.rows import SCHEMA, WORD, documents, odd_texts


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [4, 12, 35])
def test_repeated_windows_match_brute_force(spark, length):
    texts = odd_texts()
    split = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    want = []
    for i, words in enumerate(split):
        gone = set()
        for at in range(len(words) - length + 1):
            if seen[tuple(words[at : at + length])] > 1:
                gone.update(range(at, at + length))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    got = repeated_windows(documents(spark, texts), length, block_bytes=20_000).collect()
    assert sorted(tuple(r) for r in got) == want


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (re.findall(WORD, t or "") for t in texts)]
    same = lambda i, j: (texts[i] or "") == (texts[j] or "") or (grams[i] & grams[j] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]))
    links = {i: [j for j in range(len(texts)) if j != i and same(i, j)] for i in range(len(texts))}
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: (min([i, *links[i]]), len(links[i])) for i in links}
    docs = documents(spark, texts)
    kept = one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in got.values()})


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(60)}}


def test_quotas_and_flow():
    quotas = weighted_quotas({"b": 10, "a": 100, None: 100})
    assert quotas["b"] == 30 and abs(quotas["a"] - 45) < 1e-9 and abs(quotas[None] - 135) < 1e-9
    assert least_cost_flow({"x": (10, ["a", "b"]), "y": (10, ["b"])}, {"a": 15, "b": 15}, 3) == {"x": 20, "y": 10}
    assert least_cost_flow({"x": (10, ["a"])}, {"a": 99}, 3) == {"x": 30}


def test_mix_meets_its_targets(spark, odd):
    rows = document_mix(spark, odd).collect()
    by = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by[(r.source_size, r.target)] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in by.items())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, document_mix(spark, odd).collect()), key=str)


def test_mixed_documents_repeat_whole_texts(spark):
    docs = documents(spark, odd_texts())
    mixed = mixed_documents(docs, F.array("source"))
    assert mixed.columns == docs.columns
    count = lambda text: len(re.findall(WORD, text or ""))
    sizes, largest, got = Counter(), Counter(), Counter()
    for r in docs.collect():
        sizes[r.source] += count(r.text)
        largest[r.source] = max(largest[r.source], count(r.text))
    for r in mixed.collect():
        assert r.text == odd_texts()[r.doc_id]
        got[r.source] += count(r.text)
    assert all(abs(got[s] - target) <= largest[s] / 2 + 1 for s, target in weighted_quotas(sizes).items())


def test_packing_keeps_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_tokenizer())
    docs = documents(spark, odd_texts())
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_examples(docs, read_tokenizer(), length=64, max_segments=3).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts()):
        assert sum((ids for _, ids in sorted(pieces[i].items())), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and len(own) <= 3
        size = sum(n for _, n in own)
        assert size <= 64 and size & (size - 1) == 0
    first = packed_documents(spark, odd).where("start = 0 and length = doc_tokens").first()
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").where(F.col("doc_id").eqNullSafe(first.doc_id)).collect()]
    sums = [zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for t in texts]
    assert first.ids_crc32 in sums


def test_prompts_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "b c d", "a a"), (2, "b", "a " * 30)], "doc_id long, text string, prompt string")
    found = pack_examples(rows, read_tokenizer(), length=16, max_loss=3).collect()
    assert sum(r.loss_tokens for r in found) == 4 + 2 and sum(r.length for r in found) == 6 + 32
    loss = Counter()
    for r in found:
        loss[r.sequence_id] += r.loss_tokens
    assert max(loss.values()) <= 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_windows(none).count() == near_duplicate_groups(none).count() == one_of_each_group(none).count() == 0
    assert mixed_documents(none, F.array("source")).count() == pack_examples(none, read_tokenizer()).count() == 0
