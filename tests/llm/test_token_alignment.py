"""Aligned tokens against a plain set of shared ends, over small texts."""

import hashlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from feedmerge.llm.token_alignment import Tokenizers, align_tokens, aligned_batch, pair_counts, read_vocabularies, with_pair_counts
from tests.llm.rows import SCHEMA, documents, odd_texts

TEXTS = [*odd_texts(), "▁ is not a space", "<|endoftext|> <s> are plain", " led by two  spaces \n\n", "a" * 9000, "日本語のテキスト é é \U0001f600", " " * 5000]


def grouped(a, b, a_bytes, b_bytes):
    """Groups as (ids of A, ids of B), from the set of ends that both sides have."""
    a_ends, b_ends = list(accumulate(a_bytes[i] for i in a)), list(accumulate(b_bytes[i] for i in b))
    cuts = sorted({*a_ends} & {*b_ends})
    groups = [([], []) for _ in cuts]
    for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
        for i, end in zip(ids, ends, strict=True):
            groups[bisect_left(cuts, end)][side].append(i)
    return groups


@pytest.mark.parametrize("frequent", [0, 40, 1_000_000])
def test_alignment_matches_brute_force(spark, frequent):
    ranks, pieces = read_vocabularies()
    tokenizers = Tokenizers(ranks, pieces)
    lengths = [[len(x) for x in side] for side in (tokenizers.a_bytes, tokenizers.b_bytes)]
    want, links = {}, {}
    for i, text in enumerate(TEXTS):
        a, b = tokenizers.ids([text or ""])[0]
        groups = grouped(a, b, *lengths)
        links[i] = Counter((x, y) for group in groups for x in group[0] for y in group[1])
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want[i] = [len(a), len(b), len(groups), links[i].total(), hashlib.sha256(spelled.encode()).hexdigest() if groups else ""]
    counts, most = Counter(pair for found in links.values() for pair in found), Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for i, found in links.items():
        want[i] += [sum(n for pair, n in found.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in found.items())]
    aligned = align_tokens(documents(spark, TEXTS).repartition(3), ranks, pieces)
    got = with_pair_counts(aligned, pair_counts(aligned, len(tokenizers.b_bytes)), frequent).collect()
    assert {doc_id: list(values) for doc_id, *values in got} == want
    assert want[5] == want[TEXTS.index("▁ is not a space")] == [0, 0, 0, 0, "", 0, 0]


def test_texts_whose_tokens_never_meet_form_one_group():
    size = np.array([0, 1, 2])
    tokens = [([1] + [2] * 5000 + [1], [2] * 5001), ([], []), ([1, 1], [2])]
    (wide, none, small) = aligned_batch(tokens, size, size)
    assert wide[:4] == (5002, 5001, 1, 5002 * 5001) and none[:4] == (0, 0, 0, 0) and small[:4] == (2, 1, 1, 2)
    assert np.frombuffer(wide[5], "<u4").tolist() == [5, 8] and np.frombuffer(wide[6], "<u4").tolist() == [2 * 5001, 5000 * 5001]
    assert small[4] == hashlib.sha256(b"1,1|2").hexdigest()


def test_no_documents_and_repeated_rows(spark):
    ranks, pieces = read_vocabularies()
    aligned = align_tokens(spark.createDataFrame([], SCHEMA), ranks, pieces)
    assert with_pair_counts(aligned, pair_counts(aligned, 32_000)).count() == 0
    rows = documents(spark, ["the cat sat", "the dog"])
    aligned = align_tokens(rows.union(rows), ranks, pieces)
    got = sorted(map(tuple, with_pair_counts(aligned, pair_counts(aligned, 32_000)).collect()))
    assert len(got) == 4 and got[0] == got[1] and got[2] == got[3]
