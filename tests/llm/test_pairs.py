"""Repeats and near duplicates against brute-force versions."""

from __future__ import annotations

import random

from lendlake.llm import near_duplicates, repeats
from tests.llm.conftest import WORD

LAST = 1 << 62


def order(i):
    return LAST if i is None else i


def test_repeats_match_brute_force(docs, no_docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words, key=order):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), order(i))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < order(i) for j in range(13)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), left)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_near_duplicates_match_brute_force(docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)  # so that the group of near copies is compared in several blocks
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    group = {i: {i} for i in sets}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), min((x for x in group[i] if x is not None), default=None)) for i in sets}
    assert len(group[60]) > 10
    assert near_duplicates.link_near_duplicates(no_docs).count() == 0


def test_chained_texts_are_compared_with_their_neighbours_only(spark):
    identity = random.Random(1).sample(range(1 << 60), 3000)
    chain = spark.createDataFrame([(identity[k], [k, k + 1, -k - 10_000, -k - 10_001]) for k in range(3000)], "set_id bigint, keys array<bigint>")
    groups = near_duplicates.groups_to_compare(chain)
    assert groups.count() == 2 * 2999 and groups.filter("number <> 2").isEmpty()
    copies = spark.createDataFrame([(k, [j for j in range(30) if j != k % 30]) for k in range(300)], "set_id bigint, keys array<bigint>")
    assert {(r["number"], r["count"]) for r in near_duplicates.groups_to_compare(copies).groupBy("class", "number").count().collect()} == {(300, 300)}
