"""Differences between sources against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lendlake.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(sources.values(), Counter())
        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (n + 5 * len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def test_sources_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BYTES", 3000)
    monkeypatch.setattr(divergence, "CELLS", 100)
    random.seed(3)
    letters = "abcDEéß漢"
    vocabulary = ["".join(random.choices(letters, k=k)) for k in [1, 2, 3, 4, 7, 8, 9, 12, 15, 16, 17, 20, 31, 33, 70] for _ in range(4)]
    text = lambda n: "".join(random.choice(vocabulary[: random.randint(3, 60)]) + random.choice([" ", "1", "-", "\n"]) for _ in range(n))
    rows = [(random.choice(["en", "de", None]), random.choice(["a", "b", "c", None, "é"]), text(random.randint(0, 40))) for _ in range(200)]
    rows += [("en", "silent", None), ("en", "silent", ""), ("fr", "x", "rare"), ("fr", "y", "12"), ("it", "only", "one " * 50), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, p int, blocks int").repartition(3)
    for least, top in ((5, 50), (1, 3)):
        got = [tuple(r) for r in divergence.audit_sources(docs, least_documents=least, top=top).collect()]
        want = brute_force(rows, least, top)
        assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_words_are_ordered_digit_by_digit():
    low, high = np.random.default_rng(1).integers(0, 2**63, (2, 500), dtype=np.uint64) >> np.uint64(40)
    assert (divergence.ordered([low, high]) == np.lexsort((low, high))).all()


def test_no_documents(spark, no_docs):
    assert divergence.audit_sources(no_docs).count() == 0
