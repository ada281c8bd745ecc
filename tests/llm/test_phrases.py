"""Phrases against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter

from lendlake.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, max_words, least, top, percent):
    words, grams = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            grams.update((lang or "und", *found[i : i + m]) for m in range(1, max_words + 1) for i in range(len(found) - m + 1))
    candidates = {g for g, a in grams.items() if len(g) > 2 and a >= least}
    gone = {(g[0], *g[i : i + m]) for g in candidates for m in range(2, len(g) - 1) for i in range(1, len(g) - m + 1)
            if 100 * grams[g] >= percent * grams[g[0], *g[i : i + m]]}
    out = []
    for g in candidates - gone:
        a = grams[g]
        score, _, left, right = min((1_000_000 * a * a // (l * r), k, l, r) for k in range(2, len(g))
                                    for l, r in [(grams[g[:k]], grams[g[0], *g[k:]])])
        out.append((g[0], -score, -a, " ".join(g[1:]).encode(), left, right, words[g[0]]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def made_up_rows():
    """Random text over few words, so that phrases repeat, with odd blanks, case, marks and missing values."""
    random.seed(9)
    parts = ["the", "The", "of", "é", "ÉT", "ab", "b", "new york city", "new  york\tcity", "x y", "\x0bq", "q\xa0r", "-"]
    text = lambda n: "".join(random.choice(parts) + random.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r"]) for _ in range(n))
    rows = [(random.choice(["en", "en", "de", None, "und"]), text(random.randint(0, 60))) for _ in range(120)]
    return rows + [("en", None), ("en", ""), ("fr", " \t"), ("it", "new york city"), ("en", text(4000))] + [("en", rows[0][1])] * 3


def test_phrases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    monkeypatch.setattr(phrases.exchange, "LEAST_GROUP", 20)
    rows = made_up_rows()
    docs = spark.createDataFrame([(None if i % 3 else i, *r, 1) for i, r in enumerate(rows)], "doc_id bigint, lang string, text string, _group int").repartition(3)
    for max_words, least, top in ((3, 10, 2000), (5, 4, 7), (2, 2, 50)):
        got = [tuple(r) for r in phrases.mine_phrases(docs, max_words=max_words, least=least, top=top).orderBy("lang", "rank").collect()]
        want = brute_force(rows, max_words, least, top, 50)
        assert got == want and len(want) > 10


def test_large_counts_are_exact():
    count, parts = phrases.np.array([3_037_000_500]), phrases.np.array([[3_037_000_501]])
    assert phrases.lowest_score(count, parts, parts)[0][0] == 999_999


def test_no_documents(spark, no_docs):
    assert phrases.mine_phrases(no_docs).count() == 0
