"""Phrases against counts by plain Python dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from skiplens.llm.collocations import collocations


def plain_phrases(docs: list[tuple[str | None, str | None]], top: int, least: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        rows = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("range_bytes, top", [(1 << 30, 2000), (3000, 40)])
def test_phrases_equal_plain_counts(spark, range_bytes, top):
    pick = random.Random(5)
    words = ["The", "the", "of", "dog-house", "ÉTÉ", "été", "a.b", "x,", "new", "york", "city", " ", "end!\n", "tab\t"]
    docs = [(" ".join(pick.choices(words, range(len(words), 0, -1), k=pick.choice([0, 3, 40]))), pick.choice(["en", "fr", None])) for _ in range(300)]
    docs += [("new york city hall opens", "en")] * 50 + [(None, "en"), ("", None), ("the " * 9000, "en")]
    table = spark.createDataFrame([(*d, i, "x") for i, d in enumerate(docs)], "text string, lang string, n long, key string").repartition(5)
    rows = collocations(table, top, least=5, range_bytes=range_bytes).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows) > 40 and found == plain_phrases(docs, top, 5)


def test_given_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    plain = plain_phrases([(r.text, r.lang) for r in docs.select("text", "lang").collect()], 2000, 30)
    assert {tuple(r) for r in collocations(docs, range_bytes=1 << 19).collect()} == plain


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0
