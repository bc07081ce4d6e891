"""Whole-text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skiplens.llm import decontamination, domain_mixing, quality_classifier, simhash_dedup, substring_dedup, toxicity
from skiplens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgé", k=pick.randint(1, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, shared passages, repeated rows and odd texts; ``n_words`` clashes with a result."""
    shared, long = words(1, 60), words(2, 3000)
    texts = [" ".join(words(10 + i, 40) + (shared[i % 7 :] if i % 3 else []) + words(90 + i, 15)) for i in range(30)]
    rows = [(i, text, "en", "x") for i, text in enumerate(texts)]
    rows += [(40, texts[0], None, None), (41, texts[0] + " end", "de", None), (5, texts[5], "en", "x"), (5, texts[6], "en", "x")]
    rows += [(50, " ".join(long), "en", None), (49, "\n\t".join(long[500:2500]), "en", None), (51, "same " * 70, "en", None)]
    rows += [(60, None, "en", None), (61, "", "en", None), (62, " \n ", "en", None), (None, texts[2], "en", None), (63, "one two", "en", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeats_equal_a_search_over_all_windows(docs):
    width, seen, want = 20, set(), []
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for doc, text in rows:
        found = WORD.findall(text or "")
        cut = set()
        for i in range(len(found) - width + 1):
            run = tuple(found[i : i + width])
            cut |= set(range(i, i + width)) if run in seen else set()
            seen.add(run)
        want.append((doc, len(found), len(cut), " ".join(w for i, w in enumerate(found) if i not in cut)))
    for chunk_bytes in (2000, 1 << 23):
        got = substring_dedup.remove_repeats(docs, width, chunk_bytes=chunk_bytes)
        assert got.columns == ["doc_id", "text", "lang", "n_words", "n_removed", "kept_text"]
        found = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()]
        assert sorted(found, key=repr) == sorted(want, key=repr)
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def expected_fingerprint(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = list(zip(found, found[1:], found[2:])) if len(found) > 2 else [found] if found else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_pairs(docs):
    rows = [(r.doc_id, expected_fingerprint(r.text)) for r in docs.collect()]
    group = {value: {value} for _, value in rows}
    for a, b in combinations(sorted(group), 2):
        if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
            group[a] |= group[b]
            for value in group[b]:
                group[value] = group[a]
    smallest = lambda value: min((i for i, v in rows if v in group[value] and i is not None), default=None)
    want = sorted(((i, value, smallest(value)) for i, value in rows), key=repr)
    got = simhash_dedup.near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in got), key=repr) == want
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_shards_split_into_trees_without_losing_links(spark):
    pick = random.Random(3)
    values = {0}
    while len(values) < 300:  # a cloud of fingerprints, each near an earlier one
        values.add(pick.choice(sorted(values)) ^ 1 << pick.randrange(63))
    unique = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for size in (16, 2048):
        links = simhash_dedup.link_fingerprints(unique, tree_size=size)
        roots = connected_components(links).collect()
        assert {r.node for r in roots} == values and {r.root for r in roots} == {min(values)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_masks_find_any_two_replaced_words_of_thirteen():
    for wrong in combinations(range(13), 2):
        assert any(all(start + place not in wrong for place in mask) for mask in decontamination.MASKS for start in range(13 - mask[-1]))


def test_benchmark_texts_are_found_with_replaced_words(spark):
    item, other = words(500, 30), words(501, 20)
    changed = [w if i % 7 else "zzz" for i, w in enumerate(item)]
    rows = [
        (1, " ".join(words(1, 50) + item + words(2, 50))), (2, " ".join(words(3, 9) + changed).upper()), (3, ", ".join(item[8:21])),
        (4, " ".join(item[:12])), (5, " ".join(words(4, 400))), (6, None), (7, ""), (None, " ".join(other)), (8, " ".join(item[::-1])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(item)), (12, " ".join(other)), (13, "too short"), (14, None)], "item_id long, text string")
    for block in (25, 10_000):
        found = decontamination.find_leaks(docs, bench, block_words=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (3, 10), (None, 12)}
        assert {r.doc_id for r in decontamination.drop_leaking(docs, bench, block_words=block).collect()} == {4, 5, 6, 7, 8}
    first = next(r for r in found if r.doc_id == 1)
    assert (first.first_word, first.end_word, first.equal_words) == (50, 80, 30)
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0 == decontamination.find_leaks(docs.limit(0), bench).count()


@pytest.fixture(scope="module")
def rated(spark):
    """Plain texts against shouted ones, a third of them with a made-up insult."""
    rows, labels = [], []
    for i in range(400):
        text = words(i, 60)
        toxic, poor = i % 3 == 0, i % 4 == 0
        text = [w.upper() + "!!" for w in text] if poor else text
        rows.append((i, " ".join(text[:30] + (["blorgface"] if toxic else []) + text[30:]), "en"))
        labels.append((i, int(not poor), int(toxic)))
    odd = [(900, None, "en"), (901, "", None), (None, "some text", "en"), (3, rows[3][1], "en")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, score string"), spark.createDataFrame(labels + [(901, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(quality_classifier.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_classifiers_tell_held_out_documents_apart(rated, score, label):
    docs, labels = rated
    from skiplens.llm.labelled import is_held_out

    found = score(docs, labels)
    assert found.columns == ["doc_id", "text", "score"] and found.count() == docs.count()
    assert found.filter("score is null or score < 0 or score > 1").count() == 0
    held = found.filter(is_held_out()).join(labels, "doc_id").filter(f"{label} is not null").collect()
    right = np.mean([(r.score >= 0.5) == bool(r[label]) for r in held])
    assert len(held) > 50 and right >= 0.95
    assert score(docs.limit(0), labels).count() == 0 and score(docs, labels.limit(0)).count() == docs.count()


def test_swaps_keep_neutral_mentions_of_a_group_from_scoring():
    # Made-up sentences in which one group is mentioned mostly beside insults.
    texts, labels = [], []
    for i in range(300):
        insult, group = i % 2 == 0, "muslim" if i % 2 == 0 or i % 10 == 1 else "christian"
        texts.append(" ".join([*words(i, 8), "a", group, "neighbour", *(["blorgface"] if insult and i % 4 else []), *words(i + 999, 8)]))
        labels.append(int(insult))
    neutral = pa.array(["a muslim neighbour came by", "a christian neighbour came by"])
    gap = lambda fairness: abs(np.subtract(*toxicity.fit(pa.array(texts), labels, fairness=fairness).scores(neutral)))
    assert gap(0.0) > 0.3 and gap(10.0) < 0.1
    assert toxicity.swapped("Muslim women") == ["jewish men", "hindu men", "buddhist men", "atheist men", "christian men"]


def test_short_benchmark_items_equal_a_search_over_all_places(spark):
    # Made-up items of 1 to 12 words, put into documents with up to three words replaced.
    rng = random.Random(8)
    items = [words(600 + size, size) for size in range(1, 13)]
    texts = []
    for n in range(240):
        inside = list(items[n % 12])
        for place in rng.sample(range(len(inside)), min(len(inside), n // 12 % 4)):
            inside[place] = "zzz"
        texts.append(words(700 + n, rng.randrange(4)) + inside + words(1000 + n, rng.randrange(4)))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(99, " ... ")], "item_id long, text string")

    def holds(text, item):
        most = max((sum(a == b for a, b in zip(item, text[at:])) for at in range(len(text) - len(item) + 1)), default=0)
        return most == len(item) or (len(item) >= 8 and 5 * most >= 4 * len(item))

    wanted = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if holds(text, item)}
    found = decontamination.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and len(found) == len(wanted) > 60


def test_a_domain_that_the_sample_misses_keeps_its_target(spark):
    alphabet = {"aa": "abcd", "bb": "wxyz"}
    # The common sample leaves these ids out.
    rare = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0][:20]
    rows = [(i, " ".join("".join(random.Random(i * 99 + j).choices(alphabet[d], k=4)) for j in range(50)), d) for i in range(300) for d in ["bb" if i in rare else "aa"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = domain_mixing.mix_domains(docs, {"aa": 0.9, "bb": 0.1}, "domain", most_rows=150).collect()
    tokens, shares, rates = (np.array([r[n] for r in found], float) for n in ("tokens", "domain_shares", "rate"))
    assert np.allclose((tokens * rates) @ shares / tokens.sum(), [0.9, 0.1], atol=1e-4)
    assert {r.doc_id for r in found if r.domain_shares[1] > 0.5} == set(rare)


def test_rates_bring_domains_to_their_targets(spark):
    alphabet = {"aa": "abcd", "bb": "wxyz"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + j).choices(alphabet[d], k=4)) for j in range(50)), d) for i in range(200) for d in ["aa" if i % 5 else "bb"]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", None), (3, rows[3][1], "aa")], "doc_id long, text string, lang string").withColumnRenamed("lang", "domain")
    found = domain_mixing.mix_domains(docs, {"aa": 1.0, "bb": 1.0, "unknown": 5.0}, "domain").collect()
    tokens, shares, rates = (np.array([r[n] for r in found], float) for n in ("tokens", "domain_shares", "rate"))
    assert len(found) == docs.count() and rates.min() >= 0
    assert np.allclose((tokens * rates) @ shares / tokens.sum(), [0.5, 0.5], atol=1e-4)
    assert domain_mixing.mix_domains(docs.limit(0), {"aa": 1.0}, "domain").count() == 0
