"""Phrases whose words belong together, counted with weighted acyclic automata.

Every word starts a run of up to four words that ends with its piece of text. The runs of
a shard of documents are sorted and become an automaton that reads words and carries, on
each arc, how many runs go through it: the count of the phrase read so far. States with
equal continuations are stored once.

A shard's automaton is cut at bounds that lie evenly in the corpus, so the part for each
range of beginnings can be united with those of all other shards. The union follows the
automata word by word, adds the weights of equal arcs and leaves a path as soon as its sum
is too small, since no phrase is more frequent than its beginning. A beginning that
several ranges share, as a very common word may, is summed over them afterwards.
The counts of a phrase's two parts are then looked up among the phrases that remain.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiplens.llm.storage import parts_for, stored
from skiplens.llm.words import WHITESPACE, buffers, mix, slices, split_words
from skiplens.operators.ordering import numbered_within

LONGEST = 4
SHARD_BYTES = 2 << 20
RANGE_BYTES = 8 << 20
SAMPLES_A_RANGE = 64
_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_SEPARATOR = WHITESPACE | _BREAK
_HALF = np.uint64(32)
_COUNTS = "key binary, lang string, word string, n long"


class _Text:
    """Hashed words of some texts as numbers, with the place where each one's piece ends.

    A word's label depends on its language too, so languages never mix. Word ``i`` of the
    sorted ``labels`` has the number ``i + 1``, and ``names`` holds its language and bytes.
    """

    def __init__(self, parts: list[pa.RecordBatch]):
        numbers, last, known, names, done = [], [], [], [], 0
        for part in parts:
            words = split_words(pc.ascii_lower(part.column("text")), _SEPARATOR)
            langs = pc.dictionary_encode(part.column("lang"))
            owner, lang_names = words.owner(), langs.dictionary.to_pylist()
            salt = np.array([_language_label(x) for x in lang_names], np.uint64)
            of = langs.indices.to_numpy()[owner]
            label = np.maximum(mix(words.hashes() ^ salt[of]), 1) if len(of) else np.zeros(0, np.uint64)
            # A word is the last of its piece if a break or another text follows.
            breaks = np.r_[0, np.cumsum(_BREAK[words.data], dtype=np.int32)]
            ends = np.ones(len(label), bool)
            ends[:-1] = (breaks[words.starts[1:]] != breaks[words.ends[:-1]]) | (owner[1:] != owner[:-1])
            stops = np.flatnonzero(ends)
            last.append(done + np.repeat(stops, np.diff(stops, prepend=-1)))
            done += len(label)
            new, first, number = np.unique(label, return_index=True, return_inverse=True)
            known.append(new)
            numbers.append(number)
            data = words.data.tobytes()
            names += [(lang_names[i], data[a:b]) for i, a, b in zip(of[first].tolist(), words.starts[first].tolist(), words.ends[first].tolist())]
        self.last = np.concatenate(last)
        self.labels, first, place = np.unique(np.concatenate(known), return_index=True, return_inverse=True)
        places = np.split(place, np.cumsum([len(x) for x in known])[:-1])
        self.words = np.concatenate([place[number] + 1 for place, number in zip(places, numbers)])
        self.names = [names[i] for i in first]

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct runs of up to four words in order, as pairs of packed numbers, and their counts.

        Number 0 stands where a run has ended.
        """
        n = len(self.words)
        number = np.r_[self.words, np.zeros(LONGEST, np.int64)].astype(np.uint64)
        left = self.last - np.arange(n)
        nth = lambda k: np.where(left >= k, number[k : k + n], np.uint64(0))
        front, back = nth(0) << _HALF | nth(1), nth(2) << _HALF | nth(3)
        order = np.lexsort((back, front))
        front, back = front[order], back[order]
        first = np.flatnonzero(np.r_[True, (front[1:] != front[:-1]) | (back[1:] != back[:-1])][:n])
        return np.column_stack([front[first], back[first]]), np.diff(np.r_[first, n])

    def places(self, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many of the runs come before each of the bounds, which are rows of labels."""
        at = np.searchsorted(self.labels, bounds)
        known = np.r_[self.labels, np.uint64(0)][at] == bounds
        # Behind a label that doesn't occur here, any run that begins so far is later.
        same = np.logical_and.accumulate(known, axis=1)
        before = np.column_stack([np.ones(len(bounds), bool), same[:, :-1]])
        number = np.where(before & (bounds > 0), at + 1, 0).astype(np.uint64)
        edges = np.column_stack([number[:, 0] << _HALF | number[:, 1], number[:, 2] << _HALF | number[:, 3]])
        return np.searchsorted(_sortable(runs), _sortable(edges))


def _sortable(pairs: np.ndarray) -> np.ndarray:
    """Pairs of numbers as byte strings that sort like them."""
    return np.ascontiguousarray(pairs.astype(">u8")).view("S16")[:, 0] if len(pairs) else np.zeros(0, "S16")


def _language_label(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1`` and so on, ``count[i]`` of them for each ``i``."""
    return np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count) - count), count)


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class CountAutomaton:
    """Reads up to four words; an arc's weight is the count of the words read so far.

    ``levels[k]`` has the states after ``k`` words: how many arcs each has and, arc by arc,
    the word's place in ``labels``, the weight and the number of the state that it leads to.
    """

    def __init__(self, labels: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.labels, self.levels = labels, levels

    @classmethod
    def of_sorted(cls, runs: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> CountAutomaton:
        """Build the automaton of distinct sorted runs, from their last words to the first."""
        runs = np.ascontiguousarray(runs).view(np.uint32)[:, [1, 0, 3, 2]]
        total = np.r_[0, np.cumsum(counts)]
        new = np.ones(runs.shape, bool)
        new[1:] = np.logical_or.accumulate(runs[1:] != runs[:-1], axis=1)
        levels, state = [], np.zeros(len(runs), np.int64)
        for k in reversed(range(LONGEST)):
            begin = np.flatnonzero(new[:, k])
            weight = total[np.r_[begin[1:], len(runs)]] - total[begin]
            real = runs[begin, k] != 0
            begin, weight = begin[real], weight[real]
            word, target = runs[begin, k], state[begin]
            above = np.cumsum(new[:, k - 1]) - 1 if k else np.zeros(len(runs), np.int64)
            arcs = np.bincount(above[begin], minlength=int(above[-1]) + 1)
            first = np.cumsum(arcs) - arcs
            # States with the same arcs become one.
            signs = np.r_[np.uint64(0), np.cumsum(mix(word + mix(weight.astype(np.uint64) << _HALF | target.astype(np.uint64))))]
            _, kept, number = np.unique(signs[first + arcs] - signs[first], return_index=True, return_inverse=True)
            at = _spread(first[kept], arcs[kept])
            levels.append((arcs[kept], word[at], weight[at], target[at]))
            state = number[above]
        used, place = np.unique(np.concatenate([level[1] for level in levels]), return_inverse=True)
        places = np.split(place, np.cumsum([len(level[1]) for level in levels])[:-1])
        levels = [tuple(map(_small, (arcs, place, weight, target))) for (arcs, _, weight, target), place in zip(levels, places)]
        return cls(labels[used - 1], levels[::-1])


def united(automata: list[CountAutomaton], least: int, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Labels, summed counts and a first arc of each phrase that all automata together hold.

    Phrases below ``least`` are left out with all that they begin, but for the beginnings of
    ``bounds``: other ranges may hold more of those. One result for each length.
    """
    state, group = np.arange(len(automata)), np.zeros(len(automata), np.int64)
    paths = np.zeros((1, 0), np.uint64)
    labels = np.concatenate([a.labels for a in automata])
    offsets = np.cumsum([0, *(len(a.labels) for a in automata)])[:-1]
    for k in range(LONGEST):
        levels = [a.levels[k] for a in automata]
        arcs = np.concatenate([level[0] for level in levels]).astype(np.int64)
        at = _spread((np.cumsum(arcs) - arcs)[state], arcs[state])
        group = np.repeat(group, arcs[state])
        label = labels[np.concatenate([level[1] + offset for level, offset in zip(levels, offsets)])[at]]
        order = np.lexsort((label, group))
        at, group, label = at[order], group[order], label[order]
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (label[1:] != label[:-1])][: len(at)])
        if not len(first):
            return
        counts = np.add.reduceat(np.concatenate([level[2] for level in levels])[at].astype(np.int64), first)
        kept = counts >= least
        for bound in bounds:
            kept |= (paths == bound[:k]).all(axis=1)[group[first]] & (label[first] == bound[k])
        paths = np.column_stack([paths[group[first[kept]]], label[first[kept]]])
        yield paths, counts[kept], at[first[kept]]
        if k + 1 < LONGEST:
            states = np.cumsum([0, *(len(a.levels[k + 1][0]) for a in automata)])
            target = np.concatenate([level[3] + offset for level, offset in zip(levels, states)])
            size = np.diff(np.r_[first, len(at)])
            group = np.repeat(np.arange(int(kept.sum())), size[kept])
            state = target[at[np.repeat(kept, size)]]


def _planes(labels: np.ndarray) -> np.ndarray:
    """All first bytes, then all second ones and so on: the upper bytes of sorted numbers compress well."""
    return np.ascontiguousarray(labels.view(np.uint8).reshape(-1, 8).T)


def _from_planes(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view(np.uint64)[:, 0]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Text]:
    waiting, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            waiting.append(part)
            size += part.column("text").nbytes
            if size >= SHARD_BYTES:
                yield _Text(waiting)
                waiting, size = [], 0
    if waiting:
        yield _Text(waiting)


def _cut_by_range(bounds: np.ndarray) -> Callable:
    """Turn texts into one automaton for each shard and range of beginnings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _shards(batches):
            runs, counts = text.runs()
            at = np.r_[0, text.places(runs, bounds), len(runs)]
            for number in np.flatnonzero(np.diff(at)):
                mine = slice(at[number], at[number + 1])
                automaton = CountAutomaton.of_sorted(runs[mine], counts[mine], text.labels)
                begins = automaton.labels[automaton.levels[0][1]]
                langs, words = zip(*(text.names[i] for i in np.searchsorted(text.labels, begins)))
                names = " ".join(langs), b" ".join(words)
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([pickle.dumps((_planes(automaton.labels), automaton.levels, names))], pa.binary())], names=["range", "automaton"])

    return cut


def _unite_range(bounds: np.ndarray, least: int) -> Callable:
    def unite(rows: pa.Table) -> pa.Table:
        number = rows.column("range")[0].as_py()
        read = [pickle.loads(x.as_buffer()) for x in rows.column("automaton")]
        automata = [CountAutomaton(_from_planes(labels), levels) for labels, levels, _ in read]
        names = [name for *_, (langs, words) in read for name in zip(langs.split(" "), words.split(b" "))]
        totals: dict[str, int] = {}
        for (lang, _), n in zip(names, np.concatenate([a.levels[0][2] for a in automata]).tolist()):
            totals[lang] = totals.get(lang, 0) + n
        found = [(b"", lang, None, n) for lang, n in totals.items()]
        for paths, counts, first in united(automata, least, bounds[max(number - 1, 0) : number + 1]):
            keys = [row.tobytes() for row in paths.astype(">u8")]
            if paths.shape[1] == 1:
                found += [(key, names[i][0], names[i][1].decode(), n) for key, i, n in zip(keys, first.tolist(), counts.tolist())]
            else:
                found += [(key, None, None, n) for key, n in zip(keys, counts.tolist())]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*found), (pa.binary(), pa.string(), pa.string(), pa.int64()))], names=["key", "lang", "word", "n"])

    return unite


def _probes(step: int) -> Callable:
    """A few runs of words at every ``step``-th byte of the texts, to learn how runs spread."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = step // 2
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            at = np.arange(step - before, len(data), step)
            before = (before + len(data)) % step
            doc = np.searchsorted(offsets, at, side="right") - 1
            texts = [data[a : min(a + 100, offsets[d + 1])].tobytes().decode("utf-8", "ignore") for a, d in zip(at, doc)]
            if texts:
                found = _Text([pa.record_batch([batch.column("lang").take(pa.array(doc)), pa.array(texts)], names=["lang", "text"])])
                runs = found.runs()[0].view(np.uint32)[:, [1, 0, 3, 2]]
                yield pa.record_batch([pa.array([row.tobytes() for row in np.r_[np.uint64(0), found.labels][runs].astype(">u8")], pa.binary())], names=["key"])

    return probe


def _range_bounds(docs: DataFrame, range_bytes: int) -> np.ndarray:
    """Runs of words that cut the sorted runs of the corpus into ranges of about equal size."""
    ranges = parts_for(docs, "text", range_bytes)
    probes = stored(docs.mapInArrow(_probes(max(1, range_bytes // SAMPLES_A_RANGE)), "key binary"))
    every = max(1, probes.count() // ranges)
    placed = numbered_within(probes.withColumn("all", F.lit(0)), "all", ["key"], "place")
    # One run for each range is all that the driver and every task hold: 32 bytes for 8 MB of text.
    keys = placed.filter((F.col("place") % every == 0) & F.lit(ranges > 1)).select("key").distinct().collect()
    return np.array([np.frombuffer(key, ">u8") for key in sorted(bytes(r.key) for r in keys)], np.uint64).reshape(-1, LONGEST)


def phrase_counts(docs: DataFrame, least: int = 30, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Phrases of one to four words of ``lang`` and ``text`` that occur ``least`` times or more.

    ``key`` joins the 8-byte labels of the words; ``lang`` and ``word`` are set for single
    words. A row with an empty key has the number of all words of a language.
    """
    bounds = _range_bounds(docs, range_bytes)
    automata = docs.mapInArrow(_cut_by_range(bounds), "range int, automaton binary")
    parts = automata.groupBy("range").applyInArrow(_unite_range(bounds, least), _COUNTS)
    counts = parts.groupBy("key", "lang").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= least) | (F.length("key") == 0))


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, absorbed: int = 80, text_col: str = "text", lang_col: str = "lang", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The phrases of each language whose words occur together more than apart.

    A phrase of two to four words that occurs ``a`` times in a language, ``least`` or more,
    is cut where its parts, with ``l`` and ``r`` occurrences, score lowest by
    ``floor(2,000,000 * a / (l + r))``. Phrases inside a longer one that makes up
    ``absorbed`` percent of their occurrences are left out. Returns the ``top`` phrases of each
    language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``; ties go to the more frequent, then to the smaller phrase.

    Words are what blanks and tabs part, lower-cased in ASCII; phrases don't reach over
    punctuation or line ends. A null text is empty, a null language ``und``. Repeated rows
    count each time, other columns play no part, and an empty table gives an empty result.
    Words are told apart by 64-bit hashes. Memory follows the longest text.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored(phrase_counts(texts, least, range_bytes))
    size = (F.length("key") / 8).cast("int")
    part = lambda first, words: F.substring("key", first * 8 + 1, words * 8)
    single = counts.filter(size == 1).select(F.col("key").alias("label"), "lang", "word")
    phrases = counts.filter(size > 1).select("key", F.col("n").alias("a"), size.alias("size"))

    inner = phrases.filter("size > 2").select("a", "size", "key", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("words"))
    inner = inner.select("a", "words", "key", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("words"))).alias("first"))
    longer = inner.groupBy(part(F.col("first"), F.col("words")).alias("key")).agg(F.max("a").alias("longer"))
    apart = phrases.join(longer, "key", "left").filter(F.expr(f"longer is null or 100 * longer < {int(absorbed)} * a"))

    cuts = apart.select("key", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("key", "a", "k", part(F.lit(0), F.col("k")).alias("front"), part(F.col("k"), F.lit(LONGEST)).alias("back"))
    of = lambda key, n: counts.select(F.col("key").alias(key), F.col("n").alias(n))
    scored = cuts.join(of("front", "l"), "front").join(of("back", "r"), "back")
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)").alias("score")
    lowest = scored.groupBy("key", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("key", "a", "cut.*")

    labelled = lowest.withColumn("label", part(F.lit(0), F.lit(1))).join(single.drop("word"), "label").drop("label")
    order = [F.desc("score"), F.desc("a")]
    # All that tie with the last one stay until their words are known.
    best = labelled.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    labels = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.substring("key", i * 8 + 1, F.lit(8)))
    spelt = best.select("key", F.posexplode(labels).alias("at", "label")).join(single.drop("lang"), "label")
    spelt = spelt.groupBy("key").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    ranked = best.join(spelt, "key").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
    totals = counts.filter(size == 0).select("lang", "n")
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 closest phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
