"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers follow patterns. What stays when they are gone may still
tell whose they were: a name that the corpus only ever mentions beside one address. So the
words around each protected entity are weighed by what they disclose about it. Taking every
word of the corpus as an event, the information that a term gives about an entity is

    log(n_both * N / (n_entity * n_term)) / log(N / n_entity)

of the entity's own: 1 if the term never stands anywhere else, 0 if it is as common
elsewhere. Terms at or above a threshold are private too. Copies of one passage are no
evidence, so a pair must occur in several different surroundings.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiplens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
REACH = 60
THRESHOLD = 0.9
LEAST_CONTEXTS = 5
COUNTER_SIZE = 200_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats keep the time in proportion to the text, whatever it holds.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]++")
_WORD = re.compile(r"\w+(?:[-'’]\w+)*")

_SPAN = "struct<kind:string,start:int,end:int>"


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The name before the sign reaches back as far as its characters go.
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        number = found.group().rstrip(" ().-")
        if len(number) > 2 and 9 <= sum(c.isdigit() for c in number) <= 15:
            yield found.start(), found.start() + len(number)


def patterned(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all entities that follow a pattern, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _NUMBERS.finditer(text):
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *span) for span in _phones(text)]
    return found


def _entity(kind: str, text: str) -> str:
    """The entity without the differences of its spellings."""
    return f"{kind}:" + (text.lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text))


def surroundings(text: str, spans: list[tuple[str, int, int]], reach: int) -> Iterator[tuple[str, int, str, int, int]]:
    """Entity, digest of its surroundings, and each word that lies within ``reach`` characters."""
    pieces, done = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1:]):
        pieces += [text[done:start], "\0" * (end - max(start, done))]
        done = max(done, end)
    bare = "".join(pieces) + text[done:]
    for kind, start, end in spans:
        low, high = max(0, start - reach), min(len(text), end + reach)
        around = bare[low:high]
        digest = int.from_bytes(hashlib.blake2b(around.lower().encode(), digest_size=8).digest(), "little", signed=True)
        for word in _WORD.finditer(around):
            a, b = word.span()
            # Words that go on beyond the reach are not whole.
            if (a or not low) and (b < len(around) or high == len(text)):
                yield _entity(kind, text[start:end]), digest, word.group().lower(), low + a, low + b


def _scanned(docs: DataFrame, id_col: str, text_col: str, reach: int) -> DataFrame:
    """Per row its patterned spans, the words around them, and a digest of texts that have any."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    near = "array<struct<entity:string,context:long,term:string,start:int,end:int>>"
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(f"digest binary, spans array<{_SPAN}>, near {near}").fields])
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    word = pa.struct([("entity", pa.string()), ("context", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, spans, near = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = patterned(text)
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                near.append([dict(zip(("entity", "context", "term", "start", "end"), x)) for x in surroundings(text, found, reach)] if found else [])
                digests.append(hashlib.blake2b(text.encode(), digest_size=16).digest() if near[-1] else None)
            columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(spans, pa.list_(span)), pa.array(near, pa.list_(word))]
            yield pa.record_batch(columns, names=["id", "digest", "spans", "near"])

    return rows.mapInArrow(scan, schema)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, in parts of bounded size; the empty word counts them all."""
    counts: Counter[str] = Counter()

    def part() -> pa.RecordBatch:
        rows = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            words = _WORD.findall((text.as_py() or "").lower())
            counts.update(words)
            counts[""] += len(words)
            if len(counts) > COUNTER_SIZE:
                yield part()
    yield part()


def _telling_terms(docs: DataFrame, near: DataFrame, text_col: str, threshold: float, least_contexts: int) -> DataFrame:
    """Pairs of ``entity`` and ``term`` of which the term discloses the entity."""
    seen = near.groupBy("entity", "term", "context").agg(F.count("*").alias("n")).groupBy("entity", "term")
    pairs = stored(seen.agg(F.sum("n").alias("n_both"), F.count("*").alias("contexts")))
    often = pairs.filter(F.col("contexts") >= least_contexts)
    terms = stored(often.select("term").distinct().union(docs.sparkSession.createDataFrame([("",)], "term string")))
    counted = docs.select(text_col).mapInArrow(_word_counts, "term string, n long")
    totals = stored(counted.join(terms, "term", "left_semi").groupBy("term").agg(F.sum("n").alias("n_term")))
    n_all = totals.filter("term = ''").first()
    entities = pairs.groupBy("entity").agg(F.sum("n_both").alias("n_entity"))
    told = F.log(F.col("n_both") * float(n_all.n_term if n_all else 0) / F.col("n_entity") / F.greatest("n_term", "n_both"))
    whole = F.log(float(n_all.n_term if n_all else 0) / F.col("n_entity"))
    return often.join(totals, "term").join(entities, "entity").filter(told >= threshold * whole).select("entity", "term")


def private_spans(docs: DataFrame, threshold: float = THRESHOLD, least_contexts: int = LEAST_CONTEXTS, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) of the personal data in each row's text.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, and ``term`` for a word within
    ``reach`` characters of an entity which discloses ``threshold`` or more of it, seen with it
    in ``least_contexts`` different surroundings. Spans count characters, the end is
    exclusive; they come by kind as listed, then by start. Null and empty texts have none.
    Each repeated row gets its own result, rows with a null id included; other columns play
    no part, and an empty table gives an empty result. Time and memory follow the longest text.
    """
    found = stored(_scanned(docs, id_col, text_col, reach))
    near = found.select("digest", F.explode("near").alias("near")).select("digest", "near.*")
    telling = stored(_telling_terms(docs, near, text_col, threshold, least_contexts))
    term = F.struct(F.lit("term").alias("kind"), "start", "end")
    added = near.join(telling, ["entity", "term"]).groupBy("digest").agg(F.sort_array(F.collect_set(term)).alias("terms"))
    # Texts without an entity take no part in the join; they would all meet at the null key.
    alone = found.filter("digest is null").select("id", "spans")
    others = found.filter("digest is not null").join(stored(added), "digest", "left")
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", F.col("terms").cast(f"array<{_SPAN}>")))
    return alone.unionByName(others.select("id", spans.alias("spans"))).withColumnRenamed("id", id_col)


def general_form(kind: str, text: str) -> str:
    """What stands for a span: its kind, or for a telling term the kind of word, if it shows one."""
    if kind != "term":
        return f"[{kind}]"
    return "[number]" if text[0].isdigit() else "[name]" if text[0].isupper() else ""


def cleaned(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span generalised or, where only a plain word would stand for it, removed."""
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            pieces += [text[done:start], general_form(kind, text[start:end])]
        done = max(done, end)
    return "".join(pieces) + text[done:] if spans else text


def sanitise(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` generalised or removed.

    Takes the options of :func:`private_spans`. All columns and rows stay, repeated ones too.
    """
    # Equal texts have equal spans, so the text itself finds them, by its digest.
    digest = F.sha2(F.col(text_col), 256)
    keyed = docs.select(digest.alias("digest"), text_col).filter(f"{text_col} is not null")
    spans = private_spans(keyed, id_col="digest", text_col=text_col, **options).filter("size(spans) > 0").dropDuplicates(["digest"])
    name = "__spans"
    joined = docs.join(stored(spans).select(F.col("digest").alias("__digest"), F.col("spans").alias(name)), digest == F.col("__digest"), "left").drop("__digest")
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(text_col), batch.column(name))
            texts = [cleaned(t.as_py(), [(s["kind"], s["start"], s["end"]) for s in spans.as_py() or []]) for t, spans in rows]
            yield pa.record_batch([pa.array(texts, pa.string()) if n == text_col else batch.column(n) for n in names], names=names)

    return joined.mapInArrow(clean, docs.schema)


def document_disclosures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each of ``documents``."""
    found = private_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
