"""Personal data in texts, and terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  The corpus then tells which
other terms disclose them: for a term t that stands in the same windows of words as an entity e,

    -log2 P(e | t)

bits about the entity stay unknown to a reader who sees the term, 0 if the term never occurs without it.  Every co-occurrence
counts, as most entities stand in one text only; a term seen once weighs less than one seen often.  The figure depends on
where the term stands and on nothing else, so texts that hold neither the term nor the entity never change it.
Terms that leave few bits are removed, those that leave some more are generalised to a placeholder.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.language_id import LETTERS_ONLY
from parcelframe.llm.text_arrays import Words, counted, slices, small_batches
from parcelframe.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile("[A-Za-z\x80-\U0010ffff]+")
LIKELY = "@|[0-9][ .-]?[0-9]|[+][0-9]"

FILTER_BITS = 1 << 23
#: A window is two neighbouring runs of so many words, so every word stands in two windows.
HALF_WINDOW = 10
#: Windows without the entity that every term is taken to have besides its own.
PRIOR_WINDOWS = 1
#: P(e | t) from which a term leaves at most 1.33 bits, and at most a third of a bit.
GENERALISED, REMOVED = 0.4, 0.8

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    at, last = 0, text.rfind("@")
    while at < last and (name := MAILBOX.search(text, at)):
        host = MAIL_HOST.match(text, name.end())
        if host:
            yield "email", name.start(), host.end()
        at = host.end() if host else name.end()


def personal_data(text: str) -> list[Span]:
    """(kind, start, end) of the personal data that patterns show, by kind and place."""
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def windowed_terms(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and in how many windows each stands; ``wanted``: a bit for each low part of the hashes that count."""
    terms, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, at in slices(pc.utf8_lower(column)):
        words = Words(np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8), at)
        windows = np.maximum(1, -(-words.counts // HALF_WINDOW)) + 1
        half = np.repeat(np.cumsum(windows) - windows, words.counts) + (np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)) // HALF_WINDOW
        term = words.hashes()
        hit = wanted[term % np.uint64(FILTER_BITS)]
        half, term = half[hit], term[hit]
        order = np.lexsort((half, term))
        half, term = half[order], term[order]
        same = term[1:] == term[:-1]
        new = np.append(True, ~same | (half[1:] != half[:-1]))[: len(term)]
        half, term = half[new], term[new]
        shares_next = np.append((term[1:] == term[:-1]) & (half[1:] == half[:-1] + 1), False)[: len(term)]
        terms.append(term)
        counts.append(2 - shares_next.astype(np.int64))
    return counted(np.concatenate(terms), np.concatenate(counts))


def hashed(value: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(value)).astype(np.int64))


def entity_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text and entity in it: how many of the windows that hold the entity hold each other term."""
    for batch in small_batches(batches):
        batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch["text"], LIKELY), False))
        entities, terms, counts = [], [], []
        for text in batch["text"].to_pylist():
            spans = personal_data(text)
            if not spans:
                continue
            words = list(WORD.finditer(text))
            starts, ends = [m.start() for m in words], [m.end() for m in words]
            covered = [(bisect_right(ends, a), bisect_left(starts, b)) for _, a, b in spans]
            own = {word for first, end in covered for word in range(first, end)}
            together: dict[tuple[str, int], set[int]] = defaultdict(set)
            for (_, a, b), (first, _) in zip(spans, covered):
                half = max(0, min(first, len(words) - 1)) // HALF_WINDOW
                near = [word for word in range(max(0, half - 1) * HALF_WINDOW, min(len(words), (half + 2) * HALF_WINDOW)) if word not in own]
                for word, term in zip(near, one_term_each([words[word][0] for word in near])):
                    there = word // HALF_WINDOW
                    together[text[a:b], term] |= {half, half + 1} & {there, there + 1}
            for (entity, term), windows in together.items():
                entities.append(hashed(entity))
                terms.append(term)
                counts.append(len(windows))
        term = pa.array(terms, pa.uint64()).view(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(entities, pa.int64()), term, pa.array(counts, pa.int64())], ["entity", "term", "n"])


def term_filter(terms: DataFrame) -> Broadcast:
    """A bit for the low part of each term's hash, on every executor."""
    slot = F.pmod("term", F.lit(FILTER_BITS))
    bits = terms.groupBy((slot / 32).cast("int").alias("part")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {FILTER_BITS}) % 32 as int))")).alias("bits")).collect()
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in bits:
        words[row["part"]] = row["bits"]
    return terms.sparkSession.sparkContext.broadcast(words)


def wanted_terms(bits: Broadcast) -> np.ndarray:
    return np.unpackbits(bits.value.view(np.uint8), bitorder="little").astype(bool)


def disclosing_terms(docs: DataFrame, generalised: float) -> DataFrame:
    """``term`` and ``disclosure``, the highest P(e | t) of an entity, for terms at or over the threshold, over all windows of the corpus."""
    path = new_work_dir(docs.sparkSession, "entity-terms")
    docs.select("text").mapInArrow(entity_terms, "entity long, term long, n long").groupBy("entity", "term").agg(F.sum("n").alias("together")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    wanted = term_filter(found)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = wanted_terms(wanted)
        for batch in batches:
            terms, n = windowed_terms(batch["text"], mask)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    counts = docs.select("text").mapInArrow(count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("alone"))
    disclosure = F.col("together") / (F.col("alone") + PRIOR_WINDOWS)
    scored = found.join(counts, "term").select("term", disclosure.alias("disclosure")).filter(F.col("disclosure") >= generalised)
    return scored.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def exposed_documents(docs: DataFrame, risky: DataFrame) -> DataFrame:
    """``exposed doc_id`` and ``disclosing terms`` of every document that holds any."""
    wanted = term_filter(risky)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def terms_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = wanted_terms(wanted)
        for batch in batches:
            for first, _, data, at in slices(pc.utf8_lower(batch["text"])):
                words = Words(np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8), at)
                row, term = words.documents(), words.hashes()
                hit = mask[term % np.uint64(FILTER_BITS)]
                row, term = row[hit], term[hit]
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                new = np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[: len(row)]
                row, term = row[new], term[new]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(first + row)), pa.array(term.view(np.int64))], ["exposed doc_id", "term"])

    held = docs.select("doc_id", "text").mapInArrow(terms_held, f"`exposed doc_id` {id_type}, term long")
    return held.join(risky, "term").groupBy("exposed doc_id").agg(F.collect_set(F.struct("term", "disclosure")).alias("disclosing terms"))


def sanitised(texts: pa.Array, terms: pa.Array, removed: float) -> pa.Array:
    """Each text without its personal data and disclosing terms, and the spans of both in the old text."""
    likely = pc.fill_null(pc.match_substring_regex(texts, LIKELY), False).to_pylist()
    out, found = [], []
    for text, probable, disclosing in zip((t.as_py() for t in texts), likely, (t.as_py() for t in terms)):
        spans = personal_data(text) if probable else []
        replaced = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        if disclosing:
            worst = {t["term"] % (1 << 64): t["disclosure"] for t in disclosing}
            taken = sorted((start, end) for _, start, end in spans)
            begins, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
            words = list(WORD.finditer(text))
            for m, term in zip(words, one_term_each([m[0] for m in words])):
                before = bisect_left(begins, m.end())
                if term in worst and not (before and reach[before - 1] > m.start()):
                    spans.append(("term", *m.span()))
                    replaced.append((*m.span(), "" if worst[term] >= removed else "[TERM]"))
        if replaced:
            pieces, reached = [], 0
            for start, end, value in sorted(replaced):
                pieces += [text[reached:start], value]
                reached = max(reached, end)
            text = "".join([*pieces, text[reached:]])
        out.append(text)
        found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(found, kind)], ["text", "spans"])


def one_term_each(words: list[str]) -> list[int]:
    """The term hash of each word."""
    out = []
    for _, _, data, at in slices(pc.utf8_lower(pa.array(words, pa.string()))):
        out += Words(np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8), at).hashes().tolist()
    return out


def sanitise_texts(docs: DataFrame, generalised: float = GENERALISED, removed: float = REMOVED) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders and disclosing terms generalised or removed.

    ``spans`` lists what was replaced: ``kind`` (``email``, ``ip``, ``card``, ``phone``, then ``term``), ``start`` and
    ``end`` in characters of the old text, by kind and place.  Terms are replaced in every document that holds them, also
    where the entity they disclose does not stand.  Null texts stay null, without spans; a column named ``spans`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "spans"]
    path = new_work_dir(docs.sparkSession, "disclosing-terms")
    disclosing_terms(docs, generalised).write.parquet(path)
    risky = docs.sparkSession.read.parquet(path)
    listed = exposed_documents(docs, risky)

    @F.arrow_udf("text string, spans array<struct<kind: string, start: long, end: long>>")
    def sanitise(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return sanitised(texts, terms, removed)

    joined = docs.select(*kept).join(listed, F.col("doc_id").eqNullSafe(F.col("exposed doc_id")), "left")
    clean = joined.withColumn("clean text", sanitise("text", "disclosing terms"))
    return clean.select(*[F.col("clean text.text").alias(c) if c == "text" else F.col(c) for c in kept], "clean text.spans")
