"""Personal data in texts, and the terms that give it away.

Patterns find mail addresses, IP addresses, card numbers and phone numbers.  A
name or a project can identify the same person without matching any pattern, so
the corpus itself tells which terms do: with ``p(e)`` the share of documents that
hold entity ``e`` and ``p(e|t)`` that share among documents with term ``t``, the
term discloses ``log(p(e|t) / p(e)) / -log p(e)`` of what there is to know about
``e``.  Terms above a threshold are generalised like the data they reveal.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.graphs import connected_components, saved
from revlake.llm.rows import add_columns, by_row, free_name
from revlake.llm.similar_sets import mixed

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")
#: One hash function of a sketch each; RUN of them in a row bring texts together for comparison.
SEEDS, RUN = np.arange(1, 65, dtype=np.uint64) << np.uint64(32), 4
LARGEST = np.uint64((1 << 31) - 1)
#: Texts that share this much of their terms are near copies.
SAME = 0.75
#: Buckets of the filter for candidate terms; its size does not grow with the corpus.
BUCKETS = 1 << 21
#: Terms sent to the tasks at once; more go in further passes.
TERMS_PER_PASS = 200_000

Span = tuple[str, int, int]


def emails(text: str) -> Iterable[tuple[int, int]]:
    """Leftmost matches of EMAIL, in time linear in the text: each starts at the run before an @."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        found = EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """The spans that match a pattern and pass its check, by kind and then start."""
    spans = [("email", *span) for span in emails(text)]
    for found in IP.finditer(text):
        parts = [part.lstrip("0") for part in found.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(("ip", *found.span()))
    for found in CARD.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *found.span()))
    for found in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found.group())) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def term_places(text: str, spans: Iterable[Span]) -> Iterator[re.Match]:
    """The terms of a text outside ``spans``, with their places in the text."""
    parts, done = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        if end > done:
            parts += [text[done:start], " " * (end - max(start, done))]
            done = end
    return TERM.finditer("".join([*parts, text[done:]]))


def sketch(terms: Iterable[str]) -> np.ndarray:
    """Smallest hashes of a set of terms under many hash functions: two sets agree in about as many as they share."""
    hashes = np.fromiter((zlib.crc32(term.encode()) for term in terms), np.uint64)
    least = np.full(len(SEEDS), LARGEST)
    for start in range(0, len(hashes), 4096):
        np.minimum(least, (mixed(hashes[start:start + 4096] ^ SEEDS[:, None]) >> np.uint64(33)).min(1), out=least)
    return least.astype(np.int64)


def long_hash(text: str) -> int:
    """A 64-bit hash, so that different people or texts are not taken for one in a large corpus."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def entity_text(text: str | None) -> tuple:
    """A hash of a text that holds entities, the hashes of their values, its terms and their sketch; else nulls."""
    spans = find_patterns(text or "")
    if not spans:
        return None, None, None, None
    entities = {long_hash(f"{kind}:{text[start:end].lower()}") for kind, start, end in spans}
    terms = {word.group().lower() for word in term_places(text, spans)}
    return long_hash(text), [*entities], [*terms], sketch(terms)


def near_copies(texts: DataFrame) -> DataFrame:
    """The group of each of ``texts`` (copy, sketch) that nearly repeats another: copy, origin.

    Texts that agree in some run of their sketches are compared with one of them, another one for each run.
    """
    runs = F.array(*(F.xxhash64(F.lit(start), F.slice("sketch", start + 1, RUN)) for start in range(0, len(SEEDS), RUN)))
    placed = texts.select("copy", F.explode(runs).alias("run"))
    first = placed.groupBy("run").agg(F.min_by("copy", F.xxhash64("run", "copy")).alias("other"))
    pairs = placed.join(first, "run").where("copy != other").select("copy", "other").distinct()
    agree = F.size(F.filter(F.zip_with("sketch", "other_sketch", lambda one, other: one == other), lambda same: same))
    links = (pairs.join(texts, "copy").join(texts.toDF("other", "other_sketch"), "other")
             .where(agree >= SAME * len(SEEDS)).select(F.col("copy").alias("a"), F.col("other").alias("b")))
    return connected_components(links).toDF("copy", "origin")


def count_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` occurs, and some others: term, alone."""
    buckets = terms.select((F.crc32("term") % BUCKETS).alias("bucket")).distinct().toArrow()["bucket"].to_numpy()
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    def start():
        def count(texts):
            counts = Counter()
            for text in texts:
                text = text or ""
                words = {word.group() for word in term_places(text, find_patterns(text))}
                counts.update({term for term in map(str.lower, words) if wanted[zlib.crc32(term.encode()) % BUCKETS]})
            return ([[*counts.items()]] + [[]] * (len(texts) - 1),)
        return count

    return (add_columns(documents, start, "terms array<struct<term:string, n:long>>", keep=())
            .select(F.inline("terms")).groupBy("term").agg(F.sum("n").alias("alone")))


def disclosing_terms(documents: DataFrame, min_disclosure: float = 0.9, min_contexts: int = 5) -> DataFrame:
    """The terms that disclose an entity found in ``documents``: term, disclosure.

    A term counts when it discloses at least ``min_disclosure`` of an entity with
    which it shares ``min_contexts`` independent documents or more; near copies
    are one independent document.  All documents count in the frequencies.
    """
    found = add_columns(documents, lambda: by_row(entity_text),
                        "copy long, entities array<long>, terms array<string>, sketch array<long>", keep=())
    texts = saved(found.where("copy is not null").groupBy("copy").agg(
        F.count("*").alias("n"), *(F.first(name).alias(name) for name in ("entities", "terms", "sketch"))), "entity-texts")
    mentions = texts.select("copy", "n", F.explode("entities").alias("entity"))
    often = mentions.groupBy("entity").agg(F.sum("n").alias("size"), F.count("*").alias("texts")).where(F.col("texts") >= min_contexts)
    mentions = saved(mentions.join(often.drop("texts"), "entity"), "entity-mentions")
    origins = near_copies(saved(texts.select("copy", "sketch").join(mentions, "copy", "left_semi"), "entity-sketches"))
    mentions = mentions.join(origins, "copy", "left").withColumn("origin", F.coalesce("origin", "copy"))
    often = mentions.groupBy("entity").agg(F.count_distinct("origin").alias("origins")).where(F.col("origins") >= min_contexts)
    mentions = saved(mentions.join(often, "entity", "left_semi"), "independent-mentions")

    said = texts.join(mentions, "copy", "left_semi").select("copy", F.explode("terms").alias("term"))
    alone = count_terms(documents, said.groupBy("term").count().where(F.col("count") >= min_contexts))
    total = max(2, documents.select("doc_id").count())
    share = F.least(F.col("size"), F.lit(total - 1)) / total
    # A term in more documents than this discloses too little even if it is in all of the entity's.
    rare = F.col("alone") <= F.col("size") * F.pow(share, min_disclosure - 1) + 1
    given = F.least(F.col("together") / F.col("alone"), F.lit(1.0))
    pairs = (said.join(alone, "term").join(mentions, "copy").where(rare)
             .groupBy("entity", "term", "origin").agg(F.sum("n").alias("n"), F.first("size").alias("size"), F.first("alone").alias("alone"))
             .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"),
                                            F.first("size").alias("size"), F.first("alone").alias("alone")))
    return saved(pairs.where(F.col("contexts") >= min_contexts)
                 .groupBy("term").agg(F.max(1 - F.ln(given) / F.ln(share)).alias("disclosure"))
                 .where(F.col("disclosure") >= min_disclosure), "disclosing-terms")


def generalise(text: str, spans: Iterable[Span]) -> str:
    """Put the kind in brackets in place of each span; spans that overlap become one."""
    parts, done = [], 0
    for start, negative_end, kind in sorted((start, -end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -negative_end)
    return "".join([*parts, text[done:]])


def sanitise(documents: DataFrame, terms: DataFrame, keep=("doc_id",), clean_text: str = "clean_text",
             spans: str = "spans") -> DataFrame:
    """The columns ``keep``, all ``spans`` of each text and the text without them.

    Spans are (kind, start, end) in characters, patterns first and then terms,
    by start.  Null counts as an empty text; repeated rows stay.
    """
    passes = max(1, -(-terms.count() // TERMS_PER_PASS))
    whole, unused = free_name(documents, "whole_text"), free_name(documents, "unused")
    earlier = [free_name(documents, f"earlier_spans{number}") for number in range(passes)]
    rows = documents.withColumn(whole, F.col("text"))
    for number in range(passes):
        part = terms.where(F.crc32("term") % passes == number)
        known = frozenset(part.select("term").toArrow()["term"].to_pylist())
        last = number == passes - 1

        def find(text: str | None, found: list | None = None, known=known, last=last):
            text = text or ""
            spans = find_patterns(text) if found is None else [(s["kind"], s["start"], s["end"]) for s in found]
            base = [span for span in spans if span[0] != "term"]
            hidden = spans[len(base):]
            if known:
                hidden += [("term", *word.span()) for word in term_places(text, base) if word.group().lower() in known]
            spans = base + sorted(hidden)
            return spans, generalise(text, spans) if last else None

        names = (spans, clean_text) if last else (earlier[number], unused)
        rows = add_columns(rows, lambda find=find: by_row(find),
                           f"`{names[0]}` array<struct<kind:string,start:int,end:int>>, `{names[1]}` string",
                           (whole, *([earlier[number - 1]] if number else [])), (*keep, *(() if last else (whole,))))
    return rows
