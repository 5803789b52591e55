"""Benchmark texts inside training documents.

The benchmark's windows of ten normalised words go to every task as a hash set.
A task scans each document's own windows against it, compares the words behind
each hit, and marks the words that any true hit covers.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.rows import add_columns, by_row, free_name

WINDOW = 10
#: Characters of benchmark text sent to the tasks at once; more go in further passes.
CHARS_PER_PASS = 20_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower case for A-Z, and a space for every other ASCII byte that is in no word.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(NORMAL).split()


class WindowSet:
    """The windows of benchmark items: sorted hashes, and where each window starts among the items' words."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.items, words, ends = [item for item, _ in items], array("i"), [0]
        for _, text in items:
            words.extend(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text))
            ends.append(len(words))
        self.words, self.ends = np.array(words, np.int32), np.array(ends)
        lengths = np.minimum(np.diff(self.ends), WINDOW)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(lengths[lengths > 0]).tolist():
            starts = np.zeros(len(self.words), bool)
            for item in np.flatnonzero(lengths == size):
                starts[ends[item]:ends[item + 1] - size + 1] = True
            starts = np.flatnonzero(starts)
            codes = self.codes(self.words, size)[starts]
            order = np.argsort(codes)
            self.windows[size] = codes[order], starts[order]

    @staticmethod
    def codes(ids: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of ``size`` word numbers."""
        total = np.zeros(len(ids) - size + 1, np.int64)
        for shift in range(size):
            total = (total * 1_000_003 + ids[shift:shift + len(total)]) ^ (total >> 29)
        return total

    def items_with(self, window: np.ndarray, code: int) -> set[str]:
        """The items that hold ``window``, compared word by word."""
        codes, starts = self.windows[len(window)]
        starts = starts[slice(*np.searchsorted(codes, [code, code + 1]))]
        for shift, word in enumerate(window):
            starts = starts[self.words[starts + shift] == word]
        return {self.items[item] for item in np.searchsorted(self.ends, starts, side="right") - 1}

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a benchmark window, and the items of those windows."""
        hit, found = np.zeros(len(words), bool), set()
        ids = np.fromiter((self.numbers.get(word, 0) for word in words), np.int64, len(words))
        strange = np.append(0, np.cumsum(ids == 0))
        for size, (hashes, _) in self.windows.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(strange[size:] == strange[:-size])
            if not len(starts):
                continue
            codes, known = self.codes(ids, size)[starts], {}
            near = hashes[np.minimum(np.searchsorted(hashes, codes), len(hashes) - 1)] == codes
            for start, code in zip(starts[near].tolist(), codes[near].tolist()):
                window = ids[start:start + size]
                key = window.tobytes()
                if key not in known:
                    known[key] = self.items_with(window, code)
                    found |= known[key]
                if known[key]:
                    hit[start:start + size] = True
        return hit, found


def runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and one past the last of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [*zip(edges[::2].tolist(), edges[1::2].tolist())]


def find_overlap(documents: DataFrame, benchmark: DataFrame, keep=("doc_id",), name: str = "overlap",
                 then: Callable[[str | None, dict], tuple] | None = None, added: str = "") -> DataFrame:
    """The columns ``keep`` and what of each text is in a benchmark item.

    ``name`` is a struct of n_words, ``hits`` (runs of words as start and end,
    counted in words) and the sorted ``items`` found.  Windows are runs of ten
    words; an item of fewer is one window, an item without words none.  Null
    texts have no words, a null item id counts as empty text, repeated rows stay.
    A large benchmark is sent in parts, each with its own pass over the texts.
    ``then`` gets each text and its overlap, and returns values for the columns ``added``.
    """
    size = benchmark.agg(F.sum(F.length("text") + 20).alias("size")).first()["size"] or 0
    passes = size // CHARS_PER_PASS + 1
    kind = "struct<n_words:long, hits:array<struct<start:int,end:int>>, items:array<string>>"
    texts = free_name(documents, "whole_text")
    earlier = [free_name(documents, f"earlier_overlap{number}") for number in range(passes)]
    rows = documents.withColumn(texts, F.col("text"))
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        items = part.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").toArrow()
        pairs = [*zip(items["item"].to_pylist(), items["text"].to_pylist())]

        last = number == passes - 1
        finish = then if last else None

        def start(pairs=pairs, finish=finish):
            windows = WindowSet(pairs)

            def scan(text, earlier=None):
                words = words_of(text)
                hit, found = windows.scan(words)
                for run in earlier["hits"] if earlier else ():
                    hit[run["start"]:run["end"]] = True
                hits = [{"start": first, "end": end} for first, end in runs(hit)]
                overlap = {"n_words": len(words), "hits": hits, "items": sorted(found.union(earlier["items"] if earlier else ()))}
                return overlap, *(finish(text, overlap) if finish else ())
            return by_row(scan)

        columns = f"`{name}` {kind}{', ' if added else ''}{added}" if last else f"`{earlier[number]}` {kind}"
        rows = add_columns(rows, start, columns,
                           (texts, *([earlier[number - 1]] if number else [])), (*keep, *(() if last else (texts,))))
    return rows


def report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those that are hit, and the benchmark items found."""
    found = find_overlap(documents, benchmark)
    hits = F.aggregate("overlap.hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"), F.col("overlap.items").alias("items"),
        F.col("overlap.hits").alias("hits"), (F.size("overlap.hits") > 0).alias("contaminated"))


def remove_overlap(documents: DataFrame, benchmark: DataFrame, most: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages, with the same columns.

    The words of each hit are cut out of the text; a document of which more than
    the share ``most`` is hit goes as a whole.
    """
    def cut(text, overlap):
        hits = [(run["start"], run["end"]) for run in overlap["hits"]]
        if not hits:
            return text, True
        places = [word.span() for word in WORD.finditer(text)]
        parts, done = [], 0
        for first, end in hits:
            parts.append(text[done:places[first][0]])
            done = places[end - 1][1]
        return "".join([*parts, text[done:]]), sum(e - s for s, e in hits) <= most * overlap["n_words"]

    name, new, keeps = (free_name(documents, stem) for stem in ("overlap", "new_text", "keeps"))
    others = [column for column in documents.columns if column != "text"]
    cleaned = find_overlap(documents, benchmark, others, name, cut, f"`{new}` string, `{keeps}` boolean")
    return cleaned.where(F.col(keeps)).select(
        *(F.col(new).alias(column) if column == "text" else F.col(column) for column in documents.columns))
