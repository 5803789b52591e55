"""Documents whose sets of word shingles are nearly the same.

An exact join by Jaccard similarity.  Sets that are equal are one class from the
start.  For two classes of similarity ``t`` the sets differ in at most
``(1 - t) / (1 + t)`` of their joint size; cut the hash space into a few more
parts than that and at least one part holds the same shingles in both.  Hashes
of the parts therefore find every pair.  Classes that hang together by such parts
form families, which also hold sets that only share a passage.

Families are compared in tiles, one for each size band.  First come hashed bitmap
signatures alone, a small part of the sets' bytes: their bit counts bound the
overlap from above and break a family into those sets that may be similar.  The
sorted arrays of what is left are then intersected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.graphs import connected_components, saved
from revlake.llm.rows import add_columns, free_name

#: White space between words.
BLANKS = [*b"\t\n\v\f\r "]
BLANK = re.compile(rb"[\t-\r ]")
#: An odd number; its powers tell places in a word or shingle apart.
WEIGHT = 0x9E3779B97F4A7C15
#: Bytes of a text hashed at once, but for longer words.
BYTES_PER_BLOCK = 1 << 20
#: Each size band is so much wider than the one below.
BAND_GROWTH = 1.25
#: Parts beyond those that similar sets can differ in.
SPARE_PARTS = 2
#: No text of Spark's largest size has more shingles.
LARGEST_SET = 1 << 31
#: Sets in one slice of a tile of signatures.
SETS_PER_SLICE = 8_000
#: Shingles in one slice of a tile; larger tiles are compared slice by slice.
SHINGLES_PER_SLICE = 1_000_000
#: Shingles whose parts one task sorts.
SHINGLES_PER_TASK = 2_000_000
#: Buckets of the filter for rows to read again; its size does not grow with the corpus.
BUCKETS = 1 << 22


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    for _ in range(2):
        values = values ^ (values >> np.uint64(32))
        values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes:
    """The 64-bit hashes of a text's words, from sums over its bytes.

    A byte weighs the more the further it stands in the text; divided by the weight of the
    word's first byte, a word has the same sum wherever it stands.
    """

    def __init__(self) -> None:
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.values[BLANKS] = 0
        self.weights = self.inverse = np.ones(1, np.uint64)

    def reach(self, length: int) -> None:
        """Have weights for so many bytes."""
        if len(self.weights) < length:
            steps = np.full((2, max(length, 2 * len(self.weights))), [[WEIGHT], [pow(WEIGHT, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            self.weights, self.inverse = np.multiply.accumulate(steps, axis=1)

    def of(self, text: bytes) -> np.ndarray:
        """One hash for each word of ``text``, read in blocks that end between words."""
        found, start = [np.zeros(0, np.uint64)], 0
        while start < len(text):
            gap = BLANK.search(text, start + BYTES_PER_BLOCK)
            end = gap.start() if gap else len(text)
            sums = self.values[np.frombuffer(text, np.uint8, end - start, start)]
            inside = sums != 0
            inside[1:] &= ~inside[:-1]
            first = np.flatnonzero(inside)
            if len(first):
                self.reach(len(sums))
                sums *= self.weights[:len(sums)]
                found.append(mixed(np.add.reduceat(sums, first) * self.inverse[first]))
            start = end
        return np.concatenate(found)


def shingle_set(text: str | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, or of all words if there are fewer."""
    numbers = hashes.of((text or "").encode().lower())
    if not len(numbers):
        return numbers
    width = min(width, len(numbers))
    total = np.full(len(numbers) - width + 1, width, np.uint64)
    for shift in range(width):
        total = total * np.uint64(WEIGHT) + numbers[shift:shift + len(total)]
    total = np.sort(mixed(total))
    return total[changes(total)]


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


@dataclass(frozen=True)
class Bands:
    """Size bands, and how far sets of a band may differ at similarity ``threshold``."""

    threshold: float

    @lru_cache(maxsize=100_000)
    def starts(self, size: int) -> tuple[int, ...]:
        """The band of ``size`` and those above it that hold sets it may be similar to, by their lower ends."""
        low, found = 1, []
        while low * self.threshold <= size + 1e-9:
            high = self.end(low)
            if high >= size:
                found.append(low)
            low = high + 1
        return tuple(found)

    def starts_of(self, size: Column) -> Column:
        """The same as ``starts``, for a column of sizes."""
        lows = [1]
        while self.end(lows[-1]) < LARGEST_SET:
            lows.append(self.end(lows[-1]) + 1)
        ranges = F.array(*(F.struct(F.lit(low).cast("long").alias("low"), F.lit(self.end(low)).cast("long").alias("end"))
                           for low in lows))
        fits = lambda band: (band["end"] >= size) & (band["low"] * F.lit(float(self.threshold)) <= size + F.lit(1e-9))
        return F.transform(F.filter(ranges, fits), lambda band: band["low"])

    @staticmethod
    def end(low: int) -> int:
        """Largest size in the band that starts at ``low``."""
        return max(low, int(np.ceil(low * BAND_GROWTH)) - 1)

    def bits(self, low: int) -> int:
        """Length of the signatures compared in the band that starts at ``low``, a power of two."""
        return max(256, 1 << (2 * self.end(low) - 1).bit_length())

    def signature(self, found: np.ndarray) -> bytes:
        """The signature of a set for the highest of its bands; those of the lower bands fold out of it."""
        return parities(found, self.bits(self.starts(len(found))[-1])).tobytes()

    def differences(self, size: int, other: int) -> int:
        """Most elements that only one of two similar sets of these sizes can have."""
        return int((size + other) * (1 - self.threshold) / (1 + self.threshold) + 1e-9)

    def part_hashes(self, found: np.ndarray) -> np.ndarray:
        """One hash for each part of a set, for every band in which it is compared."""
        size, hashes, scrambled = len(found), [], mixed(found)
        for low in self.starts(size) if size else ():
            end = self.end(low)
            most = self.differences(size, min(end, int(size / self.threshold + 1e-9)))
            if not most:
                continue
            parts = self.differences(end, end) + 1 + SPARE_PARTS
            part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            first = np.flatnonzero(changes(part))
            label = np.uint64(low) << np.uint64(32)
            hashes.append(mixed(np.add.reduceat(scrambled, first) + mixed(part[first] + label)))
            if len(first) <= most:
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
                hashes.append(mixed(empty + label))
        return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def held_once(parts: list[np.ndarray], names: np.ndarray) -> list[np.ndarray]:
    """The parts of several sets, those of sets that hang together all left to the one with the smallest name.

    Each other set gets one part instead that only it and that set share, so the
    same sets hang together, by one link each, however many parts they have in common.
    """
    by_name = np.argsort(signed(names), kind="stable")
    owner = np.repeat(np.argsort(by_name), [*map(len, parts)])
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    changed = changes(values)
    first, part = np.flatnonzero(changed), np.cumsum(changed) - 1
    lead, before = np.arange(len(parts)), None
    while not np.array_equal(lead, before):
        before, lowest = lead, np.minimum.reduceat(lead[owner], first)[part]
        lead = before.copy()
        np.minimum.at(lead, owner, lowest)
        np.minimum.at(lead, before[owner], lowest)
        lead = lead[lead]
    other = np.flatnonzero(lead != np.arange(len(parts)))
    pair = mixed(mixed(names[by_name[lead[other]]]) + names[by_name[other]])
    values = np.concatenate([values[first], pair, pair])
    owner = by_name[np.concatenate([lead[owner[first]], lead[other], other])]
    values = values[np.argsort(owner, kind="stable")]
    return np.split(values, np.cumsum(np.bincount(owner, minlength=len(parts)))[:-1])


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays without repeats."""
    place = np.searchsorted(right, left)
    return int((right[np.minimum(place, len(right) - 1)] == left).sum())


def parities(found: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap that tells whether an odd number of a set's shingles falls on each bit."""
    return np.packbits((np.bincount((found & np.uint64(bits - 1)).astype(int), minlength=bits) & 1).astype(bool))


def folded(signature: bytes, bits: int) -> np.ndarray:
    """A signature shortened to ``bits``, as if it had been made with that length."""
    return np.bitwise_xor.reduce(np.frombuffer(signature, np.uint8).reshape(-1, bits // 8), axis=0)


def possible_pairs(signatures: np.ndarray, sizes: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each set and the ones before it that may be similar; ``sizes`` ascend.

    Two sets differ in at least as many shingles as their signatures in bits.
    """
    words = signatures.view(np.uint64)
    for row in range(1, len(sizes)):
        first = np.searchsorted(sizes, sizes[row] * threshold - 1e-9)
        apart = np.bitwise_count(words[first:row] ^ words[row]).sum(1, dtype=np.int32)
        joint = sizes[first:row] + sizes[row]
        yield row, first + np.flatnonzero(apart * (1 + threshold) <= joint * (1 - threshold) + 1e-9)


def possible_links(signatures: np.ndarray, sizes: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs that connect all sets which pairs of possibly similar sets connect; ``sizes`` ascend."""
    group, links = np.arange(len(sizes)), []
    for row, near in possible_pairs(signatures, sizes, threshold):
        names, place = np.unique(group[near], return_index=True)
        links += [(int(other), row) for other in near[place]]
        if len(names) > 1:
            group[:row][np.isin(group[:row], names)] = names[0]
        if len(names):
            group[row] = names[0]
    return links


def links_in_tile(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Pairs that signatures or sizes rule out, or that are connected already, are skipped.
    """
    order = sorted(range(len(sets)), key=lambda number: len(sets[number]))
    sizes = np.array([len(sets[number]) for number in order])
    bits = Bands(threshold).bits(int(sizes[-1]))
    signatures = np.array([parities(sets[number], bits) for number in order])
    group, links = np.arange(len(sets)), []
    for row, near in possible_pairs(signatures, sizes, threshold):
        for other in near[::-1]:
            if group[other] == group[row]:
                continue
            left, right = sets[order[row]], sets[order[other]]
            both = overlap(left, right)
            if both >= threshold * (len(left) + len(right) - both) - 1e-9:
                links.append((order[row], order[other]))
                group[group == group[row]] = group[other]
    return links


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``threshold``.  A text with fewer words is one shingle;
    null texts and texts without words have none, link with nothing and keep
    their own id.  A null doc_id never names a component unless all its members
    are null.  Repeated rows stay and link with each other.
    """
    return grouped(documents, width, threshold).select("doc_id", "n_shingles", "component_id")


def grouped(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """The rows of ``near_duplicates`` with a hash of their id and text, row, and their group, root: null without words."""
    bands = Bands(threshold)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def profile():
        hashes, seen = WordHashes(), set()

        def once(name, found):
            """A class's parts and signature when the task first meets it: copies of one text add nothing."""
            if name is None or name in seen:
                return found[:0], None
            seen.add(name)
            return bands.part_hashes(found), bands.signature(found)

        def describe(texts):
            sets = [shingle_set(text, hashes, width) for text in texts]
            names = [int(signed(mixed(found + np.uint64(len(found))).sum(keepdims=True))[0]) if len(found) else None for found in sets]
            parts, signatures = zip(*map(once, names, sets))
            parts = held_once(parts, np.array([name or 0 for name in names], np.int64).view(np.uint64))
            return [*map(len, sets)], names, [*map(signed, parts)], signatures
        return describe

    profiles = saved(add_columns(keyed, profile, "n_shingles long, class long, parts array<long>, signature binary",
                                 keep=("doc_id", "row")), "shingle-profiles")
    tasks = -(-(profiles.agg(F.sum("n_shingles")).first()[0] or 1) // SHINGLES_PER_TASK)
    parts = profiles.select("class", F.explode("parts").alias("part")).repartition(max(8, tasks), "part")
    # Parts are shuffled once. One that very many sets share comes once from each batch of texts, so no task gets them all.
    edges = parts.select(F.min("class").over(Window.partitionBy("part")).alias("a"), F.col("class").alias("b")).where("a < b")
    families = saved(connected_components(edges), "families")

    # Only the first copy in each task has a signature, so a text with very many copies brings few rows here.
    members = saved(profiles.where("signature is not null").join(families.withColumnRenamed("node", "class"), "class").groupBy("class", "root")
                    .agg(F.min("row").alias("row"), F.first("n_shingles").alias("size"),
                         F.max("signature").alias("signature")), "members")
    closer = connected_components(compare_signatures(members, bands)).withColumnRenamed("node", "class")
    wanted = saved(members.select("class", "row", "size").join(closer, "class"), "closer-members")
    links = compare_families(keyed, wanted, width, bands)
    roots = connected_components(links).withColumnRenamed("node", "class")
    classes = (profiles.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
               .join(roots, "class", "left").withColumn("root", F.coalesce("root", "class")))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "root").select("class", "root", "component_id")
    return profiles.join(named, "class", "left").select(
        "doc_id", "row", "root", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def tiles_of(members: DataFrame, bands: Bands, weight: Column, most: int) -> DataFrame:
    """Each of ``members`` (root, class, size and more) in every tile where it is compared.

    A tile is a family's size band: root, band, first, second.  Where the band's
    ``weight`` exceeds ``most``, it is cut into slices and each pair of slices is a tile.
    """
    placed = members.withColumn("band", F.explode(bands.starts_of(F.col("size"))))
    slices = (placed.groupBy("root", "band").agg(F.sum(weight).alias("all"), F.count("*").alias("members"))
              .where("members > 1").select("root", "band", F.ceil(F.col("all") / most).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("class"), F.col("slices")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    return (placed.join(slices, ["root", "band"]).withColumn("own", own).select("*", others.alias("other"))
            .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
            .drop("slices", "own", "other"))


def link_table(names: list[int], found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([names[a] for a, _ in found], pa.int64()),
                     "b": pa.array([names[b] for _, b in found], pa.int64())})


def compare_signatures(members: DataFrame, bands: Bands) -> DataFrame:
    """Links (a, b) that connect the classes of each family which their signatures do not keep apart."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        bits = bands.bits(table["band"][0].as_py())
        signatures = np.array([folded(one, bits) for one in table["signature"].to_pylist()])
        return link_table(table["class"].to_pylist(),
                          possible_links(signatures, table["size"].to_numpy(), bands.threshold))

    return (tiles_of(members.drop("row"), bands, F.lit(1), SETS_PER_SLICE)
            .groupBy("root", "band", "first", "second").applyInArrow(compare, "a long, b long"))


def compare_families(keyed: DataFrame, wanted: DataFrame, width: int, bands: Bands) -> DataFrame:
    """Links (a, b) between classes, found by comparing each family of ``wanted`` within its size bands."""
    buckets = wanted.select(F.pmod("row", F.lit(BUCKETS)).alias("bucket")).distinct().toArrow()["bucket"].to_numpy()
    read_again = np.zeros(BUCKETS, bool)
    read_again[buckets] = True

    def start():
        hashes, seen = WordHashes(), set()

        def sets(texts, rows):
            found = []
            for text, row in zip(texts, rows):
                fresh = read_again[row % BUCKETS] and row not in seen
                if fresh:
                    seen.add(row)
                found.append(shingle_set(text, hashes, width).tobytes() if fresh else None)
            return (found,)
        return sets

    arrays = add_columns(keyed, start, "shingles binary", ("text", "row"), ("row",)).where("shingles is not null")

    def compare(table: pa.Table) -> pa.Table:
        rows = dict(zip(table["class"].to_pylist(), table["shingles"].to_pylist()))
        return link_table([*rows], links_in_tile([np.frombuffer(one, np.uint64) for one in rows.values()], bands.threshold))

    tiles = tiles_of(wanted, bands, F.col("size"), SHINGLES_PER_SLICE).drop("size")
    return (tiles.join(arrays, "row").groupBy("root", "band", "first", "second")
            .applyInArrow(compare, "a long, b long"))


def keep_one(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, one with the smallest doc_id.

    Each row counts by itself, also if others have its id; one without an id stays
    only if its whole group has none.  Rows without words are no duplicates and stay.
    """
    members = grouped(documents, width, threshold).where("root is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    groups = members.groupBy("root").agg(first.alias("first"), F.count("*").alias("rows")).where(F.col("rows") > 1)
    repeats = saved(members.groupBy("root", "row").agg(F.count("*").alias("n")).join(groups, "root")
                    .select("row", (F.col("row") == F.col("first")).alias("stays"), "n").where("n > 1 or not stays"), "repeats")
    key = free_name(documents, "row")
    keyed, repeats = documents.withColumn(key, F.xxhash64("doc_id", "text")), repeats.withColumnRenamed("row", key)
    once = keyed.join(repeats.where("stays"), key, "left_semi").dropDuplicates([key])
    return keyed.join(repeats, key, "left_anti").unionByName(once).select(documents.columns)
