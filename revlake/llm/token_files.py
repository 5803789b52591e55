"""Token ids in binary files for training.

A file holds whole documents in order of their id.  The ids are replaced by
their frequency rank within the file, so that common tokens have small numbers,
and each number takes one to four bytes.  How many is told by two bits in a
separate run of control bytes, which a table lookup turns into the places of
four numbers at once.

Layout, little-endian: MAGIC; the numbers of documents, tokens, distinct ids and
data bytes (u64 each); doc ids (i64); null doc ids (u8); tokens per document
(u64); ids by rank (u32); control bytes; data bytes.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlake.llm.rows import add_columns, bounded

MAGIC = b"TOKRANK1"
TOKENIZER_FILE = "word_bpe_49k.json"
#: How the tokenizer splits a normalised word; the library runs its merges on each part.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Tokens after which a task closes a file, and words that a worker remembers.
TOKENS_PER_FILE, REMEMBERED = 6_000_000, 400_000
#: For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    size = LENGTHS[control].ravel()[:count]
    start = np.cumsum(size) - size
    padded = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    values = padded[start]
    for byte in (1, 2, 3):
        longer = np.flatnonzero(size > byte)
        values[longer] |= padded[start[longer] + byte] << np.uint32(8 * byte)
    return values


def to_file(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """The content of one file; each document is its ids as 32-bit numbers."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    counts = np.bincount(ids) if len(ids) else np.zeros(0, int)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    control, data = pack(ranks[ids])
    head = np.array([len(documents), len(ids), len(by_rank), len(data)], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array([key or 0 for key in doc_ids], "<i8").tobytes(),
                     np.array([key is None for key in doc_ids], np.uint8).tobytes(),
                     np.array([len(ids) // 4 for ids in documents], "<u8").tobytes(),
                     by_rank.astype("<u4").tobytes(), control, data])


def from_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Doc ids, tokens per document and all ids of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    documents, tokens, distinct, size = np.frombuffer(content, "<u8", 4, 8).tolist()
    place = 40
    parts = []
    for kind, count in (("<i8", documents), ("u1", documents), ("<u8", documents), ("<u4", distinct),
                        ("u1", -(-tokens // 4)), ("u1", size)):
        parts.append(np.frombuffer(content, kind, count, place))
        place += parts[-1].nbytes
    keys, null, lengths, by_rank, control, data = parts
    ids = by_rank[unpack(control, data, tokens)] if tokens else np.zeros(0, "<u4")
    return [None if gone else key for key, gone in zip(keys.tolist(), null.tolist())], lengths.astype(np.int64), ids


class WordTokenizer(dict):
    """Ids of words as 32-bit numbers, from the tokenizers library when a word is first seen.

    The library joins no token over white space, so each distinct word is
    normalised, split and merged once, and a text's ids are those of its words.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.library = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        self.letters = dict(zip(shown, shown)) | {byte: 256 + place for place, byte in enumerate(hidden)}

    @classmethod
    @lru_cache(maxsize=1)
    def from_folder(cls, folder: str) -> WordTokenizer:
        """The tokenizer of a folder; later tasks of the same worker get it with all it remembers."""
        return cls(os.path.join(folder, TOKENIZER_FILE))

    def __missing__(self, word: str) -> bytes:
        if "<|" in word:
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        elif word.isascii():
            ids = b"".join(map(self.merge, PARTS.findall(word.lower())))
        else:
            ids = b"".join(map(self.merge, PARTS.findall(self.library.normalizer.normalize_str(word))))
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def merge(self, part: str) -> bytes:
        """Ids of one part of a word, whose bytes the vocabulary writes as letters."""
        ids = self.parts.get(part)
        if ids is None:
            letters = part.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.library.model.tokenize(letters)]).tobytes()
            if len(self.parts) < REMEMBERED:
                self.parts[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """A text's ids, as the library gives them without special tokens; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def save(content: bytes, folder: str, name: str) -> None:
    """Write a file under another name first, so that a lost task leaves no half file."""
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    draft = f"{place}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(content)
    store.move(draft, f"{place}/{name}")


def write_token_files(documents: DataFrame, folder: str, tokenizer_folder: str, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and write them to ``folder`` in ascending order of doc_id.

    ``folder`` is a path or address that pyarrow can write to.  Each document ends
    with ``end_id``.  Null ids come first; rows with the same id are in an order
    fixed by their text.  Returns the files written: file, tokens.  A task that
    runs again writes the same files.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange(*order).sortWithinPartitions(*order))

    def run(batches):
        tokenizer = WordTokenizer.from_folder(tokenizer_folder)
        end = np.array([end_id], "<u4").tobytes()
        task, number = TaskContext.get().partitionId(), 0
        keys, texts, size = [], [], 0

        def close():
            name = f"part-{task:06d}-{number:06d}.tokens"
            save(to_file(keys, texts), folder, name)
            return pa.RecordBatch.from_pydict({"file": [name], "tokens": [size]})

        for batch in batches:
            for piece in bounded(batch, 1):
                new = [tokenizer.encode(text) + end for text in piece.column(1).to_pylist()]
                keys += piece.column(0).to_pylist()
                texts += new
                size += sum(map(len, new)) // 4
                if size >= TOKENS_PER_FILE:
                    yield close()
                    number, keys, texts, size = number + 1, [], [], 0
        if keys:
            yield close()

    return rows.mapInArrow(run, "file string, tokens long")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document of the ``files`` in ``folder``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    contents = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*.tokens").load(folder)
                .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))

    def digest(content, starts):
        rows = []
        for one, start in zip(content, starts):
            keys, lengths, ids = from_file(one)
            ends = np.cumsum(lengths)
            raw = ids.astype("<u4").tobytes()
            rows.append([dict(doc_id=key, start=start + end - size, n_tokens=size,
                              ids_crc32=zlib.crc32(raw[4 * (end - size):4 * end]))
                         for key, end, size in zip(keys, ends.tolist(), lengths.tolist())])
        return (rows,)

    kind = "array<struct<doc_id:long, start:long, n_tokens:long, ids_crc32:long>>"
    return (add_columns(contents.join(first, "file"), lambda: digest, f"documents {kind}", ("content", "first"), ())
            .select(F.inline("documents")))
