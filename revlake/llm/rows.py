"""Row-wise work on texts in Arrow batches, learning folds and labelled samples."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Characters handed to a function at once; a longer text comes alone and whole.
CHARS_PER_CALL = 2_000_000


def bounded(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about CHARS_PER_CALL in column ``place``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // CHARS_PER_CALL
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def give_back_memory() -> None:
    """Return freed memory to the system, also what the C library keeps for later, where it can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def add_columns(rows: DataFrame, start: Callable[[], Callable], added: str,
                inputs: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``rows`` and the columns ``added`` (a DDL string).

    ``start()`` runs once in each task and returns the function that gets the
    ``inputs`` as lists, a text column first, and returns one sequence for each
    added column.  Python processes outlive their tasks, so a task gives the memory
    of its batches back when it ends.
    """
    names = [*keep, *(name for name in inputs if name not in keep)]
    source = rows.select(*(rows[name] for name in names))
    places = [names.index(name) for name in inputs]
    new = StructType.fromDDL(added)
    schema = StructType(source.schema.fields[:len(keep)] + new.fields)
    types = [to_arrow_type(field.dataType) for field in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece in bounded(batch, places[0]):
                columns = compute(*(piece.column(place).to_pylist() for place in places))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:len(keep)], *map(pa.array, columns, types)], names=schema.names)
        del compute
        give_back_memory()

    return source.mapInArrow(run, schema)


def by_row(function: Callable) -> Callable:
    """Turn a function of one row's values into one of lists of values."""
    return lambda *columns: tuple(zip(*map(function, *columns)))


def free_name(rows: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``rows`` has that name."""
    taken = {name.lower() for name in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, crc32 of its id as text modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def sampled(rows: DataFrame, key: str, share: float) -> DataFrame:
    """About ``share`` of the rows, always the same ones, chosen by a hash of ``key``."""
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, learn: Column,
                   per_class: int, max_chars: int = 20_000) -> tuple[list[str], np.ndarray]:
    """A bounded sample of labelled texts for fitting a classifier.

    About ``per_class`` documents of either class, chosen by a hash of their id
    among those that ``learn`` admits, each of ``max_chars`` characters at most.
    Unlabelled rows do not count; a document labelled both 0 and 1 counts as 1.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & learn)
             .groupBy("doc_id").agg(F.max(label).alias("mark")))
    sizes = dict(marks.groupBy("mark").count().collect())
    chosen = None
    for mark, size in sizes.items():
        part = sampled(marks.where(F.col("mark") == mark), "doc_id", per_class / size)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return [], np.zeros(0, int)
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    found = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "mark", "text")
             .orderBy(F.xxhash64("doc_id", "text")).limit(4 * per_class).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return found["text"].to_pylist(), found["mark"].to_numpy().astype(int)
