"""Log-probabilities of texts under a log-bilinear language model.

Words count over the whole training part of the corpus.  Each word that occurs often
enough there has a vector of its own, so their number grows with the corpus.  Words
are put into classes by how often they occur; the model predicts a word's class from
the two words before it, and then the word within its class.  Each of the two has a
vector, and their sum is compared with the vectors of the classes and of the class's
words, which costs about twice the square root of the number of words.

Noise-contrastive estimation trains both steps on all texts, in parts of some million
tokens that depend on the texts alone, and the parts' vectors are averaged.  Words
without a vector share classes in which a word's chance follows its count, so that all
probabilities add up to one, with one unseen word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.graphs import saved
from revlake.llm.rows import add_columns, give_back_memory

#: Stands for the end of a text among the words, which are never empty.
END = b""
#: Words whose counts every task knows; those with a vector, and how often such a word occurs at least.
#: The first two bound a task's memory.  Numbers of the words with a vector and of classes fit 16 bits.
KNOWN_WORDS, OWN_WORDS, LEAST_COUNT = 200_000, 65_000, 100
#: Tokens that one task learns from, and that it mixes at once.
PART, MIXED = 16_000_000, 500_000
WIDTH, CLASS_NOISE, WORD_NOISE, BATCH, RATE = 15, 32, 1, 2048, 0.05


def tokens_of(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A-Z in lower case, and the end; null has only the end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


@dataclass
class Vocabulary:
    """What every task knows of the corpus: words of bounded number by falling count, the end first, and totals.

    The first ``own`` words have vectors.  A state is the number of such a word or,
    after those, of the class that the others share with words of similar count.
    """

    words: list[bytes]
    counts: np.ndarray
    own: int
    total: int
    distinct: int
    numbers: dict[bytes, int] = field(init=False)

    def __post_init__(self):
        self.numbers = {word: number for number, word in enumerate(self.words)}
        weights, rest = self.counts[:self.own] + 0.5, self.counts[self.own:]
        reached = np.cumsum(weights[1:]) - weights[1:]
        bands = reached * (int(self.own ** 0.5) + 1) // max(weights[1:].sum(), 1)
        classes = np.append(0, 1 + np.unique(bands, return_inverse=True)[1])
        shared = np.unique(np.log2(rest.max(initial=1) / rest).astype(int), return_inverse=True)[1]
        unknown = shared.max(initial=-1) + 1
        masses = np.bincount(shared, rest + 0.5, unknown + 1).astype(float)
        masses[-1] = self.total - self.counts.sum() + 0.5 * (self.distinct - np.count_nonzero(self.counts)) + 0.5
        #: State of each word, with that of unknown words last, and the word's share of a shared class.
        self.states = np.concatenate([np.arange(self.own), self.own + shared, [self.own + unknown]]).astype(np.uint16)
        self.inner = np.concatenate([np.zeros(self.own), np.log10(rest + 0.5) - np.log10(masses[shared]), -np.log10(masses[-1:])])
        #: Class of each state, its share of all tokens, the first word of each class of own words, and shares within these.
        self.classes = np.append(classes, classes.max() + 1 + np.arange(unknown + 1))
        sizes = np.bincount(self.classes, np.append(weights, masses))
        self.class_shares = sizes / sizes.sum()
        self.edges = np.searchsorted(classes, np.arange(classes.max() + 2))
        self.word_shares = weights / sizes[classes]

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 where unknown."""
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))


def count_words(documents: DataFrame, learn: Column) -> DataFrame:
    """How often each token occurs in the documents that ``learn`` admits: word, n."""
    def start():
        def count(texts):
            counts = Counter()
            for text in texts:
                counts.update(tokens_of(text))
            return ([[*counts.items()]] + [[]] * (len(texts) - 1),)
        return count

    return (add_columns(documents.where(learn), start, "words array<struct<word:binary, n:long>>", keep=())
            .select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n")))


def at_least(steps: list, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    reached, least = 0, steps[0]["n"] + 1 if steps else 1
    for step in steps:
        reached += step["words"]
        if reached > most:
            break
        least = step["n"]
    return least


def summarise(counts: DataFrame) -> Vocabulary:
    """Collect the commonest words, KNOWN_WORDS at most, and the totals of all."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    common = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(KNOWN_WORDS).collect()
    is_end = F.col("word") == F.lit(END)
    ends = counts.where(is_end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = (counts.where((F.col("n") >= at_least(common, KNOWN_WORDS)) & ~is_end).toArrow()
             .sort_by([("n", "descending"), ("word", "ascending")]))
    numbers = np.append(ends, known["n"].to_numpy()).astype(float)
    own = 1 + min(int(np.count_nonzero(numbers[1:] >= LEAST_COUNT)), OWN_WORDS)
    return Vocabulary([END, *known["word"].to_pylist()], numbers, own, totals["total"], totals["distinct"])


def rows_at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Rows of a table; places are known to be inside, which makes this much faster than an index."""
    return table.take(places, 0, mode="clip")


def log_sums(scores: np.ndarray) -> np.ndarray:
    """Logarithm of each column's sum of exponentials."""
    highest = scores.max(0)
    scores -= highest
    return highest + np.log(np.exp(scores, out=scores).sum(0))


class Bilinear:
    """Vectors of the two words before, of classes and of words; their last entries are offsets.

    All lie in one table: states as first and as second word before, one more of
    either for the start of a text, then classes, then words.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.start = len(vocabulary.classes)
        sizes = [self.start + 1, self.start + 1, len(vocabulary.class_shares), vocabulary.own]
        self.second, self.classes, self.words, end = np.cumsum(sizes).tolist()
        self.table = np.zeros((end, WIDTH + 1), np.float32)
        self.table[:self.classes, :WIDTH] = np.random.default_rng(1).normal(0, 0.1, (self.classes, WIDTH))
        self.table[:self.second, WIDTH] = 1
        self.table[self.classes:self.words, WIDTH] = np.log(vocabulary.class_shares)
        self.table[self.words:, WIDTH] = np.log(vocabulary.word_shares)
        self.moved = np.zeros(end, np.float32)
        self.class_reach, self.word_reach = (np.append(0, np.cumsum(shares)) for shares in (vocabulary.class_shares, vocabulary.word_shares))
        self.class_level = np.log(CLASS_NOISE * vocabulary.class_shares).astype(np.float32)
        self.word_level = np.log(WORD_NOISE * vocabulary.word_shares).astype(np.float32)

    def expected(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return rows_at(self.table, first) + rows_at(self.table, self.second + second)

    def move(self, places: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of each place of the table and go a step along them, shorter the more it has moved."""
        order = np.argsort(places)
        places = places[order]
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        places, slopes = places[starts], np.add.reduceat(rows_at(slopes, order), starts)
        moved = self.moved[places] + np.einsum("nw,nw->n", slopes, slopes) / np.float32(WIDTH + 1)
        self.moved[places] = moved
        self.table[places] = rows_at(self.table, places) + slopes * (RATE / np.sqrt(moved + np.float32(1e-6)))[:, None]

    def train(self, first: np.ndarray, second: np.ndarray, state: np.ndarray, chance: np.random.Generator) -> None:
        """One step: tell classes from classes drawn by their share, and words from words drawn within their class."""
        known, context = self.vocabulary, self.expected(first, second)
        own_class = known.classes[state]
        drawn = np.searchsorted(self.class_reach[1:-1], chance.random(CLASS_NOISE), "right")
        vectors, others = (rows_at(self.table, self.classes + some) for some in (own_class, drawn))
        pull = 1 / (1 + np.exp(np.einsum("nw,nw->n", context, vectors) - self.class_level[own_class]))
        push = -1 / (1 + np.exp(self.class_level[drawn] - context @ others.T))
        moved = pull[:, None] * vectors + push @ others
        places = [first, self.second + second, self.classes + own_class, self.classes + drawn]
        slopes = [moved, moved, pull[:, None] * context, push.T @ context]

        inner = np.flatnonzero(state < known.own)
        inner = inner[np.diff(known.edges)[own_class[inner]] > 1]
        if len(inner):
            low, high = (known.edges[own_class[inner] + side] for side in (0, 1))
            reach = chance.uniform(self.word_reach[low], self.word_reach[high], (WORD_NOISE, len(inner)))
            noise = np.searchsorted(self.word_reach, reach, "right") - 1
            choices = np.vstack([state[inner], np.clip(noise, low, high - 1)])
            vectors, near = rows_at(self.table, self.words + choices), rows_at(context, inner)
            gain = -1 / (1 + np.exp(self.word_level[choices] - np.einsum("jnw,nw->jn", vectors, near)))
            gain[0] += 1
            moved[inner] += np.einsum("jn,jnw->nw", gain, vectors)
            places.append(self.words + choices.ravel())
            slopes.append((gain[:, :, None] * near).reshape(-1, WIDTH + 1))
        moved[:, WIDTH] = 0
        self.move(np.concatenate(places), np.concatenate(slopes))

    def log_chances(self, first: np.ndarray, second: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Normalised natural logarithms of each state's chance after the two before it."""
        known, context = self.vocabulary, self.expected(first, second)
        own_class = known.classes[state]
        logs = np.einsum("nw,nw->n", context, rows_at(self.table, self.classes + own_class))
        for start in range(0, len(state), BATCH):
            logs[start:start + BATCH] -= log_sums(self.table[self.classes:self.words] @ context[start:start + BATCH].T)
        order = np.argsort(own_class.astype(np.uint16), kind="stable")
        parts = np.searchsorted(own_class[order], np.arange(len(known.edges)))
        for low, high, start, end in zip(known.edges, known.edges[1:], parts, parts[1:]):
            vectors = self.table[self.words + low:self.words + high]
            at_once = 1 + (1 << 17) // max(len(vectors), 1)
            for begin in range(start, end, at_once) if len(vectors) > 1 else ():
                some = order[begin:min(begin + at_once, end)]
                scores = vectors @ rows_at(context, some).T
                logs[some] += scores[state[some] - low, np.arange(len(some))] - log_sums(scores)
        return logs


def with_context(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two states before each state, and the states, of some texts in a row; ``start`` stands before a text."""
    none = np.array([start])
    return (np.concatenate([np.concatenate([none, none, found])[:len(found)] for found in texts]),
            np.concatenate([np.concatenate([none, found])[:len(found)] for found in texts]),
            np.concatenate(texts).astype(np.int64))


def in_runs(texts: list[np.ndarray], size: int) -> list[list[np.ndarray]]:
    """Texts in runs of about ``size`` tokens."""
    runs = np.cumsum([len(text) for text in texts]) // size
    return [texts[start:end] for start, end in zip(*(lambda cuts: (cuts, [*cuts[1:], len(texts)]))(
        np.flatnonzero(np.diff(runs, prepend=-1)).tolist()))]


def train(texts: DataFrame, vocabulary: Vocabulary) -> Bilinear:
    """Train on all ``texts`` (key, states): one pass over each part, then the mean of each vector by how far it moved."""
    names = [f"v{column}" for column in range(WIDTH + 1)]

    def learn(key: tuple, rows: pa.Table) -> pa.Table:
        model, chance = Bilinear(vocabulary), np.random.default_rng(key[0].as_py())
        states = [np.frombuffer(text, np.uint16) for text in rows.sort_by("key")["states"].to_pylist()]
        for some in in_runs([states[place] for place in chance.permutation(len(states))], MIXED):
            context = with_context(some, model.start)
            order = chance.permutation(len(context[2]))
            for place in range(0, len(order), BATCH):
                model.train(*(part[order[place:place + BATCH]] for part in context), chance)
        places = np.flatnonzero(model.moved)
        found = pa.table([places, model.moved[places], *model.table[places].T], ["place", "moved", *names])
        del states, model
        give_back_memory()
        return found

    model, parts = Bilinear(vocabulary), 1 + vocabulary.total // PART
    found = (texts.groupBy(F.pmod("key", F.lit(parts)).alias("part"))
             .applyInArrow(learn, "place long, moved float, " + ", ".join(f"{name} float" for name in names))
             .groupBy("place").agg(*((F.sum(F.col(name) * F.col("moved")) / F.sum("moved")).cast("float").alias(name) for name in names))
             .toArrow())
    if found.num_rows:
        model.table[found["place"].to_numpy()] = np.column_stack([found[name].to_numpy() for name in names])
    return model


def number_words(documents: DataFrame, learn: Column, vocabulary: Vocabulary) -> DataFrame:
    """Per row its states as 16-bit numbers, its count-based scores, and words that tasks do not know."""
    def start():
        mass = np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))
        count_logs = np.append(np.log10(vocabulary.counts + 0.5), 0.0)
        is_known = np.append(vocabulary.counts > 0, False)
        task, done = TaskContext.get().partitionId() << 40, 0

        def number(texts):
            nonlocal done
            found = []
            for text in texts:
                words = tokens_of(text)
                numbers = vocabulary.look_up(words)
                rare = Counter(words[place] for place in np.flatnonzero(numbers < 0).tolist())
                found.append((task + done, len(words), int(is_known[numbers].sum()), float(count_logs[numbers].sum() - len(words) * mass),
                              float(vocabulary.inner[numbers].sum()), vocabulary.states[numbers].tobytes(), [*rare.items()]))
                done += 1
            return tuple(zip(*found))
        return number

    return add_columns(documents.select("doc_id", "text", learn.alias("learn")), start,
                       "row long, n_tokens long, known long, base double, inner double, states binary, "
                       "rare array<struct<word:binary, n:long>>", keep=("doc_id", "learn"))


def score_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Learns from the documents that ``learn`` admits and scores every row's whole
    text.  ``score`` is the model's log10 probability of the text, ``base_score``
    that of a word count with half a count for every word.  A null or empty text
    is only its end.  Repeated rows count and stay.
    """
    counts = saved(count_words(documents, learn), "word-counts")
    vocabulary = summarise(counts)
    numbered = saved(number_words(documents, learn, vocabulary), "numbered-texts")
    model = train(numbered.where("learn").select(F.xxhash64("doc_id", "states").alias("key"), "states"), vocabulary)

    def start():
        def score(texts):
            sums = []
            for some in in_runs([np.frombuffer(text, np.uint16) for text in texts], MIXED):
                logs = model.log_chances(*with_context(some, model.start)).astype(float) / np.log(10)
                sums.extend(np.add.reduceat(logs, np.cumsum([0, *map(len, some[:-1])])).tolist())
            return (sums,)
        return score

    kept = ("row", "doc_id", "n_tokens", "known", "base", "inner")
    scored = add_columns(numbered, start, "model double", inputs=("states",), keep=kept)
    rare = (numbered.select("row", F.inline("rare")).join(counts.withColumnRenamed("n", "count"), "word", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("more"),
                                F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs")))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("model") + F.col("inner") + logs).alias("score"))
