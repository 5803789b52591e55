"""Toxicity of documents and the sentences that cause it.

Labels exist for whole documents only, so this is multiple-instance learning: a
document is a bag of sentences, each sentence gets a probability from its words,
and noisy-or joins them, ``1 - prod(1 - p)``.  Training fits the sentence scores
to the document labels; afterwards they tell which sentences offend.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from revlake.llm.rows import add_columns, by_row, labelled_texts

PARTS = re.compile(r"[^\W\d_]+|[.!?\n]")
SENTENCE = re.compile(r"[^.!?\n]+")
ENDS = (".", "!", "?", "\n")
#: Words whose weight a task remembers.
REMEMBERED = 300_000


@dataclass(frozen=True)
class SentenceModel:
    """Weights of words and of their beginnings, and the score of a sentence without any."""

    weights: dict[str, float]
    bias: float


def features(word: str) -> list[str]:
    """A word stands for itself and for its first letters, which inflected forms share."""
    return ["=" + word, *(word[:n] for n in (3, 4, 5) if len(word) >= n)]


class WordWeights(dict):
    """Weight of each word, worked out when first asked for; a sentence end is infinite."""

    def __init__(self, model: SentenceModel):
        super().__init__(dict.fromkeys(ENDS, np.inf))
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(name, 0.0) for name in features(word))
        if len(self) < REMEMBERED:
            self[word] = weight
        return weight


def fit(texts: list[str], marks: np.ndarray, rounds: int = 100, min_docs: int = 8,
        rate: float = 0.15, support: float = 1.5, clean_weight: float = 10.0) -> SentenceModel:
    """Fit sentence scores to document marks by Adam on the noisy-or likelihood.

    A feature gets a weight only if it matters to about ``support`` toxic texts or
    more (an L1 penalty of that size), and is in ``min_docs`` texts at least.  Clean texts weigh ``clean_weight`` times as much as toxic
    ones, as they are that much commoner and their many sentences must all stay
    low.  Without texts of both classes every score is low or high
    throughout.
    """
    if len(set(marks.tolist())) < 2:
        return SentenceModel({}, 5.0 if marks.any() else -12.0)
    ids: dict[str, int] = {}
    words, sentence, bag, seen_in = [], [], [], []
    for number, text in enumerate(texts):
        own = set()
        for part in SENTENCE.findall(text.lower()):
            found = PARTS.findall(part)
            if found:
                new = [ids.setdefault(word, len(ids)) for word in found]
                words += new
                own.update(new)
                sentence += [len(bag)] * len(new)
                bag.append(number)
        seen_in += own
    if not words:
        return SentenceModel({}, -12.0)
    words, sentence, bag = np.array(words), np.array(sentence), np.array(bag)
    documents_with = np.bincount(seen_in, minlength=len(ids))
    names: dict[str, int] = {}
    pairs = np.array([(number, names.setdefault(name, len(names)))
                      for word, number in ids.items() for name in features(word)])
    enough = np.bincount(pairs[:, 1], documents_with[pairs[:, 0]], len(names)) >= min_docs
    pairs = pairs[enough[pairs[:, 1]]]

    weights, bias = np.zeros(len(names)), -6.0
    step, size = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    balance = np.where(marks == 1, 1 / marks.mean(), clean_weight / (1 - marks.mean())) / (1 + clean_weight) / len(marks)
    penalty = support * balance[marks == 1][0]
    for turn in range(1, rounds + 1):
        of_word = np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(ids))
        logit = bias + np.bincount(sentence, of_word[words], len(bag))
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean = np.exp(np.bincount(bag, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts)))
        pull = np.where(marks == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * balance
        slope = pull[bag] * chance
        by_word = np.bincount(words, slope[sentence], len(ids))
        slopes = np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(names))
        slopes = np.where(weights == 0, np.sign(slopes) * np.maximum(np.abs(slopes) - penalty, 0),
                          slopes + penalty * np.sign(weights))
        slopes = np.append(slopes, slope.sum())
        step = 0.9 * step + 0.1 * slopes
        size = 0.99 * size + 0.01 * slopes ** 2
        move = rate * (step / (1 - 0.9 ** turn)) / (np.sqrt(size / (1 - 0.99 ** turn)) + 1e-9)
        moved = weights - move[:-1]
        weights = np.where(moved * weights < 0, 0.0, moved)
        bias -= move[-1]
    return SentenceModel({name: float(weights[n]) for name, n in names.items() if abs(weights[n]) > 1e-3}, float(bias))


def sentence_chance(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def scorer(model: SentenceModel):
    """A function from a text to its score and its offending sentences as (start, end, score)."""
    weights = WordWeights(model)

    def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        parts = PARTS.findall((text or "").lower())
        values = np.fromiter(map(weights.__getitem__, parts), float, len(parts))
        ends = np.isinf(values)
        number = np.cumsum(ends)
        logits = np.bincount(number[~ends], values[~ends])
        logits = logits[np.bincount(number[~ends], minlength=len(logits)) > 0]
        chances = np.minimum(sentence_chance(model.bias + logits), 1 - 1e-12)
        whole = float(-np.expm1(np.log1p(-chances).sum()))
        if not (chances >= 0.5).any():
            return whole, []
        found = []
        for part in SENTENCE.finditer(text):
            words = PARTS.findall(part.group().lower())
            chance = float(sentence_chance(model.bias + sum(map(weights.__getitem__, words))))
            if words and chance >= 0.5:
                found.append((part.start(), part.end(), chance))
        return whole, found

    return score


def train(documents: DataFrame, labels: DataFrame, learn: Column, per_class: int = 3000) -> SentenceModel:
    """Fit on a bounded sample of about ``per_class`` labelled documents of either class."""
    return fit(*labelled_texts(documents, labels, "toxic", learn, per_class))


def score_documents(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Per document: doc_id, score from 0 to 1, and the offending sentences.

    Every row is scored by its whole text; null and empty texts have no sentence
    and score 0.  Repeated rows stay.  ``sentences`` has start and end in
    characters and the score of each sentence of at least 0.5.
    """
    return add_columns(documents, lambda: by_row(scorer(model)),
                       "score double, sentences array<struct<start:int,end:int,score:double>>")
