"""Learned operators: held-out accuracy on made-up texts, and odd input."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlake.llm import language_model, quality, rules, toxicity

WORDS = [a + b + c for a in ("lo", "mi", "ta", "ru", "se") for b in ("ber", "lan", "ko", "vit") for c in ("", "en", "a", "ot")]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; every fifth document insults in one sentence, every fourth is junk."""
    chance = random.Random(2)
    rows, marks = [], []
    for number in range(600):
        sentences = [" ".join(chance.choice(WORDS) for _ in range(chance.randrange(4, 12))) for _ in range(chance.randrange(5, 20))]
        toxic, junk = number % 5 == 0, number % 4 == 0
        if toxic:
            sentences[chance.randrange(len(sentences))] += " " + chance.choice(["zoggish", "zoggy", "drumbel"])
        text = ". ".join(sentences)
        if junk:
            text = " ".join(f"{word} {word} #" for word in text.split())
        rows.append((number, text, 0.1))
        marks.append((number, int(not junk), int(toxic)))
    rows += [(600, None, 0.1), (601, "", 0.1), (None, "ta", 0.1)]
    marks += [(1, None, None), (None, 1, 1), (2, 1, 0)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score double"),
            spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))


def accuracy(scores, wrong, least=0.5):
    found = {row["doc_id"]: row["score"] for row in scores.collect()}
    assert all(0 <= score <= 1 for score in found.values()) and len(found) == 603
    held_out = [number for number in range(600) if number % 7 == 3]
    return np.mean([(found[number] >= least) == wrong(number) for number in held_out])


def test_toxic_documents_and_sentences(labelled, spark):
    documents, labels = labelled
    scores = toxicity.score_documents(documents, toxicity.train(documents, labels, F.col("doc_id") % 7 != 3))
    assert accuracy(scores, lambda number: number % 5 == 0) > 0.95
    text = dict(documents.select("doc_id", "text").collect())
    for row in scores.where("doc_id % 7 = 3 and doc_id % 5 = 0 and size(sentences) > 0").collect():
        assert any(word in text[row["doc_id"]][one["start"]:one["end"]] for one in row["sentences"] for word in ("zogg", "drumbel"))
    none = toxicity.train(documents, labels.limit(0), F.lit(True))
    assert toxicity.score_documents(documents, none).count() == 603


def test_quality_from_good_and_unlabelled_texts(labelled):
    documents, labels = labelled
    model = quality.train(documents, labels, F.col("doc_id") % 7 != 3)
    assert 0.6 < model.prior < 0.9
    assert accuracy(quality.score_documents(documents, model), lambda number: number % 4 != 0, 0.7) > 0.95
    assert quality.score_documents(documents, quality.train(documents, labels.limit(0), F.lit(True))).count() == 603


def test_quality_learns_from_all_unlabelled_texts_in_parts(labelled, monkeypatch):
    documents, labels = labelled
    monkeypatch.setattr(quality, "ROWS_PER_PART", 250)
    model = quality.train(documents, labels, F.col("doc_id") % 7 != 3)
    again = quality.train(documents.repartition(7), labels, F.col("doc_id") % 7 != 3)
    assert np.allclose(model.weights, again.weights) and np.isclose(model.prior, again.prior)
    assert accuracy(quality.score_documents(documents, model), lambda number: number % 4 != 0, 0.7) > 0.95


def test_rules_reject_junk_and_read_the_same_in_spark(labelled):
    documents, labels = labelled
    learned = rules.train(documents, labels, F.col("doc_id") % 7 != 3)
    assert learned and all(">=" in line or "<" in line for line in rules.describe(learned))
    found = rules.document_statistics(documents).withColumn("kept", rules.verdict(learned)).where("doc_id % 7 = 3 and doc_id < 600").collect()
    assert np.mean([row["kept"] == (row["doc_id"] % 4 != 0) for row in found]) > 0.95
    counts = np.array([[row[name] for name in rules.COUNTS] for row in found])
    rejected = np.any([rules.covers(rule, rules.ratios(counts)) for rule in learned], axis=0)
    assert [row["kept"] for row in found] == (~rejected).tolist()
    assert rules.train(documents, labels.limit(0), F.lit(True)) == []


def vocabulary_of(counts: dict[bytes, int], own: int, unknown: int = 0) -> language_model.Vocabulary:
    """A vocabulary of the given words and of ``unknown`` others that occur once."""
    sizes = np.array([*counts.values()], float)
    return language_model.Vocabulary([*counts], sizes, own, int(sizes.sum()) + unknown, len(counts) + unknown)


def test_chances_of_all_words_add_up_to_one_and_training_helps():
    counts = {b"": 3000, **{b"word %d" % number: 3000 - number for number in range(40)}, b"rare": 9, b"rarer": 2}
    vocabulary = vocabulary_of(counts, 41, unknown=5)
    state = np.tile(np.arange(41), 3000)
    chance = np.random.default_rng(0)
    model = language_model.Bilinear(vocabulary)
    context = language_model.with_context([state], model.start)
    before = model.log_chances(*context).mean()
    for _ in range(3):
        order = chance.permutation(len(state))
        for start in range(0, len(order), 2000):
            model.train(*(part[order[start:start + 2000]] for part in context), chance)
    assert model.log_chances(*context).mean() > before + 1
    words = vocabulary.look_up([*counts, b"unseen"])
    states = vocabulary.states[words].astype(int)
    chances = np.exp(model.log_chances(np.full(len(states), 3), np.full(len(states), 4), states).astype(float))
    assert np.isfinite(vocabulary_of({b"": 2, b"a": 3}, 2).inner).all()
    # Of the words that no task knows, five occurred once and one is unseen.
    times = np.append(np.ones(len(counts)), 5 * 1.5 + 0.5)
    assert abs((chances * 10 ** vocabulary.inner[words] * times).sum() - 1) < 1e-3


def test_words_with_a_vector_grow_with_the_corpus(spark):
    counts = spark.range(1, 401).selectExpr("cast(cast(id as string) as binary) as word", "id as n")
    sizes = [language_model.summarise(counts.withColumn("n", F.col("n") * times)).own for times in (1, 2, 4)]
    assert sizes == [302, 352, 377]


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_COUNT", 5)
    monkeypatch.setattr(language_model, "PART", 2000)
    chance = np.random.default_rng(2)
    rows = [(number, " ".join(f"w{word}" for word in chance.zipf(1.5, 40) % 50)) for number in range(200)]
    texts = spark.createDataFrame([*rows, (None, None), (7, "")], "doc_id long, text string")
    found = [sorted((str(row["doc_id"]), row["n_tokens"], round(row["score"], 3)) for row in
                    language_model.score_documents(texts.repartition(parts), F.lit(True)).collect()) for parts in (1, 5)]
    assert found[0] == found[1] and len(found[0]) == 202
