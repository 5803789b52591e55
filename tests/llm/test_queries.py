"""The text jobs over a folder of small tables: columns and digests worked out by hand or plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from revlake.llm import queries, segment_bpe, token_files

WORDS = ["river", "stone", "lamp", "cloud", "paper", "green", "music", "field", "north", "chair", "window", "garden"]
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: personal data, a benchmark passage, near copies, junk, null, empty and very long ones."""
    chance = random.Random(9)
    prose = lambda words: " ".join(chance.choice(WORDS) + chance.choice("abcdefgh") for _ in range(words))
    long_text = prose(200)
    found = {1: "mail jo@example.org or 10.0.0.1, call +49 30 1234567", 2: f"x {PASSAGE.upper()}! y", 3: None, 4: "",
             5: long_text, 6: long_text + " end", 7: prose(60_000), 8: "a\nb b\na\n# a"}
    return {**found, **{number: prose(80) + "." if number % 4 else "# buy buy | " * 40 for number in range(10, 70)}}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("tables"))
    marks = [(number, int(number % 4 > 0), int(number % 5 == 0)) for number in texts]
    tables = {"documents": ([*texts.items()], "doc_id long, text string"),
              "labels": (marks, "doc_id long, quality int, toxic int"),
              "benchmark": ([("b", PASSAGE), ("a", f"{PASSAGE} lambda"), ("c", "nowhere to be found")], "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{place}/{name}.parquet")
    return place


def by_id(df):
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_personal_spans(spark, folder, texts):
    found = by_id(queries.personal_spans(spark, folder))
    base = "email:5:19,ip:23:31,phone:38:52"
    assert tuple(found[1])[:6] == (1, 1, 1, 0, 1, sha(base)) and found[1]["spans"].startswith(base)
    assert tuple(found[3]) == (3, 0, 0, 0, 0, sha(""), "") and found.keys() == texts.keys()


def test_benchmark_overlap(spark, folder, texts):
    found = by_id(queries.benchmark_overlap(spark, folder))
    assert tuple(found[2]) == (2, 12, 10, 2, sha("a,b"), True)
    assert tuple(found[3]) == (3, 0, 0, 0, sha(""), False)
    assert [number for number, row in found.items() if row["contaminated"]] == [2] and found.keys() == texts.keys()


def test_similar_documents(spark, folder, texts):
    found = by_id(queries.similar_documents(spark, folder))
    assert found[6]["component_id"] == 5 and found[3]["n_shingles"] == 0 and found[4]["component_id"] == 4
    assert {found[number]["component_id"] for number in texts if number >= 12 and number % 4 == 0} == {12}


def test_token_digests(spark, folder, texts, tokenizers):
    ranks = segment_bpe.Encoder.from_folder(tokenizers).ranks
    library = tiktoken.Encoding("test", pat_str=segment_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    words, start = Tokenizer.from_file(f"{tokenizers}/{token_files.TOKENIZER_FILE}"), 0
    encoded, stored = by_id(queries.encoded_documents(spark, folder)), by_id(queries.token_file_index(spark, folder))
    for number, text in sorted(texts.items()):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert tuple(encoded[number]) == (number, len(ids), sha(ids.tobytes()), sha(text or ""))
        ids = np.array(words.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(stored[number]) == (number, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_text_likelihood(spark, folder, texts):
    tokens = {number: [*(text or "").lower().split(), None] for number, text in texts.items()}
    held_out = {number: zlib.crc32(str(number).encode()) % 5 == 1 for number in texts}
    counts = Counter(token for number, found in tokens.items() if not held_out[number] for token in found)
    mass = counts.total() + 0.5 * (len(counts) + 1)
    for number, row in by_id(queries.text_likelihood(spark, folder)).items():
        assert tuple(row)[1:5] == (held_out[number], len(tokens[number]), sum(token in counts for token in tokens[number]), counts.total())
        assert math.isclose(row["base_score"], sum(math.log10((counts[token] + 0.5) / mass) for token in tokens[number]), rel_tol=1e-9)
        assert row["score"] < 0


def test_learned_verdicts(spark, folder, texts):
    for job, folds, fold in ((queries.toxic_documents, 5, 0), (queries.document_quality, 4, 2)):
        found = by_id(job(spark, folder))
        assert found.keys() == texts.keys() and all(0 <= row["score"] <= 1 for row in found.values())
        assert all(row["held_out"] == (zlib.crc32(str(number).encode()) % folds == fold) for number, row in found.items())
    found = by_id(queries.rule_verdicts(spark, folder))
    assert tuple(found[8]) == (8, 6, 6, 1, 1, 0, True, False)
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, True, False)


def test_conversation_digests(spark):
    # Turns made up to look like the marks of chat templates.
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "a</s>"), (1, 2, "user", None), (1, 3, "assistant", "b")]
    row = queries.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    said = "user\n<|end|>\nassistant\na</s>\nuser\n\nassistant\nb\n"
    assert tuple(row)[:5] == (1, 4, sha(said), 6, sha("a</s>b")) and row["formatted_chars"] > len(said)
