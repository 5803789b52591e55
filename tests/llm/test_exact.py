"""Operators with one right answer, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from revlake.llm import (contamination, graphs, language_model, personal_data, rules, segment_bpe, similar_sets, token_files)
from pyspark.sql import functions as F


def as_rows(df, *columns):
    return sorted(map(repr, (tuple(row) for row in df.select(*columns).collect())))


def test_token_ids_equal_the_library_and_decode_to_the_text(corpus, odd_texts, tokenizers, empty):
    encoder = segment_bpe.Encoder.from_folder(tokenizers)
    library = tiktoken.Encoding("test", pat_str=segment_bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    expected = []
    for text in odd_texts:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    found = segment_bpe.encode_documents(corpus, tokenizers)
    assert as_rows(found, "n_tokens", "ids_sha256", "decoded_sha256") == sorted(map(repr, expected))
    assert segment_bpe.encode_documents(empty, tokenizers).count() == 0


def test_long_and_short_pieces_merge_alike(tokenizers):
    encoder = segment_bpe.Encoder.from_folder(tokenizers)
    chance = random.Random(3)
    pieces = ["".join(chance.choice("ethrsaé") for _ in range(chance.randrange(1, 30))).encode() for _ in range(500)]
    assert [ids.tolist() for ids in encoder.merge_short(pieces, 64)] == [*map(encoder.merge_long, pieces)]


def test_token_files_hold_all_documents_in_order(spark, corpus, odd_texts, tokenizers, tmp_path, monkeypatch, empty):
    monkeypatch.setattr(token_files, "TOKENS_PER_FILE", 500)
    library = Tokenizer.from_file(f"{tokenizers}/{token_files.TOKENIZER_FILE}")
    files = token_files.write_token_files(corpus, f"{tmp_path}/ids", tokenizers).toArrow()
    found = token_files.read_token_files(spark, f"{tmp_path}/ids", spark.createDataFrame(files)).orderBy("start").collect()
    crc = Counter(zlib.crc32(np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                  for text in odd_texts)
    assert Counter(row["ids_crc32"] for row in found) == crc
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found[:-1])]).tolist()
    ids = [row["doc_id"] for row in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert token_files.write_token_files(empty, f"{tmp_path}/none", tokenizers).count() == 0


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7, 0]])
def test_variable_length_numbers_round_trip(values):
    control, data = token_files.pack(np.array(values, np.uint32))
    found = token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(values))
    assert found.tolist() == values


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate({n: n + 32 for n in range(65, 91)}))
    return {tuple(words[n:n + width]) for n in range(max(1, len(words) - width + 1))} if words else set()


def components(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    group = [*range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= round(100 * threshold) * len(sets[a] | sets[b]):
                group = [group[b] if one == group[a] else one for one in group]
    least = {}
    for (key, _), one in zip(rows, group):
        least[one] = min((k for k in (least.get(one), key) if k is not None), default=None)
    return sorted(repr((key, len(found), least[one])) for (key, _), found, one in zip(rows, sets, group))


@pytest.mark.parametrize("width,threshold", [(3, 0.9), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, width, threshold, monkeypatch):
    monkeypatch.setattr(similar_sets, "SHINGLES_PER_SLICE", 800)
    monkeypatch.setattr(similar_sets, "SETS_PER_SLICE", 5)
    chance = random.Random(11)
    texts = list(odd_texts)
    for size in (4, 11, 30, 150, 151, 400):
        base = [str(chance.randrange(10**6)) for _ in range(size)]
        for _ in range(14):
            copy = list(base)
            for _ in range(chance.randrange(0, 2 + size // 40)):
                copy[chance.randrange(len(copy))] = str(chance.randrange(10**6))
            texts.append(" ".join(copy))
    rows = [(None if number == 50 else number * 7 % 1009, text) for number, text in enumerate(texts)]
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, threshold)
    assert as_rows(found, "doc_id", "n_shingles", "component_id") == components(rows, width, threshold)


def test_a_part_that_many_sets_share_stays_with_one_of_them():
    common, names = np.arange(50, dtype=np.uint64), np.arange(1, 1001, dtype=np.uint64)
    parts = [np.append(common, name << np.uint64(32)) for name in names] + [common[:0]]
    found = similar_sets.held_once(parts, np.append(names, np.uint64(0)))
    assert sum(map(len, found)) == 50 + 1000 + 2 * 999 and not len(found[-1])
    assert all(len(np.intersect1d(found[0], other)) == 1 for other in found[1:-1])


def test_each_set_of_a_group_is_linked_once_however_many_parts_it_shares():
    names = np.array([7, 3, 9, 5, 8, 0], np.uint64)
    parts = [np.array(one, np.uint64) for one in ([1, 2], [2, 3], [3, 4, 1], [10, 11], [11, 12, 10], [])]
    found = similar_sets.held_once(parts, names)
    assert [*map(len, found)] == [1, 4 + 2, 1, 3 + 1, 1, 0]
    assert all(len(np.intersect1d(found[lead], found[other])) == 1 for lead, other in ((1, 0), (1, 2), (3, 4)))
    assert [*map(len, similar_sets.held_once([parts[-1]] * 2, names[:2]))] == [0, 0]


def test_near_duplicates_of_nothing(empty):
    assert similar_sets.near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(60)))
    rows = [(5, text, 1), (3, text, 2), (9, text + " more", 3), (4, None, 4), (6, None, 5), (7, "other words", 6)]
    found = similar_sets.keep_one(spark.createDataFrame(rows, "doc_id long, text string, size int"))
    assert found.columns == ["doc_id", "text", "size"]
    assert sorted(row["doc_id"] for row in found.collect()) == [3, 4, 6, 7]


def test_rows_with_equal_or_no_ids_are_kept_one_by_one(spark):
    one, two, three = (" ".join(f"{letter}{n}" for n in range(60)) for letter in "abc")
    rows = [(1, one), (2, one), (2, two), (5, two), (2, two), (None, two), (None, three), (None, three), (None, None), (None, None)]
    found = similar_sets.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert as_rows(found, "doc_id", "text") == sorted(map(repr, [(1, one), (2, two), (None, three), (None, None), (None, None)]))


def test_benchmark_windows_equal_brute_force(spark, corpus, odd_texts, monkeypatch, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words_of = lambda text: word.findall((text or "").translate({n: n + 32 for n in range(65, 91)}))
    items = [("b", " ".join(words_of(odd_texts[12])[3:20])), ("a", odd_texts[20][:200]), ("c", "tree the"), ("d", None),
             ("e", "..."), (None, "naïve x1 naïve"), ("a", "one two three")]
    expected = []
    for text in odd_texts:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(10, len(own))
            windows = {tuple(own[n:n + size]) for n in range(len(own) - size + 1)} if own else set()
            for n in range(len(words) - size + 1 if own else 0):
                if tuple(words[n:n + size]) in windows:
                    hit.update(range(n, n + size))
                    found.add(item or "")
        expected.append(repr((len(words), len(hit), sorted(found), bool(hit))))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    columns = ("n_words", "n_hit", "items", "contaminated")
    assert as_rows(contamination.report(corpus, benchmark), *columns) == sorted(expected)
    monkeypatch.setattr(contamination, "CHARS_PER_PASS", 150)
    assert as_rows(contamination.report(corpus, benchmark), *columns) == sorted(expected)
    none = benchmark.limit(0)
    assert contamination.report(corpus, none).where("contaminated").count() == 0
    assert contamination.report(empty, benchmark).count() == 0


def test_benchmark_passages_are_cut_out(spark):
    passage = " ".join(f"w{n}" for n in range(15))
    around = " ".join(f"OWN{n}-Part" for n in range(40))
    rows = [(1, f"{around}, {passage}! {around}", "x"), (2, passage, "x"), (3, around, "x"), (4, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, overlap string")
    found = contamination.remove_overlap(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert found.columns == docs.columns
    assert {row["doc_id"]: row["text"] for row in found.collect()} == {1: f"{around}, ! {around}", 3: around, 4: None}


def test_patterns_equal_plain_searches():
    chance = random.Random(5)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            total = sum(d if n % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for n, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    for _ in range(4000):
        text = "".join(chance.choice("aé@@..--++  ()0123456789012_") for _ in range(chance.randrange(60)))
        expected = [(kind, *m.span()) for kind, rule in plain.items() for m in re.finditer(rule, text) if passes(kind, m.group())]
        assert personal_data.find_patterns(text) == expected, text


def test_terms_that_give_someone_away_are_generalised(spark, empty):
    # Addresses and names are made up for this test.
    chance = random.Random(1)
    filler = lambda: " ".join(chance.choice(["lamp", "river", "stone", "cloud", "paper", "green", "music"]) + chance.choice("abcdefgh") * 2
                              for _ in range(12))
    rows = [(n, f"{filler()} Falconry mail kim@example.org {filler()}") for n in range(30)]
    rows += [(100 + n, filler()) for n in range(300)] + [(500, "the falconry report"), (501, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = personal_data.disclosing_terms(docs)
    found = {row["doc_id"]: row for row in personal_data.sanitise(docs, terms).collect()}
    assert found[500]["clean_text"] == "the [TERM] report"
    assert "kim@" not in found[3]["clean_text"] and "[EMAIL]" in found[3]["clean_text"]
    assert found[501]["clean_text"] == "" and all(not found[100 + n]["spans"] for n in range(300))
    assert personal_data.sanitise(empty, personal_data.disclosing_terms(empty)).count() == 0


def test_spans_are_in_order_however_many_terms_there_are(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "ab cd ef ab gh x@example.org cd", 1, 2), (2, None, 1, 2)],
                                 "doc_id long, text string, earlier_spans0 int, whole_text int")
    terms = spark.createDataFrame([(term, 1.0) for term in ("ab", "cd", "ef", "gh")], "term string, disclosure double")
    once = personal_data.sanitise(docs, terms, docs.columns).orderBy("doc_id").collect()
    monkeypatch.setattr(personal_data, "TERMS_PER_PASS", 1)
    assert personal_data.sanitise(docs, terms, docs.columns).orderBy("doc_id").collect() == once
    assert [span["start"] for span in once[0]["spans"]] == [15, 0, 3, 6, 9, 12, 29]
    assert once[0]["clean_text"] == "[TERM] [TERM] [TERM] [TERM] [TERM] [EMAIL] [TERM]" and once[1]["clean_text"] == ""


def test_different_people_have_different_hashes():
    # Made-up addresses; the search ends at two with the same 32-bit checksum.
    chance, pairs = random.Random(2), {}
    for _ in range(400_000):
        address = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=9)) + "@example.org"
        other = pairs.setdefault(zlib.crc32(address.encode()), address)
        if other != address:
            break
    assert other != address and personal_data.entity_text(address)[1] != personal_data.entity_text(other)[1]


def prose(chance, words):
    """Made-up text of so many words, each text with others."""
    return " ".join("".join(chance.choice(["ka", "lo", "mi", "ter", "su", "ven"]) for _ in range(3)) for _ in range(words))


def found_terms(spark, texts):
    chance = random.Random(3)
    rows = [*enumerate([*texts, *(prose(chance, 30) for _ in range(300))])]
    return {row["term"] for row in personal_data.disclosing_terms(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_independent_documents_count_and_near_copies_do_not(spark):
    # Names and addresses are made up for this test.
    chance = random.Random(4)
    line = "office of kennedy and smith at the old harbour gate write to us here jo@example.org or call any day before noon at the front desk"
    copied = prose(chance, 60)
    letters = [f"{prose(chance, 25)} {line} {prose(chance, 25)}" for _ in range(20)]
    copies = [f"{copied} hoffmann al@example.org {prose(chance, 2)}" for _ in range(20)]
    found = found_terms(spark, letters + copies)
    assert {"kennedy", "smith"} <= found and not {"hoffmann", *copied.split()} & found


def test_terms_far_from_the_address_are_found(spark):
    # The name and the address are made up for this test.
    chance = random.Random(5)
    assert "laurent" in found_terms(spark, [f"Laurent {prose(chance, 150)} jo@example.org" for _ in range(20)])


def test_numbers_and_short_names_are_terms_but_parts_of_addresses_are_not(spark):
    # The names, the number and the address are made up for this test.
    chance = random.Random(6)
    texts = [f"{prose(chance, 20)} Bo 王伟 K4711 90210 jo@example.org {prose(chance, 20)}" for _ in range(20)]
    assert found_terms(spark, texts) == {"bo", "王伟", "k4711", "90210"}
    docs = spark.createDataFrame([(1, "Bo, bo@example.org")], "doc_id long, text string")
    terms = spark.createDataFrame([("bo", 1.0)], "term string, disclosure double")
    assert [tuple(span) for span in personal_data.sanitise(docs, terms).first()["spans"]] == [("email", 4, 18), ("term", 0, 2)]


def test_statistics_equal_brute_force(corpus, odd_texts):
    expected = []
    for text in odd_texts:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        times = Counter(windows)
        covered = {place for n, one in enumerate(windows) if times[one] > 1 for place in range(n, n + 3)}
        lines = text.split("\n")
        twice = sum(line in lines[:n] and bool(re.search(r"[^ \t-\r]", line)) for n, line in enumerate(lines))
        expected.append(repr((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), twice, len(covered))))
    assert as_rows(rules.document_statistics(corpus), *rules.COUNTS[:5]) == sorted(expected)


def test_word_counts_equal_brute_force(corpus, odd_texts, monkeypatch, empty):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 6)
    texts = [(text or "").encode().lower().split() + [b""] for text in odd_texts]
    ids = [None, *range(1, len(odd_texts))]
    ids[-1] = ids[-2]
    learned = [text for number, text in zip(ids, texts) if number is None or number % 3]
    counts = Counter(word for text in learned for word in text)
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted((len(text), sum(word in counts for word in text), total,
                       round(sum(np.log10((counts[word] + 0.5) / mass) for word in text), 4)) for text in texts)
    found = language_model.score_documents(corpus, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))).collect()
    assert sorted((row["n_tokens"], row["n_known"], row["train_tokens"], round(row["base_score"], 4)) for row in found) == expected
    assert all(row["score"] < 0 for row in found)
    assert language_model.score_documents(empty, F.lit(True)).count() == 0


def test_equal_words_hash_alike_wherever_they_stand(monkeypatch):
    text = b"  one two\tone \x1fone\nonetwo t\xc3\xa9 two  one " + b"x" * 90 + b" \r\n"
    whole = similar_sets.WordHashes().of(text)
    monkeypatch.setattr(similar_sets, "BYTES_PER_BLOCK", 7)
    in_blocks = similar_sets.WordHashes().of(text)
    words = text.split()
    assert whole.tolist() == in_blocks.tolist() and len(whole) == len(words)
    assert [whole.tolist().index(value) for value in whole] == [words.index(word) for word in words]
    assert not len(similar_sets.WordHashes().of(b" \n")) and not len(similar_sets.WordHashes().of(b""))


def test_components_of_long_chains_and_repeated_links(spark, monkeypatch):
    monkeypatch.setattr(graphs, "NODES_AT_ONCE", 50)
    chance = random.Random(3)
    order = chance.sample(range(-300, 300), 600)
    links = [*zip(order[:400], order[1:401]), (order[450], order[451]), (order[451], order[450]), (order[5], order[5]), (None, 7)]
    chance.shuffle(links)
    edges = spark.createDataFrame(links, "a long, b long").repartition(5)
    found = {row["node"]: row["root"] for row in graphs.connected_components(edges).collect()}
    assert found == {**{node: min(order[:401]) for node in order[:401]}, **{node: min(order[450:452]) for node in order[450:452]}}


def test_benchmark_passages_are_cut_in_the_pass_that_finds_them(spark):
    docs = spark.createDataFrame([(1, "a b c, d")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b C")], "item_id string, text string")
    cleaned = contamination.remove_overlap(docs, items)
    assert [tuple(row) for row in cleaned.collect()] == [(1, "a , d")]
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
