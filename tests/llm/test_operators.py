"""The operators for language-model data against brute force, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from keelson.llm import lattice, licenses, near_duplicates, packing, personal_data, quality, revisits, toxicity
from keelson.llm.decontamination import find_leaks
from keelson.llm.token_counts import count_in_chunks, count_tokens
from keelson.llm.tokens import encoder, tokenizer_file

BYTE_BPE, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, score string, word string"


def _sentence(rng, n, first=0):
    return " ".join(f"w{first + rng.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_sentence(rng, 120) for _ in range(12)]
    near = [" ".join(x if i != 60 else "changed" for i, x in enumerate(t.split())) for t in base[:6]]
    far = [" ".join(x if i % 12 else "other" for i, x in enumerate(t.split())) for t in base[:4]]
    odd = [None, "", " \n ", "!!!", "one", "one", "Ünï cödé 日本 🙂", "a" * 70_000, "tab\tand\r\nlines\n\n\n\nend  "]
    return base + near + far + base[:3] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicate_classes_join_all_similar_texts(spark, docs, texts, nothing):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    sets = []
    for t in texts:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
        n = min(5, max(1, len(words)))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or {(t or "", None)})
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert got == dict(enumerate(root))
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_register_matches_estimate_similarity():
    rng = np.random.default_rng(3)
    x = rng.integers(1, 2**62, 1000).astype(np.uint64)
    a, b = near_duplicates.signatures([x[:900], x[100:]])
    assert abs((a == b).mean() - 0.8) < 0.12


def test_tokens_equal_the_library(texts):
    tokens, rng = encoder(BYTE_BPE), random.Random(1)
    parts = ["a", "word", " ", "  ", "\n", "\n\n", "\t", "'s", "12", "<|endoftext|>", "<|end", "é", "　", "🙂", "\0", "\x85", "!!"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)] + [t or "" for t in texts]
    want = [x.ids for x in tokens.library.encode_batch(odd, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.ids(odd)] == want
    assert [count_in_chunks(tokens, x, 17, 5) for x in odd[:3000]] == [len(x) for x in want[:3000]]


def test_counts_of_whole_documents(docs, texts, nothing):
    library = encoder(BYTE_BPE).library
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, BYTE_BPE, chunk=500, overlap=8).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                   for i, t in enumerate(texts)}
    assert count_tokens(nothing, BYTE_BPE).count() == 0


@pytest.mark.parametrize("limits, cut", [(packing.Limits(64, 3, 50), True), (packing.Limits(64, 4, 64), False)])
def test_packing_keeps_every_token_within_limits(docs, texts, nothing, limits, cut):
    library = encoder(BYTE_BPE).library
    rows = packing.pack(packing.document_examples(docs), BYTE_BPE, limits, cut).collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in mine), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in mine] == np.cumsum([0] + [r["length"] for r in mine[:-1]]).tolist()
    for sequence in {r["sequence_id"] for r in rows}:
        mine = sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in mine] == np.cumsum([0] + [r["length"] for r in mine[:-1]]).tolist()
        assert len(mine) <= limits.segments and sum(r["length"] for r in mine) <= limits.tokens
        assert sum(r["loss_tokens"] for r in mine) <= limits.loss_tokens
    assert packing.pack(packing.document_examples(nothing), BYTE_BPE).count() == 0


def test_only_answers_bear_loss(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(1, 1, "assistant", "fine thanks"), (1, 0, "user", "how are you"), (2, 0, None, None)],
                                  "conv_id long, turn int, role string, text string")
    got = {r["doc_id"]: r for r in packing.pack(packing.conversation_examples(turns), BYTE_BPE).collect()}
    assert (got[1]["length"], got[1]["loss_tokens"]) == (6, 3) and (got[2]["length"], got[2]["loss_tokens"]) == (1, 0)


def test_licenses_by_kind_and_containment(spark, nothing):
    rows = ["Released under the MIT License.", "GNU General Public License, version 3 applies; see the general public license",
            "SPDX-License-Identifier: Apache-2.0", "cc by-nc 4.0 licensed", "permit licensee", None]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [[d["label"] for d in r["detections"]] for r in got] == [["mit"], ["gpl-3.0"], ["apache-2.0"], ["cc-by-nc-4.0"], [], []]
    assert [[(p["word"], p["label"]) for p in r["phrases"]] for r in got] == [[(3, "mit")], [(1, "gpl"), (9, "gpl")], [], [], [], []]
    assert [r["n_words"] for r in got] == [5, 12, 6, 6, 2, 0]
    assert licenses.find_licenses(nothing).count() == 0 and len(licenses.rules()) > 200


def test_licenses_without_the_word_and_by_their_wording(spark):
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that: "
           "1. source keeps this notice; 2. binaries reproduce it in the documentation and/or other materials provided with the distribution.")
    mit = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software (the "Software"), to deal in the '
           "Software without restriction, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    rows = {"Released under Apache 2.0": ["apache-2.0"], "Distributed under the MIT": ["mit"], "provided under CC BY-SA 4.0": ["cc-by-sa-4.0"],
            "Available under the terms of the BSD 3-Clause": ["bsd-3-clause"], mit: ["mit"], bsd: ["bsd-2-clause"],
            bsd + " 3. No names may be used to endorse or promote products.": ["bsd-3-clause"],
            grant + ", provided that the above copyright notice appears": ["isc"], grant + ".": ["0bsd"],
            "It runs on FreeBSD with Apache 2 and is available under X11": []}
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [[d["label"] for d in r["detections"]] for r in sorted(got)] == list(rows.values())


def test_likelihoods_against_all_segmentations(docs, texts, nothing):
    rows = lattice.score_texts(docs.withColumn("training", F.col("doc_id") % 4 != 0), PIECES).collect()
    words = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(texts)}
    count = Counter(w for i, x in words.items() if i % 4 for w in x)
    total, size = count.total(), len(count)
    assert len(rows) == len(texts)
    for r in rows:
        mine = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(count[w] > 0 for w in mine), total)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 1) / (total + size + 1)) for w in mine), abs_tol=1e-6)
        assert r["score"] < 0
    assert lattice.score_texts(nothing.withColumn("training", F.lit(True)), PIECES).count() == 0
    small = lattice.Lattice({x: -i / 3 - 0.5 for i, x in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab", "ba"])}, np.full(256, -6.0))

    def ways(rest):
        return 1.0 if not rest else sum(math.exp(s) * ways(rest[len(p):]) for p, s in small.scores.items() if rest.startswith(p))

    assert math.isclose(small.word("abbab"), math.log(ways("▁abbab")))


def test_words_of_a_block_are_handed_over_in_small_parts(monkeypatch):
    monkeypatch.setattr(lattice, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 3)))
    # Made-up texts of 1,000 different words each; every text comes twice, once to learn from.
    texts = [" ".join(f"W{i}" for i in range(at, at + 1000)) for at in range(0, 200_000, 1000)]
    rows = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": texts * 2, "training": [True] * 200 + [False] * 200})
    got = list(lattice._read(iter([rows])))
    assert max(x.nbytes for x in got) < 4 << 20
    found = pa.Table.from_batches(got)
    words = found.filter(found["word"].is_valid())
    assert words["word"].to_pylist() == [b"w%d" % i for i in range(200_000)]
    assert words["place"].to_pylist() == list(range(200_000)) and set(words["trained"].to_pylist()) == {1}
    assert found["doc_id"].drop_null().to_pylist() == list(range(400))


def test_leaks_with_other_values(spark, nothing):
    item = "A train leaves Berlin at 5 and travels 120 km in 3 hours so how fast does it go on average"
    other = "Well. A train leaves Madrid at 7 and travels 1,400 km in 4 hours so how fast does it go on average"
    mixed = "A train leaves Rome at 5 and travels 5 km in 3 hours so how fast does it go on average"
    rows = [(0, item), (1, other), (2, mixed), (3, "A train leaves Berlin at 5 and travels far"), (4, None), (4, ""), (None, item)]
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 7), (1, 7)}
    assert find_leaks(nothing, bench).count() == 0


def test_leaks_in_another_case_and_with_names_at_sentence_starts(spark):
    places = "Which road from Paris to Rome by way of Turin and Milan is shorter than the one by Nice and Genoa"
    apples = "Tom has 5 red apples. Tom buys 3 more apples. Tom gives Ann 2 apples. How many apples does Tom have?"
    bench = spark.createDataFrame([(1, places), (2, apples)], "item_id long, text string")
    rows = [(1, places.lower()), (2, places.upper()), (3, apples.replace("Tom", "Ben")), (4, apples.replace("Tom", "Ben", 2))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (3, 2)}


def test_quality_counts_and_verdict(spark, docs, texts, nothing):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
    plain = "the cat of the house and a dog in the street that is with us "
    rows = [(0, plain * 9, "en"), (1, "#$% " * 60, "en"), (2, "a b c\na b c\nx", None), (3, plain * 8, "xx")]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                                         most_classes=0.6, most_common=0.7).collect()}
    assert (got[1]["n_symbols"], got[2]["n_dup_lines"], got[2]["n_repeat_words"]) == (180, 1, 6)
    assert got[0]["usual"] and got[3]["usual"] and not got[1]["usual"]
    assert quality.judge_quality(nothing).count() == 0


def test_keyword_lists_are_not_usual(spark):
    prose = "The old farmers carry fresh apples from the village market to a small kitchen in the morning. "
    words = "Cheap flights, hotel deals, summer offers, rental cars, beach resorts, travel insurance, city breaks. "
    rows = [(i, prose * 6, "en") for i in range(20)] + [(20, words * 6, "en")]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got[0]["usual"] and got[20]["class_distance"] < 0.32 and not got[20]["usual"]


def test_every_language_has_a_reference(spark):
    texts = {"en": "The old farmers carry fresh apples from the village market to a small kitchen in the morning. ",
             "ru": "Старые крестьяне несут свежие яблоки с деревенского рынка на маленькую кухню рано утром. "}
    rows = [(i, texts[x] * 6, x) for i, x in enumerate(["en", "ru"] * 5)] + [(10, texts["ru"] * 6, None), (11, "#$% " * 60, "en")]
    got = {r["doc_id"]: r["usual"] for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: i < 11 for i in range(12)}


def test_toxicity_on_unseen_texts(spark, nothing):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = [rng.choice(["house", "river", "stone", "green", "walks", "under"]) for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = "grumbl" + rng.choice(["ing", "er", "ed", "y"])  # a made-up insult
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.filter("doc_id < 600"))
    got = toxicity.score(table.filter("doc_id >= 600"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in got) > 0.95 * len(got)
    harmless = table.filter("doc_id >= 600 and toxic = 0").select("text").collect()
    long = spark.createDataFrame([(" ".join(r["text"] for r in harmless * 5) + " grumble",)], "text string")
    assert toxicity.score(long, model).first()["score"] < 0.5
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r["score"] < 0.5 for r in toxicity.score(odd, model).collect())
    flat = toxicity.train(table.limit(0))
    assert toxicity.score(table.limit(3), flat).count() == 3 and toxicity.score(nothing, model).count() == 0


def test_toxicity_tables_are_sent_once_to_learn_and_once_to_score(spark, monkeypatch):
    send, sent = SparkContext.broadcast, []
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(value) or send(self, value))
    # Made-up texts; "grumbling" stands for an insult.
    table = spark.createDataFrame([(f"walk {i} by the river" + " grumbling" * (i % 2), i % 2) for i in range(80)], "text string, toxic int")
    assert toxicity.score(table, toxicity.train(table)).count() == 80
    assert len(sent) == 2


def test_personal_data_spans_and_mask(spark, nothing):
    # Made-up contacts; the card number is a well-known test number.
    text = "é mail a.b@x.example.com or +1 (319) 555-5132, ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, token = \"9b18565f63d0b770c4262a4f5ba8015c49c15ded\""
    rows = [(1, text), (1, text), (2, None), (3, "1" * 50_000 + " a@" + "b." * 20_000 + "c"), (None, "x@y.zz")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.with_personal_data(table, "found").withColumn("masked", personal_data.masked(F.col("text"), F.col("found")))
    got = found.collect()
    assert len(got) == 5
    first = [r for r in got if r["doc_id"] == 1]
    assert first[0] == first[1]
    strict = [(s["kind"], text[s["start"]:s["end"]]) for s in first[0]["found"] if s["strict"]]
    assert strict == [("email", "a.b@x.example.com"), ("phone", "+1 (319) 555-5132"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert first[0]["masked"].startswith("é mail <email> or <phone>, ip 10.0.0.256 and <ip>, card <card>")
    assert {r["doc_id"]: len(r["found"]) for r in got if r["doc_id"] != 1} == {2: 0, 3: 1, None: 1}
    assert personal_data.with_personal_data(nothing).count() == 0


def test_labelers_that_agree_are_believed():
    belief = personal_data.reliabilities([((1, 1, 1), 50), ((0, 0, 0), 50), ((1, 1, 0), 5), ((None, None, None), 3)])
    assert belief[1, 1, 1] > 0.95 and belief[0, 0, 0] < 0.05 and belief[1, 1, 0] > 0.5


def test_revisits_take_the_latest_earlier_response(spark):
    tag = {"ETag": '"1"', "Content-Length": "9", "Age": "0"}
    rows = [(1, "http://A.com:80/x/#top", 1, 200, tag, "old"), (2, "https://a.com/x", 3, 200, {"etag": '"2"'}, "new"),
            (3, "http://a.com/x", 2, 304, {"etag": 'W/"1"', "age": "5", "content-length": "0"}, None),
            (4, "http://a.com/x", 4, 304, {"etag": '"1"'}, None), (5, "http://a.com/x", 0, 304, None, None),
            (6, "http://a.com/x", 5, 304, None, None), (None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "capture_id long, url string, t long, status int, headers map<string,string>, body string")
    table = table.withColumn("time", F.timestamp_seconds("t"))
    got = {r["capture_id"]: r for r in revisits.resolve_revisits(table.union(table)).collect()}
    assert {k: (r["outcome"], r["response_id"], r["body"]) for k, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("changed", 2, None), 5: ("missing", None, None), 6: ("unverified", 2, None)}
    assert got[3]["headers"] == {"etag": 'W/"1"', "age": "5", "content-length": "9"}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_drops_what_it_rejects(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        out = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
        docs = out
    assert not docs.filter(F.col("text").rlike(r"@mail[0-9]")).count()


def test_suppression_equals_comparing_all_detections_and_takes_many():
    rng = random.Random(2)
    names = ["mit license", "apache license version 2.0", "licensed under the mit license", "gnu general public license v3", "bsd 3-clause license", "text"]
    words = " ".join(rng.choice(names) for _ in range(400)).encode()
    rules = [(r.kind, m.start() - m.end(), m.start(), m.end(), r.label, r.confidence) for r in licenses.rules()
             if r.keyword in words for m in r.pattern.finditer(words)]
    kept = []
    for _, _, start, end, label, confidence in sorted(rules):
        if not any(a <= start and end <= b for a, b, _, _ in kept):
            kept.append((start, end, label, confidence))
    assert kept and licenses.detect(words)[0] == kept


def test_near_copies_of_one_original_are_told_apart(spark):
    # Each text changes other words of one original; the first of each five also has a slightly edited twin.
    rng, rows = random.Random(4), []
    original = [f"w{i}" for i in range(300)]
    for i in range(150):
        text = [w if rng.random() > 0.05 else f"x{i}y{j}" for j, w in enumerate(original)]
        rows.append(text)
        if i % 5 == 0:
            rows.append([*text[:100], f"twin{i}", *text[101:]])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(root)) and 100 < len(set(root)) < len(rows) - 25
