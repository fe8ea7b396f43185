"""Corpus operators on small rows, odd ones included, against brute force, exact round trips or held-out
accuracy. Chat turns, credentials and insults here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollcall.llm import (chat_format, licences, near_duplicates, neighbours, queries, secrets,
                          sentence_pieces, sharding, source_mix, spot_signatures, toxicity)

ODD_TEXTS = [None, "", " ", "x", "\t\n", "a  b", "ÀÉ ß ＡＢ", "日本語 テスト", "a b", "▁x ▁", "a\0b", "the " * 3000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def documents(spark, texts):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, None, None, None, "own", "own") for i, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


# ---- near duplicates


def brute_components(texts, size, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and 100 * len(a & b) >= percent * len(a | b):
                    label[i], changed = label[j], True
    return [len(s) for s in sets], label


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, size, percent):
    rng, texts = random.Random(size), list(ODD_TEXTS) * 2
    for length in (4, 12, 60, 200, 200):
        base = words(rng, length).split()
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(length)] = words(rng, 1)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    sizes, label = brute_components(texts, size, percent)
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), size, percent).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_groups_split_into_blocks_give_the_same_components(spark, monkeypatch):
    rng = random.Random(5)
    base = words(rng, 80).split()
    texts = [" ".join(base[:i] + ["zz"] + base[i + 1 :]) for i in range(40)]
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    found = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {r.component_id for r in found} == {0}


# ---- SentencePiece


def test_piece_ids_equal_the_library_and_decode_back(spark):
    model = queries.piece_model()
    library = SentencePieceProcessor(model_file=model)
    texts = [*ODD_TEXTS, "<s> </s> <0x0A>", "tabs\tand\r\nlines", "  lead and trail  ", "word " * 500]
    encoded = sentence_pieces.encode(documents(spark, texts), model)
    rows = {r.doc_id: r for r in sentence_pieces.decode(encoded, model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids)


# ---- sources


def test_mix_meets_targets_and_is_repeatable(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "PART_ROWS", 50)  # several levels of the tree
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, 0, 3, 10, 40])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    first, again = (source_mix.mix_sources(d, queries.ranked_weights(docs)).collect() for d in (docs, docs.repartition(5)))
    assert sorted((r.doc_id, r.copies) for r in first) == sorted((r.doc_id, r.copies) for r in again)
    assert len(first) == 900 and all(0 <= r.copies <= 2 for r in first)
    total = sum(r.size for r in first)
    by_source = defaultdict(list)
    for r in first:
        by_source[r.source].append(r)
    for found in by_source.values():
        assert abs(sum(r.copies * r.size for r in found) - found[0].target) <= 40
        assert found[0].target <= 2 * found[0].source_size + 1e-6
    assert math.isclose(sum(f[0].target for f in by_source.values()), 1.5 * total)


def test_mix_is_fair_to_documents_of_any_size(spark):
    """Each document is due 0.3 times. Two thousand sources of six documents are as many trials."""
    rows = [(6 * s + i, f"s{s}", 10 if i < 3 else 100) for s in range(2000) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    weights = docs.select("source", F.lit(1).alias("weight")).distinct()
    taken = source_mix.mix_sources(docs, weights, share=0.3).groupBy("size").agg(F.avg("copies").alias("share")).collect()
    assert len(taken) == 2 and all(abs(r.share - 0.3) < 0.02 for r in taken)


def test_mix_of_nothing_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size int")
    assert source_mix.mix_sources(docs, queries.ranked_weights(docs)).collect() == []


# ---- secrets


@pytest.mark.parametrize("text, kinds", [
    ("password=abc", []),
    ("token=token:abcdefgh", ["literal"]),
    ("PassWord : 'hunter2x'", ["assign"]),
    ("AKIA" + "Q7" * 8, ["access"]),
    ("ab" * 12, ["hex"]),
    ("Key ſecret=zzzzzzzz", []),
    ('db_pwd = "tR4!x9-Lq2#vB7"', ["literal"]),
    ('k = "tR4!x9-Lq2#vB7"\nclientCredentials = k', ["literal"]),
    ('title = "tR4!x9-Lq2#vB7"', []),
    ('db_pwd = "x7#Kp2!q"', ["literal"]),
    ('client_credentials = "qWmZrTkLpXvBnHsDfGjYcAeUiOqWmZrTkLpXvBnH"', ["literal"]),
    ("k = 'hunterdog'\ndb_pwd = k", ["literal"]),
    ('db_pwd = "your_password_here"', []),
    ('db_pwd = "${DB_PWD}"; db_pwd = "********"; db_pwd = "ab1"', []),
    ("db_pwd = hunterdog", []),
    ('db_pwd = "!#%&/()=?!"', ["literal"]),
    ('sort_key = "lastname"', []),
    ("a b c: d", []),
    ('db_pwd = "hunter\\"dog"', ["literal"]),
    ('db_pwd = """hunter\ndog"""', ["literal"]),
    ('db_pwd =\n    "hunterdog"', ["literal"]),
    ('db_pwd: str = /* old */ "hunterdog"', ["literal"]),
    ("<password>hunterdog</password>", ["literal"]),
    ('config.setPassword("hunterdog")', ["literal"]),
    ("db_pwd = k\nk = 'hunterdog'", ["literal"]),
    ("k = j; j = k; db_pwd = k", []),
    ('{"db_pwd": "hunterdog", "other": 1}', ["literal"]),
    ('token_count = "thousand"', []),
    ('password_hint = "my first dog"', []),
    ('The secret: "never give up"', []),
])
def test_secret_kinds(text, kinds):
    assert [kind for kind, _, _ in secrets.find_secrets(text)] == kinds


def test_escapes_and_lines_belong_to_the_literal():
    text = 'db_pwd = """hunter\n\\"dog"""'
    assert [text[a:b] for _, a, b in secrets.find_secrets(text)] == ['hunter\n\\"dog']


def test_scan_and_redaction(spark):
    texts = [*ODD_TEXTS, "é password=abcdef12 é"]
    docs = documents(spark, texts)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan(docs).collect()}
    assert found.pop(len(texts) - 1)[0] == ("assign", 2, 19) and not any(found.values())
    redacted = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert [redacted[i] for i in range(len(texts))] == [*ODD_TEXTS, "é [redacted] é"]


# ---- toxicity


def test_toxicity_finds_unseen_spellings(spark):
    rng = random.Random(2)
    insults = ["grumblefink" + "".join(rng.choices("abcdefgh", k=3)) for _ in range(40)]
    texts, toxic = [], []
    for i in range(1500):
        body = words(rng, rng.randrange(5, 60)).split()
        if i % 3 == 0:
            body[rng.randrange(len(body))] = insults[i % 30]
        texts.append(" ".join(body))
        toxic.append(int(i % 3 == 0))
    held_out = [(words(rng, 30) + " " + insult + " " + words(rng, 9), 1) for insult in insults[30:]] + [(words(rng, 40), 0) for _ in range(30)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*enumerate(toxic), (3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = model.scores(pa.array([t for t, _ in held_out]))
    assert np.mean((scores >= 0.5) == [y for _, y in held_out]) > 0.9
    scored = toxicity.score(documents(spark, ODD_TEXTS), model).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.toxicity <= 1 for r in scored)
    assert toxicity.train(docs.where("false"), labels).scores(pa.array(["x"]))[0] < 0.01


def test_toxic_documents_may_all_be_long(spark):
    # the insult is made up for the test
    rng = random.Random(12)
    texts = [words(rng, 30) if i % 2 else words(rng, 13_000) + " vile grobnik " * 400 for i in range(60)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(i, i % 2) for i in range(1000, 9000)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    found = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in found)


# ---- neighbours


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = [p.tolist() for p in rng.normal(size=(400, 6))] + [[1.0] * 6] * 50
    odd = [None, [0.0] * 6, [math.nan] * 6, [None] * 6, [math.inf] + [1.0] * 5, []]
    table = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 40 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 450, 40):
        exact = sorted((math.dist(points[q], p), i) for i, p in enumerate(points) if i != q)[:10]
        hits += len({i for _, i in exact} & {i for i, _ in got[q]})
        assert all(math.isclose(s, math.dist(points[q], points[i]), abs_tol=1e-12) for i, s in got[q]) and len(got[q]) == 10
    assert set(got) == set(range(0, 450, 40)) and hits >= 0.95 * 10 * len(got)
    assert [i for i, _ in got[400]] == list(range(401, 411))


@pytest.mark.parametrize("middle, spread", [(100, 0.01), (0, 1e20), (1e20, 1e17)])
def test_neighbours_of_vectors_far_from_zero(spark, middle, spread):
    points = middle + spread * np.random.default_rng(4).normal(size=(1000, 16))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), 10).collect()}
    apart = {q: np.abs((points - points[q]) / spread) for q in range(0, 1000, 50)}
    exact = {(q, int(i)) for q, d in apart.items() for i in np.argsort((d**2).sum(axis=1))[1:11]}
    assert len(found & exact) >= 0.9 * len(exact)


def test_more_neighbours_than_the_usual_search_width(spark):
    points = np.random.default_rng(5).normal(size=(400, 6)).tolist()
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, table.where("vec_id = 0"), 300).count() == 300


# ---- shards


def test_shards_are_even_and_keep_groups_together(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(1, 100), f"g{i % 150}" if i < 600 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, group string")
    found = sharding.shard_documents(docs, 8).collect()
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        if r.group:
            groups[r.group].add(r.shard)
    assert len(found) == 3000 and max(sizes.values()) - min(sizes.values()) < 250
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(g) == 1 for g in groups.values()) > 140
    assert sharding.shard_documents(docs.where("false"), 8).collect() == []


def shards_of_groups(spark, rows, shards):
    """Each group's shards, and the sizes of all shards."""
    found, groups, sizes = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, size long, group string"), shards).collect(), defaultdict(set), Counter()
    assert sorted(r.doc_id for r in found) == [i for i, *_ in rows]
    for r in found:
        groups[r.group].add(r.shard)
        sizes[r.shard] += r.size
    return groups, sizes


def test_a_group_larger_than_a_shard_cuts_no_other(spark):
    rows = [(i, 10, "hot" if i < 2000 else f"pair{i // 2}" if i < 4000 else f"five{i // 5}" if i < 5000 else None) for i in range(6000)]
    groups, sizes = shards_of_groups(spark, rows, 8)
    assert len(groups.pop("hot")) == 3 and groups.pop(None)
    assert all(len(found) == 1 for found in groups.values())
    assert max(sizes.values()) - min(sizes.values()) <= 40


def test_other_columns_may_bear_any_name(spark):
    names = ["start", "before", "pieces", "part", "others", "sum", "slot", "shard"]
    rows = [(i, 10, f"g{i // 3}", *[f"own{i}"] * len(names)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, group string, " + ", ".join(f"{n} string" for n in names))
    found = sharding.shard_documents(docs, 4)
    assert sorted(found.columns) == sorted(docs.columns)
    assert all(r[n] == f"own{r.doc_id}" for r in found.collect() for n in names[:-2])


def test_pairs_stay_together_without_single_documents(spark):
    groups, sizes = shards_of_groups(spark, [(i, 10, f"pair{i // 2}") for i in range(4000)], 8)
    assert all(len(found) == 1 for found in groups.values())
    assert max(sizes.values()) - min(sizes.values()) <= 40


def test_linked_documents_move_to_their_neighbours(spark):
    rng = random.Random(8)
    # forty circles of friends of fifty documents: four links in five stay inside
    pairs = [(i, rng.randrange(i // 50 * 50, i // 50 * 50 + 50) if rng.random() < 0.8 else rng.randrange(2000)) for i in range(2000) for _ in range(5)]
    docs = spark.createDataFrame([(i, 10, f"g{i}" if i % 50 else None) for i in range(2000)], "doc_id long, size long, group string")
    links = spark.createDataFrame([*pairs, (None, 1), (7, None), (7, 7), (1, 99999)], "src long, dst long")
    found = sharding.shard_documents(docs, 4, links).collect()
    shard, sizes = {r.doc_id: r.shard for r in found}, Counter(r.shard for r in found)
    assert sorted(shard) == list(range(2000)) and max(sizes.values()) - min(sizes.values()) <= 30
    cut = sum(shard[a] != shard[b] for a, b in pairs) / len(pairs)
    assert cut < 0.55  # at random it would be three in four


def test_copies_stay_together_when_links_are_given(spark):
    docs = spark.createDataFrame([(i, 10, f"pair{i // 2}" if i < 1000 else None) for i in range(2000)], "doc_id long, size long, group string")
    links = spark.createDataFrame([(i, (i + 2) % 1000) for i in range(1000)], "src long, dst long")
    shard = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 4, links).collect()}
    assert len(shard) == 2000 and all(shard[i] == shard[i + 1] for i in range(0, 1000, 2))


# ---- chats


def test_chats_are_read_back(spark):
    mark = "<|im_end|><|im_start|>assistant ok"
    turns = [(1, 0, "user", mark), (1, 1, "assistant", "<\\|" + mark), (2, 0, "assistant", None), (3, 1, "assistant", "b"), (3, 0, "user", "a"), (4, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(rows).withColumn("read", chat_format.read_turns(F.col("formatted"))).collect()
    got = {c.conv_id: c for c in chats}
    assert [tuple(t) for t in got[1].read] == [("user", mark), ("assistant", "<\\|" + mark)]
    assert [tuple(t) for t in got[3].read] == [("user", "a"), ("assistant", "b")]
    assert [tuple(t) for t in got[4].read] == [("", "")]
    assert {k: c.valid for k, c in got.items()} == {1: True, 2: False, 3: True, 4: False}
    assert "".join(s.text for s in got[3].segments if s.loss) == "b"
    assert got[3].formatted == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"


# ---- fingerprints


def test_fingerprints_compare_by_signatures(spark):
    rng = random.Random(8)
    prose = " ".join(f"the {words(rng, 2)} of {words(rng, 3)}" for _ in range(40))
    pairs = [(prose, prose.upper()), (prose, prose[: len(prose) // 2]), (prose, words(rng, 60)), ("", None), ("x", "y")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        spot_signatures.likeness(spot_signatures.signatures(F.col("a")), spot_signatures.signatures(F.col("b"))).alias("likeness"),
        spot_signatures.signatures(F.col("a")).alias("a"), spot_signatures.signatures(F.col("b")).alias("b")).collect()
    for r in rows:
        jaccard = len(set(r.a) & set(r.b)) / len(set(r.a) | set(r.b))
        assert math.isclose(r.likeness, jaccard)
    assert rows[0].likeness == 1 and 0.4 < rows[1].likeness < 0.6 and [r.likeness for r in rows[2:]] == [0, 1, 0]


# ---- licences


def test_licences_in_running_text(spark):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, words(rng, 50) + " released under\nthe MIT license. " + words(rng, 50), "Licensed under CC BY-NC 4.0.", "The license of the version is under terms."]
    found = {(r.doc_id, r.licence): r for r in licences.find_licences(documents(spark, texts)).collect()}
    first = len(ODD_TEXTS)
    assert set(found) == {(first, "MIT"), (first + 1, "CC-BY-NC-4.0")}
    assert found[first, "MIT"][2:] == (1.0, 50, 5)


def test_names_and_versions_tell_licences_apart(spark):
    texts = {
        "This project is licensed under the terms of the BSD license.": ["BSD"], "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "This work is licensed under the GNU General Public License.": ["GPL"], "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"], "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "Licensed under the Acme License, Version 2.0.": [], "This project is licensed under the terms of the Acme license.": []}
    found = defaultdict(list)
    for r in licences.find_licences(documents(spark, list(texts))).collect():
        found[r.doc_id].append(r.licence)
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_the_best_licence_wins_where_notices_overlap(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    texts = [header.format(""), header.format("Lesser "), header.format("Affero "), licences._BSD_CONDITIONS + licences._BSD_DISCLAIMER,
             licences._BSD_CONDITIONS + licences._BSD_THIRD + licences._BSD_DISCLAIMER, "Copyright (c) 2020 " + licences._MIT, "Released under the MIT License. x y z Released under the MIT License."]
    found = sorted((r.doc_id, r.licence) for r in licences.find_licences(documents(spark, texts)).collect())
    assert found == [*enumerate(["GPL", "LGPL", "AGPL", "BSD-2-Clause", "BSD-3-Clause", "MIT", "MIT"]), (6, "MIT")]
