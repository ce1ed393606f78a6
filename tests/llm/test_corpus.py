"""Corpus operators on small rows, most against a brute-force version.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rivulet.llm import chat, decontamination, licenses, mixing, near_duplicates, quality, sharding, token_output, toxicity, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, copies int"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(near), " ".join(prose(2, 300)), None, "", "one two", " ".join(base), " \n\t ", " ".join(prose(3, 20_000))]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i else None, 0, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)


def test_near_duplicates_form_classes(documents):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_classes(documents).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0, 7: 7, 8: 8}


def test_a_very_long_word_changes_only_its_own_shingles():
    text = " ".join(prose(1, 200))
    alone, longer = near_duplicates.shingles(text), near_duplicates.shingles(f"{text} {'x' * 5000}")
    assert len(longer) == len(alone) + 1 and np.isin(alone, longer).all()
    assert near_duplicates.shingles("x" * 5000 + "ab") != near_duplicates.shingles("x" * 5000 + "ba")


def test_r_tree_loses_no_link():
    draw = np.random.default_rng(4)
    base = draw.integers(0, 2**63, 150, np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(base, 150 - k % 40, False), draw.integers(0, 2**63, k % 40, np.uint64)])) for k in range(90)]

    def linked(i, j):
        both = len(np.intersect1d(sets[i], sets[j]))
        return 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both)

    sizes = np.array([len(s) for s in sets])
    label = near_duplicates.linked_groups(sizes, [near_duplicates.group_counts(s) for s in sets], linked)
    assert all(label[i] == label[j] for i in range(90) for j in range(i) if linked(i, j))


def test_texts_with_a_common_passage_are_compared_only_where_rare_shingles_meet(spark):
    passage = prose(5, 60)
    texts = {i: [*passage, *prose(100 + i, 40)] for i in range(40)}
    texts[40] = [*texts[7][:-1], "changed"]
    rows = [(i, len(near_duplicates.shingles(" ".join(t))), " ".join(t)) for i, t in texts.items()]
    found = near_duplicates.split_clusters(spark.createDataFrame(rows, "set_id long, n_shingles long, text string"))
    assert sorted(map(tuple, found.collect())) == [(7, 7), (40, 7)]


def test_large_clusters_are_split_by_few_shingles_of_each_text(spark, monkeypatch):
    frames, store = {}, near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda frame, label: frames.setdefault(label, store(frame, label)))
    passage = prose(5, 60)
    texts = [" ".join([*passage, *prose(100 + i // 2, 40), str(i)]) for i in range(40)]
    rows = [(i, len(near_duplicates.shingles(t)), t) for i, t in enumerate(texts)]
    found = near_duplicates.split_clusters(spark.createDataFrame(rows, "set_id long, n_shingles long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, i - i % 2) for i in range(40)]
    assert all(0 < len(r["keys"]) <= r["n_shingles"] // 5 + 1 for r in frames["large-clusters"].collect())


def test_linked_sets_share_a_rarest_shingle():
    draw = np.random.default_rng(6)
    common = draw.integers(0, 2**63, 100, np.uint64) * np.uint64(2)
    for size in range(1, 100):
        both, more = common[:size], draw.integers(0, 2**63, size // 4, np.uint64)
        a, b = np.unique(both), np.unique(np.concatenate([both, more]))
        counts = draw.integers(2, 9, near_duplicates.PLACES)
        assert len(np.intersect1d(near_duplicates.rarest(a, counts), near_duplicates.rarest(b, counts)))


def test_large_clusters_keep_their_links(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGE", 1)
    test_near_duplicates_form_classes(documents)


def test_every_stage_takes_odd_rows_and_an_empty_table(spark, documents, tables):
    for rows in (documents, documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, tables)
            assert kept.columns == documents.columns
            assert {r["kept"] for r in kept.collect()} <= {"clash"}
        assert corpus_pipeline.STAGES[-1][1](spark, rows, tables).count() == rows.count()


def test_quality_counts(spark):
    text = "a b c x a b c\n\nsame line\nsame line\n#$ |"
    row = quality.measured(spark.createDataFrame([(text,), (None,)], "text string")).orderBy("n_words").collect()
    assert tuple(row[0])[1:6] == (0, 0, 0, 0, 0)
    assert (row[1]["n_words"], row[1]["n_symbols"], row[1]["n_dup_lines"], row[1]["n_repeat_words"]) == (13, 3, 1, 6)


def test_limits_do_not_jump_with_the_size_of_a_group(spark):
    def highest(count):
        rows = [("en", "big", i % 7 / 10) for i in range(2000)] + [("en", "odd", 3 + i % 7 / 10) for i in range(count)]
        symbols = [(lang, source, 100, 500, int(100 * share), 0, 0, 0) for lang, source, share in rows]
        counted = spark.createDataFrame(symbols, "lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long")
        return {r["_source"]: r["symbol_share_high"] for r in quality.adaptive_limits(counted).collect()}["odd"]

    few, below, above, many = map(highest, (5, 199, 201, 1500))
    assert few < below <= above < many and above - below < 0.05


def test_phrase_search_finds_every_occurrence():
    words = [w.encode() for w in prose(7, 12)] * 3
    tables = decontamination.phrase_tables([(1, " ".join(w.decode() for w in words[2:14])), (2, words[0].decode()), (3, None)])
    found = {(end - t.length, end) for t in tables for end, _ in t.search(words)}
    assert {(0, 1), (12, 13), (24, 25), (2, 12), (3, 13), (4, 14), (14, 24), (26, 36)} <= found


def test_documents_with_short_items_are_removed(spark):
    items = spark.createDataFrame([(1, "f(a,b)=a*b+c*d-e/f"), (2, "水的沸点是多少？"), (3, "boiling point"), (4, None)], "item_id long, text string")
    texts = ["so f(a,b) = a*b + c*d - e/f holds", "Q: 水的沸点是多少？ A: 100", "the boiling point of water", "the point of boiling water"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.clean_documents(documents, items).collect()] == [3]


def test_targets_share_the_excess():
    plan = mixing.source_targets([("a", 10), ("b", 100), (None, 100)])
    assert plan[0] == ("a", 10, 20.0)
    assert sum(t for *_, t in plan) == pytest.approx(315) and all(t <= 2 * n for _, n, t in plan)


def test_shares_of_the_mix_follow_the_chances(spark):
    rows = [(i, "big" if i % 10 else "small", 2 ** (i // 10 % 10)) for i in range(20_000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(sized, share=0.7)
    taken = mixing.with_copies(sized, plan).collect()
    assert len(taken) == len(rows) and {r["copies"] for r in taken} <= {0, 1, 2}
    chances = set()
    for p in plan.collect():
        copies = [r["copies"] for r in taken if r["source"] == p["source"] and 2 ** p["length_class"] == r["size"]]
        wanted = p["certain"] + p["chance"]
        chances.add((p["source"], round(wanted, 6)))
        assert sum(copies) / len(copies) == pytest.approx(wanted, abs=0.04 if p["source"] == "big" else 0.12)
    assert len(chances) >= 9  # short documents are wanted more often than long ones
    for source in ("big", "small"):
        target = next(r["target"] for r in taken if r["source"] == source)
        assert sum(r["copies"] * r["size"] for r in taken if r["source"] == source) == pytest.approx(target, abs=512)


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id")
    placed = [tuple(r) for r in sharding.assign_shards(rows, 8).select("doc_id", "shard", "slot").orderBy("doc_id").collect()]
    again = sharding.assign_shards(rows.repartition(5), 8).select("doc_id", "shard", "slot").orderBy("doc_id").collect()
    assert placed == [tuple(r) for r in again]
    assert sorted(slot * 8 + shard for _, shard, slot in placed) == list(range(1003))


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (1, None), (2, "d")]
    path = str(tmp_path / "shards")
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), 2, path)
    written = spark.read.parquet(path).collect()
    assert sorted(map(str, [(r["doc_id"], r["text"]) for r in written])) == sorted(map(str, rows))
    assert sorted(r["slot"] * 2 + r["shard"] for r in written) == list(range(6))


@pytest.mark.parametrize("bits", [3, 13, 16, 17])
def test_packed_ids_are_read_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 9001).astype("<u4")
    packed, offsets = token_output.pack_ids(ids, bits)
    assert (token_output.unpack_ids(packed, bits, offsets, 4000, 9001) == ids[4000:]).all()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizers_library(tokenizer, monkeypatch):
    encoder = token_output.WordEncoder(tokenizer.to_str())
    draw = random.Random(8)
    marks = ["ab", "Cd", "é", "ª", "水", "12", "'s", ".", ",", "!", " ", " ", " ", "\n", "\n", "\t", "\r", "\x1c", "\x85", "\u3000", "\u0301", "<|endoftext|>"]
    texts = [None, "", "don't, we'll. 12ab", *["".join(draw.choices(marks, k=draw.randint(1, 12))) for _ in range(4000)]]
    expected = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    monkeypatch.setattr(words, "REMEMBERED", 900)
    monkeypatch.setattr(words, "COMMON", 300)
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_token_files_hold_every_document_in_order(spark, documents, tokenizer, monkeypatch):
    monkeypatch.setattr(token_output, "PACK_IDS", 5000)
    rows = sorted(((r["doc_id"], r["text"] or "") for r in documents.collect()))
    expected, start = [], 0
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_output.tokenized(documents.repartition(3)).collect())) == expected


def test_toxicity_on_held_out_texts():
    texts = [" ".join([*prose(i, 60), *(["vile"] * 3 if i % 4 == 0 else [])]) for i in range(200)]
    labels = [int(i % 4 == 0) for i in range(200)]
    model = toxicity.fit_toxicity(texts[:150], labels[:150], 0.25)
    assert [int(model.tagged(t)[0] >= 0.5) for t in texts[150:]] == labels[150:]
    start, end = model.tagged(texts[0])[1][0]
    assert texts[0][start:end] == "vile" and model.tagged(None)[0] < 0.5


def test_each_answer_is_learned_once_when_history_is_rewritten():
    def forgetful(turns):
        return "".join(f"<{r}>{t if r == 'user' or i == len(turns) - 1 else '...'}" for i, (r, t) in enumerate(turns))

    turns = [("user", "hi"), ("assistant", "first"), ("user", "more"), ("assistant", "second")]
    samples = list(chat.located_turns(turns, forgetful))
    learned = [out[a:b] for out, _, found in samples for role, a, b in found if role == "assistant"]
    assert learned == ["first", "second"] and any(rewritten for _, rewritten, _ in samples)
    assert chat.unescaped(chat.escaped(r"</s>[INST] <\/s> ok [/INST]")) == r"</s>[INST] <\/s> ok [/INST]"


def test_long_conversations_keep_their_history(spark):
    # the turns are made up for the test
    turns = [("system", "be brief"), *[(("user", "assistant")[i % 2], f"text {i}") for i in range(150)]]
    rows = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")
    (sample,) = chat.formatted_conversations(rows).collect()
    assert sample["formatted"] == chat.instruction_template(turns)
    assert [(t["role"], sample["formatted"][t["start"] : t["end"]]) for t in sample["turns"]] == turns


def test_licence_is_inherited_from_the_nearest_folder(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.txt", "text"), (3, "c/y.txt", None), (4, None, "Licensed under CC BY-NC 4.0.")]
    found = {r["doc_id"]: r["license"] for r in licenses.with_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: None, 4: "CC-BY-NC-4.0"}


def test_an_unknown_licence_file_ends_the_search(spark):
    files = {
        "LICENSE": "Released under the MIT License.", "a.c": "x", "vendor/LICENSE": "All rights reserved. No copies.", "vendor/x.c": "x", "vendor/deep/y.c": "y",
        "lib/NOTICE": "Written by several people.", "lib/z.c": "z", "bare/COPYING": " ", "bare/b.c": "b",
    }
    rows = [(i, path, text) for i, (path, text) in enumerate(files.items())]
    found = {r["path"]: r["license"] for r in licenses.with_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {path: "unknown" if path.startswith("vendor") else "MIT" for path in files}


def test_licence_notices_that_wrap_or_stand_in_long_lines(spark):
    gnu = """ * This file is part of Foo.
 *
 * Foo is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    long_line = " ".join([*prose(1, 300), "Licensed under the Apache License, Version 2.0", *prose(2, 300)])
    texts = {
        "a/x.c": f"/*\n{gnu}\n */\nint main;", "b/x.py": "# SPDX-License-Identifier: GPL-2.0-or-later\n", "c/x.js": long_line, "d/y": "none",
        "d/LICENSE": "Permission is hereby granted, free of\ncharge, to any person obtaining a\ncopy of this software", "e/x": "a driving license is needed",
    }
    files = spark.createDataFrame(list(enumerate(texts)), "doc_id long, path string")
    files = files.join(spark.createDataFrame(list(texts.items()), "path string, text string"), "path")
    found = {r["path"]: r["license"] for r in licenses.with_licenses(files).collect()}
    assert found == {"a/x.c": "GPL-3.0", "b/x.py": "GPL-2.0", "c/x.js": "Apache-2.0", "d/y": "MIT", "d/LICENSE": "MIT", "e/x": None}
