"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snapmart.llm import decontaminate, graph, language, licenses, neardup, packing, passages, scoring, substrings, vectors, warc

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = "doc_id long, text string, lang string, source string, n_chars long, chunk string, first long, id string"


def words(rng, n, kinds=4000):
    return [f"w{rng.randrange(kinds)}é"[: rng.randrange(3, 8)] for _ in range(n)]


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, a passage in many documents, very long, very short, empty and null ones."""
    rng = random.Random(3)
    base, passage = words(rng, 300), words(rng, 70)
    texts = {i: " ".join(words(rng, rng.randrange(1, 400))) for i in range(40)}
    for i in range(40, 52):
        near = list(base)
        near[rng.randrange(300)] = "changed"
        texts[i] = "\n".join(near) if i % 3 else " ".join(base)
    for i in range(52, 70):
        texts[i] = " ".join(words(rng, 30) + passage + words(rng, 30))
    return texts | {70: None, 71: "", 72: " \n\t", 73: "a", 74: "a", 75: " ".join(words(rng, 20000)), 76: "ab " * 500, 77: "Ünï €😀 \x01\x7f <|endoftext|> ΑΣ it's 12"}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", 0, "clash", 7, "clash") for i, t in texts.items()], NAMES).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], NAMES)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_repeated_passages(spark, docs, texts, empty):
    first, split = {}, {i: SPACE.findall(t or "") for i, t in texts.items()}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = by_id(passages.remove_repeats(spark, docs))
    for i, w in split.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        kept = [x for j, x in enumerate(w) if j not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        assert SPACE.findall(got[i].text) == kept
    assert passages.remove_repeats(spark, empty).count() == 0


def check_repeated_strings(got, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if count[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), sum(gone), (b"\0" + gone).count(b"\0\1"), kept)


def test_repeated_strings(spark, docs, texts, empty):
    check_repeated_strings(by_id(substrings.remove_repeated_strings(spark, docs)), texts)
    assert substrings.remove_repeated_strings(spark, empty).count() == 0


def test_a_string_that_most_documents_share(spark):
    """Strings just below, at and above the length, in surroundings that are all different or partly repeat, every document in a chunk of its own."""
    rng = random.Random(8)
    passage = " ".join(words(rng, 60))[:230]
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    sides = [noise(40) for _ in range(3)]
    texts = {i: noise(rng.randrange(300)) + rng.choice(sides)[-rng.randrange(1, 40) :] + passage[: rng.choice([150, 185, 199, 230])] + rng.choice([noise(40), *sides]) + noise(100) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(60, "doc_id")
    check_repeated_strings(by_id(substrings.remove_repeated_strings(spark, docs)), texts)


def test_near_duplicates(spark, docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = SPACE.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = neardup.near_duplicates(spark, docs, percent=85).collect()
    assert {tuple(r) for r in got} == {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert neardup.near_duplicates(spark, empty).count() == 0


def test_near_duplicates_of_a_large_group_unlike_its_centre(spark, monkeypatch):
    """Made-up texts that each resemble only the next few, compared in one block and in many."""
    rng = random.Random(12)
    base, other = words(rng, 300), words(rng, 300)
    chain = {i: " ".join(other[: 9 * i] + base[9 * i :]) for i in range(30)}
    docs = spark.createDataFrame([*chain.items(), (30, chain[4]), (31, None), (32, "")], "doc_id long, text string")
    for block in (1024, 3):
        monkeypatch.setattr(neardup, "BLOCK", block)
        assert {r.doc_id: r.component_id for r in neardup.near_duplicates(spark, docs).collect()} == dict.fromkeys(range(31), 0) | {31: 31, 32: 32}


def test_bands_of_near_duplicates_are_shuffled_once(spark, docs, monkeypatch):
    plans = []
    monkeypatch.setattr(neardup, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or graph.stored(df, purpose))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        neardup.near_duplicates(spark, docs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(p.count("Exchange hashpartitioning(band") for p in plans if "explode(bands" in p) == 1


def test_components_of_a_long_path(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101), (101, 101)], "a long, b long")
    assert dict(graph.components(links).collect()) == dict.fromkeys(range(60), 0) | {100: 100, 101: 100}


def test_packing_places_every_token_once(spark, docs, texts, empty):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(spark, docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in texts.items():
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        found = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in found) == ids.tobytes()
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids) for r in found)
    for found in sequences.values():
        end = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert packing.pack_documents(spark, empty).count() == 0


def test_licenses(spark, empty):
    notices = {
        1: "Released under the MIT  License.", 2: "SPDX-License-Identifier: Apache-2.0", 3: "submit license", 4: None, 5: "", 6: "GNU General Public License, version 3. mit license",
    }
    rows = spark.createDataFrame([*notices.items()], "doc_id long, text string")
    got = by_id(licenses.scan_licenses(rows))
    assert [got[i].labels for i in notices] == ["mit", "apache-2.0", "", "", "", "gpl,gpl-3.0,mit"]
    assert (got[1].n_base, got[1].first_word, got[6].last_word, got[4].n_words, got[4].first_word) == (1, 3, 6, 0, None)
    assert licenses.detect("licensed under the mit license", {"mit"}) == [licenses.Detection(0, 30, "mit", 0.95)]
    assert licenses.scan_licenses(empty).count() == 0


def variants(tree) -> list[str]:
    """All texts that a parsed pattern without endless repeats matches; of digits only one."""
    out = [""]
    for kind, value in tree:
        match str(kind):
            case "LITERAL":
                own = [chr(value)]
            case "IN":
                own = [chr(x) if str(k) == "LITERAL" else "3" for k, x in value]
            case "BRANCH":
                own = [x for branch in value[1] for x in variants(branch)]
            case "SUBPATTERN":
                own = variants(value[-1])
            case "MAX_REPEAT":
                own = [x * n for x in variants(value[2]) for n in range(value[0], value[1] + 1)]
            case "AT":
                own = [""]
        out = [a + b for a in out for b in own]
    return out


def test_every_notice_holds_its_keyword(spark):
    shut_out = set()
    for rule in licenses.rules():
        for text in {*variants(re._parser.parse(rule.pattern.pattern))}:
            assert rule.pattern.fullmatch(text)
            if rule.keyword not in licenses.keywords_in(text.encode()):
                shut_out.add(text)
    assert shut_out == {"you may not use this file except in compliance with the license"}  # other licences say so too
    notices = {"Licensed under GPLv2": "gpl-2.0", "LGPLv3": "lgpl-3.0", "AGPLv3": "agpl-3.0", "MPL2": "mpl-2.0", "Open Software License 3.0": "osl-3.0", "GNU Library General Public License": "gpl,lgpl-2.1", "the “ISC License”": "isc"}
    got = licenses.scan_licenses(spark.createDataFrame([*enumerate(notices)], "doc_id long, text string"))
    assert [r.labels for r in got.orderBy("doc_id").collect()] == [*notices.values()]


def test_names_with_versions_get_one_label(spark):
    names = {
        "Artistic License 2.0": "artistic-2.0", "The Artistic License": "artistic-1.0", "GNU Lesser General Public License version 3": "gpl,lgpl-3.0", "BSD 3-Clause License": "bsd-3-clause",
        "GNU General Public License v3.0": "gpl,gpl-3.0", "Apache 2.0": "apache-2.0", "Creative Commons Attribution ShareAlike 4.0": "cc-by-sa", "SPDX-License-Identifier: MIT-0": "mit-0",
    }
    got = licenses.scan_licenses(spark.createDataFrame([*enumerate(names)], "doc_id long, text string"))
    assert [r.labels for r in got.orderBy("doc_id").collect()] == [*names.values()]


def test_overlapping_notices_equal_plain_search():
    rng = random.Random(30)
    parts = ["licensed under the", "the mit license", "apache license 2 0", "gnu general public license", "version 2", "bsd license", "spdx license identifier mit", "all rights reserved", "word"]
    text = " ".join(rng.choice(parts) for _ in range(600))
    keywords, want = licenses.keywords_in(text.encode()), []
    for rule in licenses.rules():
        if rule.keyword in keywords:
            for m in rule.pattern.finditer(text):
                if not any(d.start <= m.start() and m.end() <= d.end for d in want):
                    want.append(licenses.Detection(m.start(), m.end(), rule.label, rule.score))
    assert len(want) > 300 and licenses.detect(text, keywords) == want


def test_megabytes_of_notices_take_seconds():
    text = "released under the mit license or gnu general public license version 2 " * 70_000
    start = time.perf_counter()
    assert len(licenses.detect(text, licenses.keywords_in(text.encode()))) == 140_000
    assert time.perf_counter() - start < 60


def test_archive_round_trip_and_filters(spark, tmp_path):
    pages = [(1, "http://a/ü", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b/", None), (4, "http://b/", ""), (5, "http://c/", "é" * 100_000)]
    path = warc.archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    records = spark.read.format("warc").load(path)
    got = {int(r.record_id.rpartition(":")[2]): r for r in records.collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: "urn:page:2", 2: None, 3: "urn:page:4", 4: None, 5: None}
    assert (bytes(got[5].payload).decode(), got[1].payload, got[1].payload_bytes) == ("é" * 100_000, None, 8)
    assert records.where("record_type = 'revisit' AND target_uri LIKE 'http://a%'").select("target_uri").collect()[0][0] == "http://a/%C3%BC"


def test_archives_in_object_stores_and_of_repeated_or_no_pages(spark, tmp_path):
    system, path = warc.file_system("s3a://bucket/folder?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/folder")
    names = "page_id long, url string, html string"
    rows = spark.createDataFrame([(1, "http://a/", "<p>"), (1, "http://a/", "<p>"), (2, "http://b/", "<p>")], names)
    found = spark.read.format("warc").load(warc.archive_pages(spark, rows, str(tmp_path / "a")))
    assert sorted((r.record_id, r.record_type) for r in found.collect()) == [("urn:page:1", "revisit")] * 2 + [("urn:page:2", "response")]
    assert spark.read.format("warc").load(warc.archive_pages(spark, rows.where("false"), str(tmp_path / "b"))).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    blocks = [  # made up for the test
        ("warcinfo", "application/warc-fields", "software: a writer\r\n\r\n"),
        ("request", "application/http; msgtype=request", "GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("response", "application/http; msgtype=response", http + "one\r\n\r\nWARC/1.0\r\n\r\n" + "é" * 90_000),
        ("response", "application/http; msgtype=response", http),
        ("metadata", "application/warc-fields", ""),
        ("conversion", "text/plain", "plain text"),
    ]
    records = []
    for i, (kind, content, block) in enumerate(blocks):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Type: {content}\r\nContent-Length: {len(block.encode())}\r\n\r\n"
        records.append((head + block + "\r\n\r\n").encode())
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    payloads = [block.removeprefix(http) if kind == "response" else "" if kind == "request" else block for kind, _, block in blocks]
    want = {(f"urn:{i}", kind, len(p.encode()), p) for i, ((kind, *_), p) in enumerate(zip(blocks, payloads))}
    warc.register(spark)
    for name in ("a.warc", "b.warc.gz"):
        found = spark.read.format("warc").load(str(tmp_path / name))
        assert {(r.record_id, r.record_type, r.payload_bytes, bytes(r.payload).decode()) for r in found.collect()} == want
    both = spark.read.format("warc").load(str(tmp_path))
    assert [r.payload_bytes for r in both.where("record_type = 'conversion'").select("payload_bytes").collect()] == [10, 10]
    assert both.where("record_type != 'response'").count() == 8


def test_archives_in_subfolders(spark, tmp_path):
    for i, folder in enumerate(["", "segment-1/warc", "segment-2"]):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "a.warc").write_bytes(f"WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Length: 1\r\n\r\nx\r\n\r\n".encode())
    warc.register(spark)
    assert {r.record_id for r in spark.read.format("warc").load(str(tmp_path)).collect()} == {"urn:0", "urn:1", "urn:2"}


def test_vectors_near_the_threshold_are_found(spark, empty):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 64))
    x[300:] = x[:300] + rng.standard_normal((300, 64)) * 0.36  # cosines about the threshold
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3 == 0)) for i, v in enumerate(x)]
    rows += [(600, None, 1), (601, [0.0] * 64, 1), (602, [float("nan")] * 64, 1), (603, x[0].tolist(), None), (604, x[0].tolist(), 1), (605, [1.0], 1), (606, [None] * 64, 1)]
    got = by_id(vectors.near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")))
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if i < 600 or i == 604}
    label = {r[0]: r[2] for r in rows}
    ids = list(unit)
    cosines = np.stack([*unit.values()]) @ np.stack([*unit.values()]).T
    want = {(ids[a], ids[b]) for a, b in zip(*np.nonzero(cosines >= 0.93)) if a != b and label[ids[a]] == label[ids[b]]}
    found = sum(r.n_links for r in got.values())
    assert len(want) > 100 and 0.99 * len(want) <= found <= len(want)
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in (600, 601, 602, 603, 605, 606))
    assert got[604].component_id == 0
    assert vectors.near_duplicate_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vector_groups_equal_brute_force_and_grow_less_than_their_square(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((1500, 64))
    x = np.concatenate([centres + rng.standard_normal(centres.shape) * 0.2 for _ in range(2)] + [rng.standard_normal((3000, 64))]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(0, x[0].tolist(), 1)], "vec_id long, embedding array<float>, label int")
    got = by_id(vectors.near_duplicate_vectors(spark, frame))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.93, 1))
    want = dict(enumerate(range(len(x)))) | {int(b): int(a) for a, b in links}  # pairs here, no longer chains
    assert len(got) == len(x) and len(links) > 1400
    assert np.mean([got[i].component_id == c for i, c in want.items()]) > 0.999
    books = [vectors._codebook(v, 16) for v in (unit[:, :32], unit[:, 32:])]
    share = {k: np.mean([len(c) for c in vectors._nearest_cells(unit[:500], b, vectors._measured_reach(unit, b, 0.93, 0.998))]) / k**2 for k, b in ((4, [vectors._codebook(v, 4) for v in (unit[:, :32], unit[:, 32:])]), (16, books))}
    assert share[16] < share[4] / 2


def test_vectors_in_many_strips_and_blocks(spark, monkeypatch):
    """Made-up vectors around a few centres; one centre has most of them."""
    rng = np.random.default_rng(9)
    x = rng.standard_normal((6, 16))[np.minimum(rng.integers(0, 20, 900), 5)] + rng.standard_normal((900, 16)) * 0.25
    frame = spark.createDataFrame([(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(900, x[3].tolist(), 1)], "vec_id long, embedding array<float>, label int")
    search = lambda: by_id(vectors.near_duplicate_vectors(spark, frame, per_cell=10))
    whole = search()
    assert sum(r.n_links > 10 for r in whole.values()) > 300 and whole[900].component_id == whole[3].component_id
    monkeypatch.setattr(vectors, "BLOCK", 40)
    monkeypatch.setattr(vectors, "NUMBERS", 0)
    assert search() == whole


def test_vectors_are_read_once(spark, monkeypatch):
    plans = []
    plan = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df
    monkeypatch.setattr(vectors, "stored", lambda df, purpose: graph.stored(plan(df), purpose))
    plan(vectors.near_duplicate_vectors(spark, spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")))
    assert sum(p.count("Scan ExistingRDD") for p in plans) == 1


def made_up_language(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_language_held_out_accuracy(spark, empty):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "os", "ei", "da"]}
    rows = [(i, made_up_language(rng, kinds[lang], 40), lang) for i, lang in enumerate(random.Random(4).choices([*kinds], k=300))]
    rows += [(300, None, "aa"), (301, "123 -- !", "aa"), (302, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.identify(docs, language.fit(docs.where("doc_id < 200"))))
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, lang in rows[200:300])
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0, True) for i in (300, 301, 302))
    assert language.identify(docs, language.fit(empty)).where("lang_pred != 'und'").count() == 0


def test_long_odd_texts_in_the_training_rows_change_nothing_else(spark):
    rng = random.Random(16)
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}
    rows = [(i, made_up_language(rng, kinds["ab"[i % 2] * 2], 40), "ab"[i % 2] * 2) for i in range(300)]
    odd = [(300, "0123456789" * 100_000, "bb"), (301, "a" * 900_000, "bb")]  # made up for the test
    names = "doc_id long, text string, lang string"
    asked = spark.createDataFrame(rows[200:], names)
    predict = lambda training: {r.doc_id: r.lang_pred for r in language.identify(asked, language.fit(spark.createDataFrame(training, names))).collect()}
    assert predict(rows[:200] + odd) == predict(rows[:200]) == {i: lang for i, _, lang in rows[200:]}


def test_languages_not_learned_are_rejected(spark):
    rng = random.Random(15)
    kinds = {"aa": ["ka", "lo", "mi", "tu", "sen"], "bb": ["sch", "ein", "ung", "ver", "der"]}
    rows = [(i, made_up_language(rng, kinds["ab"[i % 2] * 2], rng.randrange(3, 200)), "ab"[i % 2] * 2) for i in range(400)]
    rows += [(400 + i, start + "".join(rng.choices("bcdfghjklmnpqrstvwxyz ", k=300)), lang) for i, (start, lang) in enumerate([("lo", "aa"), ("sch", "bb")])]  # odd texts, made up for the test
    strange = ["Η γρήγορη αλεπού πηδάει πάνω από το σκυλί. ", "Съешь же ещё этих мягких булок да выпей чаю. ", "敏捷的棕色狐狸跳过懒狗。", "".join(rng.choices("bcdfghjklmnpqrstvwxyz ", k=90))]
    new = [(1000 + i, t * 8, None) for i, t in enumerate(strange)] + [(i, made_up_language(rng, kinds["ab"[i % 2] * 2], 4), None) for i in range(2000, 2100)]
    names = "doc_id long, text string, lang string"
    got = by_id(language.identify(spark.createDataFrame(new, names), language.fit(spark.createDataFrame(rows, names))).select("doc_id", "lang_pred", "rejected"))
    assert all(got[1000 + i].rejected for i in range(len(strange)))
    assert all(tuple(got[i])[1:] == ("ab"[i % 2] * 2, False) for i in range(2000, 2100))


def test_scores_prefer_texts_like_the_target(spark, empty):
    rng = random.Random(6)
    rows = [(i, made_up_language(rng, ["ka", "lo"] if i % 2 else ["sch", "ung"], 50)) for i in range(80)] + [(80, None), (81, "abc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(scoring.cross_entropy_difference(spark, docs, docs.where("doc_id % 2 = 1 AND doc_id < 40").select("doc_id")))
    assert max(got[i].difference for i in range(41, 80, 2)) < min(got[i].difference for i in range(40, 80, 2))
    assert got[80].difference is None and got[81].n_tokens == 0
    assert scoring.cross_entropy_difference(spark, empty, empty.select("doc_id")).count() == 0


def test_losses_equal_those_of_written_out_counts(spark):
    rng = random.Random(17)
    texts = {i: made_up_language(rng, ["ka", "lo", "é"], rng.randrange(1, 12)) for i in range(12)} | {12: "kakakakakaka"}
    texts |= {13: "ka\0\0\0ka\0ka", 14: "\0\0\0\0\0\0\0"}  # made up for the test: zero bytes like those that pad the last n-grams
    target = {1, 4, 6, 12, 13, 14}
    grams = lambda t, n: Counter(t[i : i + n] for i in range(len(t) - n + 1))
    raw = {i: t.encode() for i, t in texts.items()}

    def loss(text, docs):
        counts = {n: sum((grams(raw[i], n) for i in docs), Counter()) for n in range(1, 6)}
        bits = []
        for end in range(5, len(text) + 1):
            p = 1 / 256
            for n in range(2, 6):
                p = (counts[n][text[end - n : end]] + 4 * p) / (counts[n - 1][text[end - n : end - 1]] + 4)
            bits.append(-np.log2(p))
        return np.mean(bits) if bits else None

    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    got = by_id(scoring.cross_entropy_difference(spark, docs, docs.where(docs.doc_id.isin(target)).select("doc_id")))
    for i, t in raw.items():
        want = loss(t, target - {i}), loss(t, raw)
        if want[0] is not None:
            assert got[i][2:4] == pytest.approx(want, rel=1e-5), i


def test_scoring_many_short_target_documents_takes_little_longer(spark):
    rng = random.Random(19)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 6))) for i in range(30_000)], "doc_id long, text string").coalesce(1).localCheckpoint()

    def seconds(target):
        start = time.perf_counter()
        scoring.cross_entropy_difference(spark, docs, target.select("doc_id")).count()
        return time.perf_counter() - start

    none = seconds(docs.limit(0))
    assert seconds(docs) < 3 * none


def test_being_in_the_target_set_is_no_advantage(spark):
    rng = random.Random(18)
    rows = [(i, " ".join(words(rng, 60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = set(rng.sample(range(400), 130))
    got = by_id(scoring.cross_entropy_difference(spark, docs, docs.where(docs.doc_id.isin(target)).select("doc_id")))
    inside, outside = ([r.difference for i, r in got.items() if (i in target) == own] for own in (True, False))
    assert 0.45 < np.mean(np.array(inside)[:, None] < np.array(outside)) < 0.55


def test_benchmark_passages(spark, docs, texts, empty):
    rng = random.Random(9)
    item = words(rng, 40)
    reworded = [w if i % 6 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(words(rng, 200) + item + words(rng, 77))), (2, " ".join(words(rng, 33) + reworded)), (3, " ".join(words(rng, 300))), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.find_benchmark_passages(spark, docs.select("doc_id", "text").where("doc_id > 5").union(spark.createDataFrame(rows, "doc_id long, text string")), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}
    assert decontaminate.find_benchmark_passages(spark, empty, benchmark).count() == 0
    assert decontaminate.find_benchmark_passages(spark, docs, benchmark.where("false")).count() == 0


def test_copies_are_found_in_a_large_benchmark(spark):
    rng = random.Random(12)
    items = [" ".join(words(rng, 38)) for _ in range(3000)]
    rows = [(i, " ".join([*words(rng, 50 + i % 16), items[i * 20], *words(rng, 50)])) for i in range(150)]
    found = decontaminate.find_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i * 20) for i in range(150)}


def test_short_benchmark_items_match_word_for_word(spark):
    items = [(1, "Who wrote Faust?"), (2, "who wrote faust"), (3, "Zanzibar"), (4, "What is the name of the longest river in Asia?"), (5, "?"), (6, "river in Europe")]  # made up for the test
    rows = [(1, "He asked: who wrote  Faust, and when?"), (2, "who wrote"), (3, "Faust Zanzibar"), (4, "a b c " * 90 + items[3][1]), (5, "the river"), (6, "in Europe")]
    found = decontaminate.find_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 2), (3, 3), (4, 4)]


def test_long_benchmark_items(spark):
    rng = random.Random(14)
    items = [words(rng, 600) for _ in range(150)]
    rows = [(i, " ".join([*items[i][100:180], *words(rng, 1500 + i), *items[i], *words(rng, 50)])) for i in range(60)]  # a quotation, and the whole item elsewhere
    rows += [(100 + i, " ".join([*words(rng, 100), *items[i][:200], *words(rng, 900)])) for i in range(20)]  # only a part
    found = decontaminate.find_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.common_share) for r in found.collect()} == {(i, i, 1) for i in range(60)}


def test_benchmark_is_taken_in_blocks_of_limited_size(spark, monkeypatch):
    rng = random.Random(16)
    items = [" ".join(words(rng, 5 + i * 7)) for i in range(60)]
    sizes, broadcast = [], decontaminate._model
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(decontaminate, "_model", lambda weighted, part: sizes.append(part.nbytes) or broadcast(weighted, part))
    rows = spark.createDataFrame([(i, "so " + text) for i, text in enumerate(items)], "doc_id long, text string")
    found = decontaminate.find_benchmark_passages(spark, rows, spark.createDataFrame([*enumerate(items), (60, "")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(60)}
    assert len(sizes) > 3 and max(sizes) < 150_000
    assert decontaminate.find_benchmark_passages(spark, rows, spark.createDataFrame([(1, "?")], "item_id long, text string")).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    rng = random.Random(8)
    item, texts = made_up_language(rng, ["que", "zo"], 40), {i: made_up_language(rng, ["ka", "lo", "mi", "tu", "re"], 80) for i in range(60)}
    texts |= {60: texts[3], 61: "12345", 62: texts[4] + " " + item, 63: None}
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == set(range(60))
