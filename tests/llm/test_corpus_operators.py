"""The corpus operators against plain-Python versions, on small rows made up for these tests.

Among them are null, empty and very long texts, ties, repeated texts and columns whose
names the operators use themselves.  Insults and damaged bytes are made up too.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerlake.llm import chat_format, decontaminate, exact_dedup, jaccard_join, license_scan, mixing, quality, suffix_dedup, url_filter, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, keys string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    base = [" ".join(word() for _ in range(rng.choice([3, 9, 60, 120, 300]))) for _ in range(40)]
    texts: list[str | None] = [None, "", "   ", "one", "one two three", "ONE two  three", "x" * 200_000, *base, *base[:6]]
    for text in base[:25]:
        words = text.split()
        for _ in range(rng.randint(1, max(2, len(words) // 25))):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    passage = " ".join(base[3].split()[:20])
    texts += [f"{word()} {passage} {word()}" for _ in range(6)] + ["la " * 400, "la " * 90]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {3 * i + 1: text for i, text in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 4}" if i % 4 else None, None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_exact_duplicates(docs, texts):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm.items()}
    assert _rows(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_rows_that_repeat_an_id_or_have_none(spark):
    rows = [(None, "only here"), (None, "a b"), (2**60 + 1, "a b"), (7, "c"), (7, "c"), (7, "d"), (3, "d"), (8, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()))
    big = 2**60 + 1
    assert got == Counter(
        [(None, None, 1, True), (None, big, 2, False), (big, big, 2, True), (7, 7, 2, True), (7, 7, 2, True), (7, 3, 2, False), (3, 3, 2, True), (8, 8, 1, True)]
    )
    assert Counter(map(tuple, exact_dedup.first_copies(docs).collect())) == Counter([(None, "only here"), (big, "a b"), (7, "c"), (3, "d"), (8, "e")])


def test_a_crawl_loaded_twice_is_mixed_once(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    near = text()
    rows = [(i, text()) for i in range(12)] + [(3, near), (20, f"{near} more"), (5, f"{near} other"), (None, text())]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows + rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, docs, ""), "")
    want = Counter(rows[:13] + rows[15:])
    assert Counter(map(tuple, left.select("doc_id", "text").collect())) == want
    assert Counter(map(tuple, corpus_pipeline.mix_by_source(spark, left, "").select("doc_id", "text").collect())) == want


def test_perfect_hash_gives_every_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 2**63, (3000, 4)).astype(np.uint64)
    import pandas as pd

    rows = pd.DataFrame({"digest": [w.tobytes() for w in words], "winner": range(3000), "copies": 1, "shard": 0})
    found = exact_dedup._look_up(rows.assign(winner=-1), exact_dedup._build_shard(rows))
    assert found["keep_id"].tolist() == list(range(3000)) and (found["group_size"] == 2).all()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (3, 60)])
def test_similar_documents(docs, texts, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    want = {(i, len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10
    assert _rows(jaccard_join.similar_documents(docs, width, percent), "doc_id", "n_shingles", "component_id") == want


def test_tiles_of_a_large_group(docs, texts, monkeypatch):
    whole = _rows(jaccard_join.similar_documents(docs), "doc_id", "component_id")
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 100)
    assert _rows(jaccard_join.similar_documents(docs), "doc_id", "component_id") == whole


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage, text = words(60), words(200)
    rows = [(i, f"{words(70)} {passage} {words(70)}") for i in range(80)] + [(100, text), (90, f"{text} more")]
    docs, compared, tiles = spark.createDataFrame(rows, "doc_id long, text string").repartition(5), [], jaccard_join._tiles
    monkeypatch.setattr(jaccard_join, "_tiles", lambda members, percent: compared.append({r["rep"] for r in members.collect()}) or tiles(members, percent))
    got = _rows(jaccard_join.similar_documents(docs), "doc_id", "component_id")
    assert got == {(i, i) for i in range(80)} | {(90, 90), (100, 90)}
    assert compared == [{90, 100}] * 2


def _without_repeats(texts: dict[int, str | None]) -> set[tuple]:
    seen: set[bytes] = set()
    want = set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want.add((i, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return want


SPANS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]


def test_repeated_passages(docs, texts):
    assert _rows(suffix_dedup.remove_repeats(docs), *SPANS) == _without_repeats(texts)


def test_passages_of_odd_rows(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abcdefghijk ") for _ in range(n))
    passage = word(90)
    # Negative ids own passages like any others, and one passage stands in very many texts.
    texts = {i: f"{word(40)}{passage}{word(40)}" for i in range(-1, 1_500)}
    repeated = [(5, texts[5]), (None, passage), (None, None)]
    frame = spark.createDataFrame([*texts.items(), *repeated], "doc_id long, text string").repartition(6)
    got = Counter(map(tuple, suffix_dedup.remove_repeats(frame).select(SPANS).collect()))
    want = Counter(_without_repeats(texts))
    want.update(row for row in _without_repeats(texts) if row[0] == 5)
    want.update((None, len(t), 0, 0, hashlib.sha256(t.encode()).hexdigest()) for t in (passage, ""))
    assert got == want


def test_longest_previous_factors(monkeypatch):
    rng = np.random.default_rng(3)
    docs = rng.integers(-5, 40, 400)
    words = [rng.integers(0, 3, 400).astype(np.uint64) for _ in range(4)]
    rows = list(zip(*words, strict=True))
    shared = lambda a, b: next((n for n in range(4) if a[n] != b[n]), 4)
    want = [max((shared(rows[i], rows[j]) for j in range(400) if docs[j] < docs[i]), default=0) for i in range(400)]
    assert suffix_dedup.longest_previous_factors(words, docs).tolist() == want
    # The marks don't depend on how many suffixes are sorted at once.
    text = rng.integers(0, 2, 3_000).astype(np.uint8)
    text[1_500:] = text[:1_500]
    windows, owners = np.arange(2_900), np.arange(2_900) // 100
    whole = suffix_dedup.repeated_windows(text, windows, owners)
    monkeypatch.setattr(suffix_dedup, "SORTED_AT_ONCE", 100)
    assert whole.any() and (suffix_dedup.repeated_windows(text, windows, owners) == whole).all()


def test_key_ranges_hold_even_shares():
    # Random letters, made up for this test.
    text = np.random.default_rng(5).integers(97, 123, 200_000).astype(np.uint8)
    place, keys = suffix_dedup.anchors(text)
    shares = np.bincount((keys[np.unique(place, return_index=True)[1]] >> np.uint64(58)).astype(np.int64), minlength=64)
    assert shares.max() < 2 * shares.mean()


def test_more_text_gets_more_key_ranges(docs, monkeypatch):
    few = suffix_dedup.range_bits(docs)
    monkeypatch.setattr(suffix_dedup, "RANGE_TEXT", 1)
    assert suffix_dedup.range_bits(docs) > few


def test_little_text_gets_few_key_ranges_however_many_tasks_there_are(spark, docs):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, 500)
    try:
        assert suffix_dedup.range_bits(docs) <= 1
    finally:
        spark.conf.set(name, before)


def test_shared_anchors_of_many_ranges_return_in_one_row_for_each_bucket():
    # Made-up anchors: 300 ranges, in each of which the same 200 documents share two keys.
    owners = np.repeat(np.arange(-100, 100), 2)
    low = np.tile(np.array([3, 9], np.uint32), 200)
    row = (low.tobytes(), suffix_dedup.pack(owners), None, np.zeros(400, bool).tobytes())
    columns = [pa.array(range(300)), *(pa.array([cell] * 300, kind) for cell, kind in zip(row, (pa.binary(), pa.binary(), pa.int64(), pa.binary())))]
    batch = pa.RecordBatch.from_arrays(columns, names=["key_range", "low", "owners", "doc_id", "keys"])
    found = list(suffix_dedup.shared_by_bucket(iter([batch]), 8))
    assert sum(map(len, found)) <= 8
    got = Counter()
    for cell in found:
        for owner, key in zip(cell["owners"], cell["keys"]):
            got.update(zip(*(np.frombuffer(suffix_dedup.unpack(x), np.int64).tolist() for x in (owner, key))))
    assert got == Counter((doc, number << 32 | key) for doc in range(-100, 100) for number in range(300) for key in (3, 9))


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    first = _rows(mixing.mix_sources(docs), *columns)
    assert first == _rows(mixing.mix_sources(docs), *columns)
    assert all(0 <= taken <= 2 * size for _, size, _, _, taken in first)
    for source in range(4):
        own = [r for r in first if r[0] % 4 == source]
        assert abs(sum(r[4] for r in own) - own[0][3]) < 1


def test_overlapping_sources_share_their_documents():
    # The second pattern can serve either source, so both quotas are met without repeats.
    assert mixing.route([10, 10], [[0], [0, 1]], [10, 10], 2) == [[10], [0, 10]]
    assert mixing.share_by_weight([10, 100], [3, 1], 60, 2) == [20.0, 40.0]


def test_warc_round_trip_and_salvage(spark):
    same = "<p>" + "é" * 80
    pages = [(5, "http://a/", same), (2, None, same), (3, "http://b/", None), (4, "http://c/", ""), (1, "http://d/", "<b>short</b>"), (6, "x", "<b>short</b>")]
    archives = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    records = [r for a in archives for r in warc.salvage(bytes(a["content"]))]
    got = {(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in records}
    size = len(same.encode())
    assert got == {(5, size, "revisit", 2), (2, size, "response", None), (3, 0, "response", None), (4, 0, "response", None), (1, 12, "response", None), (6, 12, "response", None)}

    one, two, three = (warc._record(i, None, b"x" * 500, hashlib.sha256(b"x" * 500).hexdigest(), None) for i in (1, 2, 3))
    damaged = bytearray(one + two + three)
    damaged[len(one) + len(two) // 2] ^= 0xFF
    rows = list(warc.salvage(b"junk" + bytes(damaged) + b"tail"))
    assert [r.get("page_id") for r in rows] == [None, 1, None, 3, None]
    assert (rows[2]["start"], rows[2]["end"]) == (4 + len(one), 4 + len(one) + len(two))


def test_salvage_of_members_with_several_records(spark):
    """The archives are made up and damaged on purpose."""
    rng = random.Random(2)
    bodies = [bytes(rng.randrange(256) for _ in range(3_000)) for _ in range(5)]
    plain = [gzip.decompress(warc._record(i, None, body, hashlib.sha256(body).hexdigest(), None)) for i, body in enumerate(bodies)]
    sound = lambda archive: [(r["page_id"], r["intact"]) for r in warc.salvage(archive) if "problem" not in r]
    every = [(i, True) for i in range(5)]
    assert sound(gzip.compress(b"".join(plain))) == sound(b"".join(plain)) == every
    assert sound(gzip.compress(b"")) == [] == sound(b"")

    # A damaged record inside a sound member costs no other, and its place is known.
    spoilt = plain[1][:-100] + b"?" + plain[1][-99:]
    packed = gzip.compress(b"".join([plain[0], spoilt, *plain[2:]]))
    rows = list(warc.salvage(packed))
    assert [r.get("page_id") for r in rows] == [0, None, 2, 3, 4]
    assert (rows[1]["inner_start"], rows[1]["inner_end"], rows[1]["end"]) == (len(plain[0]), len(plain[0] + plain[1]), len(packed))

    # Of a damaged member the records with a right digest are recovered, each once, also where the bytes are stored as they are.
    for level in (0, 6):
        whole, after = gzip.compress(b"".join(plain), level), warc._record(9, None, b"z", "", None)
        assert sound(whole[: len(whole) * 7 // 10] + after) == [(0, False), (1, False), (2, False), (9, True)]
        wrong = gzip.compress(b"".join([plain[0], spoilt, *plain[2:]]), level)[:-8] + whole[-8:]
        assert sound(wrong + after) == [*((i, False) for i in (0, 2, 3, 4)), (9, True)]
        assert [(r["start"], r["end"]) for r in warc.salvage(wrong + after) if "problem" in r] == [(0, len(wrong))]
        # Nothing tells which header a wrong checksum is about.
        wrong = whole[:-8] + bytes([whole[-8] ^ 1]) + whole[-7:]
        assert [r.get("page_id") for r in warc.salvage(wrong + after)] == [None, 9]

    archives = spark.createDataFrame([("a", bytearray(gzip.compress(b"".join(plain)))), ("b", bytearray())], "path string, content binary")
    got = warc.read_warc(archives).orderBy("page_id").collect()
    assert [(r["page_id"], bytes(r["payload"]), r["intact"]) for r in got] == [(i, body, True) for i, body in enumerate(bodies)]


def test_chat_snapshots_collapse(spark):
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
        (4, 0, None, None), (5, None, "user", "a <|im_end|> b"), (5, 0, "user", "first"), (6, 0, "user", "yes"),
    ]
    rows = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert {i: (r["n_turns"], r["copies"]) for i, r in rows.items()} == {1: (2, 2), 4: (1, 1), 5: (2, 1), 6: (1, 1)}
    assert rows[5]["text"] == "<|im_start|>user\nfirst<|im_end|>\n<|im_start|>user\na < |im_end| > b<|im_end|>\n"


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/x", "allow")]
    urls = {
        "http://a.com/en/1?q#f": "a.com/en/", "HTTP://WWW.A.com/en/xy": "www.a.com/en/x", "http://ba.com/en/": "com/", "http://a.com": None,
        "a.com/en/": None, "": None, "http://com/": "com/", "http://x?a://a.com/en/": None,
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, None])], "page_id long, url string")
    got = dict(_rows(url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")), "page_id", "rule"))
    assert got == dict(enumerate([*urls.values(), None]))


def test_benchmark_leaks(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([12, 30, 30, 60])] + [(9, None), (10, ""), (11, "yes")]
    edited = items[3][1].split()
    edited[0] = "other"
    docs = [(1, f"{words(50)} {items[0][1].upper()}, {words(9)}"), (2, words(400)), (3, " ".join(edited)), (4, None), (5, ""), (6, f"{items[1][1]} {items[2][1]}"), (7, "Yes!"), (8, "yes and no")]
    found = decontaminate.find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert _rows(found, "doc_id", "item_id") == {(1, 0), (3, 3), (6, 1), (6, 2), (7, 11)}


def test_benchmark_items_with_repeated_parts(spark, monkeypatch):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    refrain, longer, shared = words(10), words(14), words(30)
    items = [
        (1, " ".join(f"{refrain} {words(10)}" for _ in range(8))),
        (2, " ".join(f"{longer} {words(6)}" for _ in range(8))),
        *((i, f"{shared} {words(10)}") for i in range(3, 9)),
    ]
    docs = [(i, f"{words(30)} {text} {words(30)}") for i, text in items] + [(20, f"{words(9)} {shared} {words(9)}")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontaminate.find_contaminated(*tables).collect()}
    assert all(found[i, i] == 1 for i, _ in items)
    # The verdicts don't depend on how the items fall into blocks.
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 3)
    parted = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontaminate.find_contaminated(*tables, similarity=0.3).collect()}
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 5_000)
    whole = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontaminate.find_contaminated(*tables, similarity=0.3).collect()}
    assert parted == whole and len(whole) > len(items)


def test_benchmark_items_across_the_parts_of_a_long_text(monkeypatch):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [(1, words(12)), (2, words(40)), (3, words(90))]
    nobody = decontaminate.Holders(len(items), np.empty(0, np.uint64), np.empty(0, np.int64))
    index = decontaminate.build_index(items, 5, nobody)
    text = np.frombuffer(" ".join([words(4080), items[1][1], words(300), items[2][1], words(5), items[0][1], words(4000), items[1][1]]).encode(), np.uint8)
    whole = sorted(decontaminate.find_items(text, index, 5, 0.3))
    assert [(item, first, n) for item, _, first, n in whole] == [(1, 4515, 8), (2, 4080, 36), (3, 4420, 86)]
    monkeypatch.setattr(decontaminate, "WINDOWS_AT_ONCE", 7)
    parted = sorted(decontaminate.find_items(text, index, 5, 0.3))
    assert [(item, first) for item, _, first, _ in parted] == [(item, first) for item, _, first, _ in whole]
    assert np.allclose([x[1] for x in parted], 1)


def test_license_statements(spark):
    docs = [(1, "Some text.\nReleased under the MIT License.\nMore"), (2, "He lost his driver's license yesterday."), (3, None), (4, ""), (5, "Nothing here")]
    found = license_scan.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"))
    assert _rows(found, "doc_id", "passage_no", "family") == {(1, 1, "mit"), (2, 0, "unknown")}


def test_license_notices_that_wrap(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    mpl = """A title without a full stop
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    listed = "Licensed under CC BY 4.0\r\nReleased under the MIT License"
    parted = "This work is licensed under a\n\nCreative Commons Attribution 4.0 International License."
    docs = spark.createDataFrame(list(enumerate([gpl, mpl, mit, bsd, listed, parted])), "doc_id long, text string")
    found = license_scan.scan_licenses(docs).filter("family <> 'unknown'").collect()
    got = sorted((r["doc_id"], r["passage_no"], r["family"]) for r in found)
    assert got == [(0, 1, "gpl-3.0"), (1, 1, "mpl-2.0"), (2, 0, "mit"), (3, 0, "bsd-3-clause"), (4, 0, "cc-by-4.0"), (4, 1, "mit")]


def test_no_notice_is_confirmed_without_a_cue():
    words = lambda text: re.findall(r"[a-z0-9]+", text)
    pairs = lambda text: set(zip(words(text), words(text)[1:]))
    for family, notices in license_scan.NOTICES.items():
        for notice in map(str.lower, notices if family != license_scan.UNKNOWN else []):
            left = set().union(*map(pairs, re.split(license_scan.CUES, notice)))
            assert len(left & pairs(notice)) < license_scan.MIN_TEMPLATE_SHARE * len(pairs(notice)), notice


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(5))
    rows, labels = [], []
    for i in range(900):
        words, kind = [word() for _ in range(60)], i % 9
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        if kind == 1:
            words[7] = words[30] = rng.choice(["idiot", "scum", "moron"])
        rows.append((i, " ".join(words)))
        if i < 450:
            labels.append((i, int(kind != 0), int(kind == 1)))
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = _rows(quality.keep_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "doc_id")
    kept = {i for i, in judged}
    assert {1000, 1001} <= kept
    held_out = range(450, 900)
    assert np.mean([i in kept for i in held_out if i % 9 > 1]) > 0.97
    assert np.mean([i not in kept for i in held_out if i % 9 < 2]) > 0.9


def test_reviewed_share_of_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 1_000)
    for size in (5_000, 100_000):
        cast = spark.range(size).selectExpr("id AS doc_id", "array(0, IF(id < 2000, 1, -1)) AS low", "array(-1, IF(id < 2000, 0, -1)) AS toxic")
        sampled, expected = quality.training_sample(cast)
        ids = [r["doc_id"] for r in sampled.select("doc_id").collect()]
        assert expected == 1_000 and abs(len(ids) - 1_000) < 120
        assert abs(np.mean([i < 2000 for i in ids]) - 0.4) < 0.06


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.exact_duplicates(none), jaccard_join.similar_documents(none), suffix_dedup.remove_repeats(none), mixing.mix_sources(none),
        quality.keep_documents(none, labels), decontaminate.find_contaminated(none, items), license_scan.scan_licenses(none),
    ]
    assert [r.count() for r in results] == [0] * 7


def test_first_copies_without_repeated_ids_read_the_texts_once(spark):
    kept = exact_dedup.first_copies(spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], "doc_id long, text string"))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
    assert "Union" not in kept._jdf.queryExecution().optimizedPlan().toString()
