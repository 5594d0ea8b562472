"""Text operators against brute force and the tokenizers library.  All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetlake.llm import language, licenses, near_duplicates, packing, repeats, suffix_arrays, token_counts

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


def prose(rng, count):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count))


def corpus():
    """Texts with nulls, empties, copies, near copies, shared passages, periodic and long texts."""
    rng = random.Random(5)
    base, passage = prose(rng, 300), prose(rng, 60)
    near = base.split(" ")
    near[150] = "changed"
    texts = [None, "", " \t\n", "one", "two  words", "Four words in here", "four WORDS in\there", base, base,
             " ".join(near), " ".join(near[:290]), prose(rng, 40) + passage + prose(rng, 50), passage, passage + " end",
             "ab " * 400, "é" * 300, "x" * 199, "x" * 199 + "y", prose(rng, 9000), "<|endoftext|> don't 'LL  12345 \r\n !!"]
    texts += [prose(rng, rng.randrange(3, 60)) for _ in range(20)]
    return [(i * 3, t, None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, docs, rows):
    path = tokenizer_file(token_counts.TOKENIZER_FILE)
    clashing = docs.withColumn("n_tokens", F.lit("other"))
    got = {r["doc_id"]: r for r in token_counts.count_tokens(clashing, "text", ["doc_id", "n_tokens"], path).collect()}
    library = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc_id]["n_bytes"], got[doc_id]["n_tokens"]) == (len((text or "").encode()), expected)
        assert got[doc_id]["over_limit"] == (expected > 512)
    assert token_counts.count_tokens(docs.limit(0), "text", ["doc_id"], path).count() == 0


def test_token_counts_of_random_strings():
    path = tokenizer_file(token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    rng = random.Random(2)
    parts = [*"ab '.,\n\t é1ß!", " ", "　", "<|endoftext|>", " the", "'ll", "é", "\r\n", "\U0001f600"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_packing_keeps_every_token(spark, docs, rows):
    path = tokenizer_file(packing.TOKENIZER_FILE)
    pieces = packing.token_pieces(docs, "text", ["doc_id"], path, length=64)
    packed = packing.pack(pieces.withColumn("offset", F.lit("other")), "length", capacity=64).collect()
    library = Tokenizer.from_file(path)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for row in packed:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    for doc_id, text, *_ in rows:
        parts = sorted(by_doc[doc_id], key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in parts]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(p["doc_tokens"] == len(ids) and p["length"] == len(p["ids"]) // 4 for p in parts)
    for parts in by_sequence.values():
        end = 0
        for part in sorted(parts, key=lambda r: r["offset"]):
            assert part["offset"] == end
            end += part["length"]
        assert end <= 64
    filled = sum(r["length"] for r in packed)
    assert filled / (64 * len(by_sequence)) > 0.97
    assert packing.pack(pieces.limit(0), "length").count() == 0


def test_packed_documents_checksum(spark, docs):
    path = tokenizer_file(packing.TOKENIZER_FILE)
    first = packing.packed_documents(docs.filter("text = 'one'"), path).first()
    ids = Tokenizer.from_file(path).encode("one", add_special_tokens=False).ids + [2]
    assert first["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_first_fit_decreasing():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 3, 2]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 1] and offsets.tolist() == [7, 0, 0, 5, 8]


@pytest.mark.parametrize("size,letters", [(1, 2), (60, 2), (9000, 2), (9000, 200)])
def test_recurring_strings_by_suffix_array(size, letters):
    rng = np.random.default_rng(size)
    symbols = rng.integers(0, letters, size).astype(np.int16)
    symbols[size // 2:size // 2 + size // 4] = symbols[:size // 4]
    length = 12
    strings = [tuple(symbols[i:i + length]) for i in range(size - length + 1)]
    counts = collections.Counter(strings)
    got = suffix_arrays.recurring(symbols, length)
    assert got[:len(strings)].tolist() == [counts[s] > 1 for s in strings]


def brute_force_repeats(texts, length=200):
    counts = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        yield kept, sum(gone), len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("most_stretches,clashes", [(repeats.MAX_STRETCHES, False), (0, False), (repeats.MAX_STRETCHES, True)])
def test_repeats_equal_brute_force(spark, docs, rows, monkeypatch, most_stretches, clashes):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", most_stretches)
    if clashes:
        monkeypatch.setattr(repeats, "_first_name", lambda text: F.xxhash64(text) % 4)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs.withColumn("kept", F.lit(1)), "text",
                                                          ["doc_id", "kept"]).collect()}
    expected = brute_force_repeats([(t or "").encode() for _, t, *_ in rows])
    for (doc_id, *_), (kept, removed, spans) in zip(rows, expected, strict=True):
        row = got[doc_id]
        assert (bytes(row["kept"]), row["n_bytes"] - len(row["kept"]), len(row["spans"])) == (kept, removed, spans)
        assert hashlib.sha256(bytes(row["kept"])).digest() == hashlib.sha256(kept).digest()
    assert repeats.remove_repeats(docs.limit(0), "text", ["doc_id"]).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_components(sets):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, rows):
    rng = random.Random(8)
    extra = []
    for size in (5, 8, 12, 20, 30, 60, 150, 400):
        text = prose(rng, size)
        extra += [edited(rng, text, n) for n in (0, 0, 1, 1, 2, 3, 1 + size // 40, size // 30)]
        extra += [text + " tail", text.rsplit(" ", max(1, size // 6))[0]]
    table = [(r[0], r[1]) for r in rows] + [(1000 + i, t) for i, t in enumerate(extra)]
    frame = spark.createDataFrame(table, "doc_id long, text string").repartition(4)
    got = near_duplicates.near_duplicate_components(frame, "doc_id", "text").collect()
    sets = {i: shingles(t) for i, t in table}
    expected = brute_force_components(sets)
    assert {r["id"]: r["component_id"] for r in got} == expected
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert len(set(expected.values())) < len(expected) - 30
    assert near_duplicates.near_duplicate_components(frame.limit(0), "doc_id", "text").count() == 0


def test_languages_are_learned_from_labels(spark):
    rng = random.Random(4)
    syllables = {"one": ["the", "ing", "wh"], "two": ["eau", "é", "ou"], "three": ["sch", "ein", "ü"]}
    table = []
    for i in range(240):
        lang = list(syllables)[i % 3]
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(4, 200)))
        table.append((i, text, lang if i % 5 else None, None))
    frame = spark.createDataFrame(table, SCHEMA)
    network = language.fit(frame, "doc_id", "text", "lang", ~language.held_out("doc_id"))
    odd = spark.createDataFrame([(900, None, None, None), (901, "", None, None), (902, "12 !?", None, None)], SCHEMA)
    got = language.predict(frame.union(odd).withColumn("score", F.lit("other")), "text", ["doc_id", "score"], network)
    found = {r["doc_id"]: r for r in got.collect()}
    right = [found[i]["lang_pred"] == list(syllables)[i % 3] for i in range(240) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    unlabelled = language.fit(odd, "doc_id", "text", "lang", F.lit(True))
    assert {r["lang_pred"] for r in language.predict(frame, "text", [], unlabelled).collect()} == {"und"}


def test_licenses_are_found_and_inherited(spark):
    table = [("a/LICENSE", "Released under the MIT License.\nCopyright somebody"), ("a/b/c/x.py", "print()"),
             ("a/b/y.py", "code\nLicensed under the Apache License, Version 2.0.\nmore"), ("z/w.py", None),
             (None, "This work is licensed under the GNU General Public License, version 3."), ("a/x.py", ""),
             ("a/x.py", ""), ("ab/x.py", "permission denied"), ("a/b/COPYING", "Nothing to see")]
    frame = spark.createDataFrame(table, "path string, text string").withColumn("license", F.lit("other"))
    got = licenses.scan_licenses(frame, "path", "text", ["path", "license"]).collect()
    found = sorted((str(r["path"]), r["license"], r["found_in"], r["license_dir"]) for r in got)
    assert found == sorted([
        ("a/LICENSE", "MIT", "file", None), ("a/b/c/x.py", None, "directory", "a/b"),
        ("a/b/y.py", "Apache-2.0", "file", None), ("z/w.py", None, None, None), ("None", "GPL-3.0", "file", None),
        ("a/x.py", "MIT", "directory", "a"), ("a/x.py", "MIT", "directory", "a"), ("ab/x.py", None, None, None),
        ("a/b/COPYING", None, "directory", "a/b")], key=str)
    assert licenses.scan_licenses(frame.limit(0), "path", "text", ["path"]).count() == 0


def test_wrapped_licence_notices_are_found(spark):
    def full(name):
        return "Copyright (c) 2019 Some Body\n\n" + dict(licenses.known_texts()[len(licenses.TEMPLATES):])[name]

    def comment(text, start=" * "):
        return "".join(f"{start}{line}".rstrip() + "\n" for line in text.splitlines())

    gpl = """Frobnicator - turns knobs of all kinds
Copyright (C) 2011  Some Body

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""
    gpl2 = gpl.replace("software: you", "software; you").replace("version 3", "version 2")
    # Made-up source files with the usual headers.
    table = {
        "1/LICENSE": (full("MIT"), "MIT"), "2/COPYING": (full("GPL-3.0"), "GPL-3.0"),
        "3/LICENSE.txt": (full("BSD-2-Clause"), "BSD-2-Clause"), "4/LICENSE": (full("BSD-3-Clause"), "BSD-3-Clause"),
        "5/LICENSE": (full("AGPL-3.0"), "AGPL-3.0"), "6/a.c": ("/*\n" + comment(gpl) + " */\n#include <a.h>\n", "GPL-3.0"),
        "6/b.py": ("#!/usr/bin/python\n" + comment(gpl2, "# ") + "import os\n", "GPL-2.0"),
        "6/c.js": ("/* " + mpl + " */\nvar a = 1;\n", "MPL-2.0"), "6/d.go": (comment(mpl, "// ") + "package d\n", "MPL-2.0"),
        "6/e.h": ("/*\n" + comment(full("BSD-2-Clause")) + " */\nint e;\n", "BSD-2-Clause"),
        "6/f.rs": (comment(full("MIT"), "// ") + "fn f() {}\n", "MIT"),
        "6/g.c": ("/* SPDX-License-Identifier: Apache-2.0 */\nint g;\n", "Apache-2.0"),
        "6/h.c": ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\n",
                  "(GPL-2.0-only WITH Linux-syscall-note) OR MIT"),
        "6/i.py": ("# Copyright 2020 Some Body\n# Knobs need permission before they are turned.\n", None),
    }
    frame = spark.createDataFrame([(path, text) for path, (text, _) in table.items()], "path string, text string")
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(frame, "path", "text", ["path"]).collect()}
    assert got == {path: name for path, (_, name) in table.items()}


def test_unrecognised_licence_files_end_inheritance(spark):
    # Made-up source tree with a vendored folder under terms of its own.
    table = [("LICENSE", "Released under the MIT License."), ("vendor/acme/LICENSE", "All rights reserved by Acme."),
             ("vendor/acme/src/x.c", "int x;"), ("vendor/y.c", "int y;"), ("tools/license.py", "print()"),
             ("tools/z.py", "print()"), ("docs/NOTICE", "With thanks to everybody."), ("docs/w.md", "Words")]
    frame = spark.createDataFrame(table, "path string, text string")
    got = {r["path"]: (r["license"], r["found_in"], r["license_dir"])
           for r in licenses.scan_licenses(frame, "path", "text", ["path"]).collect()}
    inherited = ("MIT", "directory", "")
    assert got == {
        "LICENSE": ("MIT", "file", None), "vendor/acme/LICENSE": (None, "directory", "vendor/acme"),
        "vendor/acme/src/x.c": (None, "directory", "vendor/acme"), "vendor/y.c": inherited, "tools/license.py": inherited,
        "tools/z.py": inherited, "docs/NOTICE": inherited, "docs/w.md": inherited}


def test_rows_without_id_link_their_near_copies(spark):
    def changed(*places):
        return " ".join("other" if i in places else f"word{i}" for i in range(100))

    # The first and the last text are only linked through the rows without an id.
    table = [(1, changed(10, 30)), (None, changed()), (None, changed()), (2, changed(60, 80)), (None, "something else")]
    frame = spark.createDataFrame(table, "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(frame, "doc_id", "text").collect()
    assert sorted((str(r["id"]), str(r["component_id"])) for r in got) == [
        ("1", "1"), ("2", "1"), ("None", "1"), ("None", "1"), ("None", "None")]
