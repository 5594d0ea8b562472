"""Collocations, hard negatives and chunk-wise encoding against brute force; all rows are made up."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetlake.llm import chunked_encoding, collocations, hard_negatives, word_encoding

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_collocations(rows, least, top):
    """The same result from plain counts of all phrases."""
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = collections.defaultdict(list)
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for phrase, a in candidates.items():
        words = phrase[1:]
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (phrase[0], *words[i:i + size])
                if 100 * a >= 80 * counts[inner]:
                    covered.add(inner)
    for (lang, *words), a in candidates.items():
        if (lang, *words) in covered:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, phrases in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)}


@pytest.mark.parametrize("hot_share", [1.0, 0.01])
def test_collocations_equal_plain_counts(spark, monkeypatch, hot_share):
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 40)
    monkeypatch.setattr(collocations, "GROUP_BYTES", 2000)
    rng = random.Random(2)
    words = ["Of", "the", "big", "cat", "É", "ÉCOLE", "x-1", "sat", "down"]
    rows = [("".join(rng.choices(words, [9, 9, 3, 3, 2, 1, 1, 2, 2])[0] + rng.choices([" ", "\t ", ", ", "\n", ". "], [9, 1, 1, 1, 1])[0]
                     for _ in range(rng.randrange(60))), rng.choice(["en", "en", "fr", None])) for _ in range(250)]
    rows += [(None, "en"), ("", "fr"), (" .,\n", None), ("one", "de"), ("new york city hall " * 40, "en")] + [rows[0]] * 30
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int")
    got = collocations.collocations(frame, "text", "lang", least=8, top=40).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, 8, 40) and len(got) > 60
    assert collocations.collocations(frame.limit(0), "text", "lang").count() == 0


def test_collocation_scores_pass_64_bits(spark, monkeypatch):
    big = 3 * 10 ** 13
    counts = spark.createDataFrame([("en", 1, "a", big), ("en", 1, "b", big + 7), ("en", 2, "a b", big), ("en", 0, "", 9 * big)],
                                   "lang string, words int, phrase string, f long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args: counts)
    row = collocations.collocations(spark.range(1), "id", "id").first()
    assert row["score"] == 2000000 * big // (2 * big + 7) and row["n"] == 9 * big


def plain_negatives(rows):
    good = {i: (label, np.floor(256 * np.array(v, float))) for i, label, v in rows
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    found = set()
    for anchor in (i for i in good if i % 10 == 0):
        label, vector = good[anchor]
        scored = sorted((-int(v @ vector), i, other) for i, (other, v) in good.items()
                        if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block", [60, 10000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 15)
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 4)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.3, (4, 6))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(0, 0.1, 6)).round(2 if i % 3 else 1).tolist())
            for i in range(400)]
    rows += [(400, None, [0.1] * 6), (410, 1, None), (420, 1, []), (430, 1, [0.1] * 5 + [None]), (440, 2, [float("nan")] * 6),
             (450, 2, [float("inf")] * 6), (460, 1, [0.0] * 6), (470, 1, [0.5] * 3), (471, 1, [0.5] * 3), (472, 2, [0.48] * 3),
             (480, 77, [0.2] * 6), (None, 1, [0.1] * 6), rows[20]]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, v array<double>, id int")
    got = hard_negatives.hard_negatives(frame, "vec_id", "label", "v", F.col("id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows) and len(got) > 300
    assert hard_negatives.hard_negatives(frame.limit(0), "vec_id", "label", "v", F.col("id") % 10 == 0).count() == 0


def test_search_stops_early_on_structured_vectors():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 3, (20000, 8)))
    vectors[:50, 0] += 500
    lists = hard_negatives.SortedLists(vectors, np.zeros(20000), np.arange(20000))
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            scored.append(np.size(key))
            return super().__getitem__(key)

    lists.vectors = vectors.view(Watched)
    anchor = vectors[0]
    (rows, scores), = lists.search(anchor, np.ones(20000, bool), [(-np.inf, np.inf)], 5)
    assert scores.tolist() == sorted(vectors @ anchor)[:-6:-1]
    assert sum(scored) < 5000


def odd_texts():
    rng = random.Random(5)
    letters = ["the", " ", " ", "\n", "it's", "É", "é", "ß", "漢字", "🙂", "<|endoftext|>", "\t", " ", " ", "'re", "12", "İ", "Σ", "x" * 40, ",", "\x00"]
    shared = "".join(rng.choice(letters) for _ in range(900))
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(80)]
    texts += [shared[:i] + "more " + shared[i:] for i in range(0, 900, 90)]
    return [*texts, None, "", " ", "a", "a" * 9000, "ab " * 9000, "漢" * 5000, "\n" * 3000, shared, shared]


@pytest.mark.parametrize("mean,least", [(1024, 128), (16, 3), (4, 1)])
def test_chunked_encoding_equals_the_library(spark, monkeypatch, mean, least):
    monkeypatch.setattr(chunked_encoding, "MEAN_CHUNK", mean)
    monkeypatch.setattr(chunked_encoding, "LEAST_CHUNK", least)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = chunked_encoding.ChunkEncoder(file.read())
    library = Tokenizer.from_file(TOKENIZER)
    for text in odd_texts():
        ids = np.frombuffer(encoder.encode((text or "").encode()), "<u4")
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_encoded_texts_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr(chunked_encoding, "BYTES_AT_ONCE", 5000)
    texts = odd_texts()
    frame = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = Tokenizer.from_file(TOKENIZER)
    got = {r["doc_id"]: r for r in chunked_encoding.encode_texts(frame, "text", ["doc_id", "ids"], TOKENIZER).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == expected and got[i]["n_tokens"] == len(expected)
        assert got[i]["decoded"] == library.decode(expected, skip_special_tokens=False)
    assert chunked_encoding.encode_texts(frame.limit(0), "text", ["doc_id"], TOKENIZER).count() == 0


def test_shared_passages_are_encoded_once(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = chunked_encoding.ChunkEncoder(file.read())
    rng = random.Random(3)
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)).encode()
    encoder.encode(b"first " + passage)
    before = len(encoder.chunks)
    encoder.encode(b"another beginning of other length, then " + passage + b" end")
    assert before > 15 and len(encoder.chunks) <= before + 3


def test_word_encoder_equals_the_library(monkeypatch):
    monkeypatch.setattr(word_encoding, "MAX_KEPT_BYTES", 20000)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = word_encoding.WordEncoder(file.read())
    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(9)
    ranges = [(0x20, 0x7F), (0xA0, 0x180), (0x300, 0x330), (0x370, 0x400), (0x2000, 0x2030), (0x4E00, 0x4E20), (0x1F600, 0x1F610)]
    for _ in range(3000):
        text = "".join(chr(rng.randrange(*rng.choices(ranges, [9, 3, 1, 1, 1, 1, 1])[0])) if rng.random() < 0.8
                       else rng.choice([" ", "\n", "., ", "'s", "\r\n"]) for _ in range(rng.randrange(30)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
    for _ in range(200):
        encoder.encode("".join(rng.choices("漢字仮名交", k=5000)))
    assert sum(map(len, encoder.words)) < 100000


def test_word_encoder_refuses_tokenizers_that_keep_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with pytest.raises(ValueError, match="white space"):
        word_encoding.WordEncoder(definition)
