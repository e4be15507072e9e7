"""Byte-level BPE, resampling toward a target and spelling groups against plain versions, on
small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken

from ledgerlens.llm import byte_bpe, spelling, target_sampling
from ledgerlens.llm.common import tokenizer_file

ODD = [(900, None), (901, ""), (902, " \n\t  x  \n"), (903, "ONE  two'll \x00 3½ \x1c"), (904, "日本語 😀 é\U000323b0a"), (None, "no id at all"),
       (905, "a" * 50_000 + " " * 200_000 + "b"), (906, "hahahaha abababab"), (906, "hahahaha abababab")]


def texts(n=80):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abeinorst"), rng.integers(2, 8))) for _ in range(150)]
    return [(i, " ".join(rng.choice(words, rng.integers(1, 120))) + rng.choice([".", "!\n", ""])) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in texts() + ODD],
                                 "doc_id long, text string, n long, rank long, word string").repartition(5)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_bpe_ids_equal_the_library_and_decode_to_the_text(docs):
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        library = tiktoken.Encoding("library", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks=byte_bpe.replay_of(f.read(), "").ranks)
    encoded = byte_bpe.encode_documents(docs, file)
    ids = Counter((r.doc_id, bytes(r.ids)) for r in encoded.collect())
    rows = docs.collect()
    assert ids == Counter((r.doc_id, np.array(library.encode_ordinary(r.text or ""), "<u4").tobytes()) for r in rows)
    decoded = Counter((r.doc_id, bytes(r.decoded)) for r in byte_bpe.decode_documents(encoded, file).collect())
    assert decoded == Counter((r.doc_id, (r.text or "").encode()) for r in rows)


def test_merges_that_overlap_and_ranks_that_come_late():
    """A vocabulary in which a merged pair ranks behind what it can form with its neighbour."""
    tokens = [bytes([b]) for b in range(256)] + [b"aba", b"ab", b"aa", b"aaa", b"ba", b"abab"]
    ranks = {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("library", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("ab"), rng.integers(1, 14))) for _ in range(3000)]
    got = byte_bpe.MergeReplay(ranks, "").encode(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode_ordinary(w) for w in words]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_a_plain_version(spark, docs, longest, monkeypatch):
    monkeypatch.setattr(target_sampling, "HEAD_FEATURES", 40)  # the other words take the direct way
    target = spark.createDataFrame([(r[1],) for r in texts()[:9]] + [(None,)], "text string")

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 500 for run in runs]

    rows = [(r.doc_id, *buckets(r.text)) for r in docs.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in buckets(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    want = []
    for key, words, found in rows:
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        want.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), words))
    able = sorted((r for r in want if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[:30 * len(able) // 100], 1)}
    got = target_sampling.draw_like_target(docs, target, percent=30, longest=longest, buckets=500, seed=7)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter((*r[:4], rank.get(r[0])) for r in want)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def test_spelling_groups_match_comparing_all_words(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abé"), rng.integers(4, 9))) for _ in range(500)] + ["Étude", "étude", "o" * 40, "o" * 41]
    rows = [(w.upper() if w.isascii() and i % 2 else w,) for w in words for i in range(int(rng.integers(1, 30)))]
    docs = spark.createDataFrame([(f"{r[0]}, x{r[0]}日{r[0]}",) for r in rows] + [(None,), ("",)], "text string").repartition(4)
    counts = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", lower(r.text)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.group_spellings(docs).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items()}
    assert any(r[1] and r[1] != r[2] for r in got)


def test_long_words_take_no_more_steps_than_short_ones(spark, monkeypatch):
    tables, materialize = [], spelling.materialize
    monkeypatch.setattr(spelling, "materialize", lambda df, name: tables.append(name) or materialize(df, name))
    letters = "abcdefghij" * 7
    words = [start + letters[:n] + end for n in (30, 31, 32, 33, 60) for start in ("", "é") for end in ("", "x", "yy")]
    counts = {w: 3 + 5 * i % 23 for i, w in enumerate(words)}
    docs = spark.createDataFrame([(f"{w} " * n,) for w, n in counts.items()], "text string")
    got = {r.word: (r.n, r.n_near) for r in spelling.group_spellings(docs).collect()}
    assert got == {w: (n, sum(abs(len(v) - len(w)) < 2 and one_edit(v, w) for v in words)) for w, n in counts.items()}
    assert len(tables) < 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none, file), file).count() == 0
    assert target_sampling.draw_like_target(none, none).count() == 0
    assert spelling.group_spellings(none).count() == 0
