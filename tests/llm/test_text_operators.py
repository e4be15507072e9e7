"""Text operators against brute-force versions, exact round trips and held-out labels, on
small rows made up for the tests."""

from __future__ import annotations

import os
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from ledgerlens.llm import license_scan, ngram_join, packing, page_text, quality, sentencepiece_codec, toxicity
from ledgerlens.llm.common import tokenizer_file

WORDS = [f"w{i}" for i in range(400)]
ODD = [(900, None), (901, ""), (902, "  \n\t "), (903, "one two"), (904, "ONE  two"), (905, "long " * 30_000),
       (906, "日本語 😀 é"), (906, "日本語 😀 é"), (None, "no id at all here"),
       (908, "x" + " " * 2_000_000 + "y \n" + "\n" * 20_000), (907, "a<|endoftext|>b  <|endoftext|> c d<|endoftext|><|endoftext|>")]


def texts(n=60, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = list(rng.choice(WORDS, rng.integers(3, 90)))
        rows.append((i, " ".join(words)))
        for k in range(int(rng.integers(0, 4))):  # copies with some words changed
            copy = list(words)
            for at in rng.integers(0, len(copy), k):
                copy[at] = f"new{rng.integers(9)}"
            rows.append((1000 + 10 * i + k, " ".join(copy)))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, 2) for r in texts() + ODD],
                                 "doc_id long, text string, n long, length long").repartition(5)


def test_similar_documents_match_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] > group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a], changed = group[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_packing_keeps_every_token_and_fills_sequences(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 64, with_ids=True)
    rows = packing.pack_pieces(pieces, 64).collect()
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) - 64 * ((len(ids) - 1) // 64), len(ids) + 1, 64)]
        want.update((r.doc_id, i, a, tuple(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in rows) == want
    assert all(r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64
    assert len(places) <= 1.02 * sum(places.values()) / 64 + 1


def test_fullest_combination_matches_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(50):
        items = rng.integers(1, 30, 8).tolist()
        best = max(s for m in range(256) if (s := sum(x for i, x in enumerate(items) if m >> i & 1)) <= 40)
        chosen = packing.fullest_combination(dict(Counter(items)), 40)
        assert sum(n * k for n, k in chosen.items()) == best
        assert not chosen - Counter(items)


def test_codec_agrees_with_the_model_library(docs):
    file = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    encoded = sentencepiece_codec.encode_documents(docs, file)
    rows = encoded.collect()
    original = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.parity and r.round_trip and r.n_tokens == len(r.ids) for r in rows)
    assert all(r.ids == model.encode(original[r.doc_id] or "") for r in rows)
    decoded = sentencepiece_codec.decode_documents(encoded, file).collect()
    assert all(r.text == (original[r.doc_id] or "") for r in decoded)


def test_codec_of_a_unigram_model():
    # A model made up for the test: its scores are set by hand.
    model = ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = True
    model.normalizer_spec.name = "identity"
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)),
              ("▁", -3, 1), ("a", -4, 1), ("b", -4, 1), ("ab", -5, 1), ("▁ab", -5.5, 1), ("ba", -6, 1)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    use = sentencepiece_codec.Codec(model.SerializeToString())
    samples = ["ab ba", " ab  abba b ", "a", "", "xab é"]
    ids, same, back = use.encode(samples)
    assert all(same) and all(back)
    assert [i.tolist() for i in ids] == use.reference.encode(samples)


def test_toxicity_reads_words_that_are_cut_up():
    model = toxicity.ToxicityModel({"moron": 5.0, "idiot": 5.0})
    hidden = ["a mo-ron", "i.d.i.o.t", "you i d i o t", "m_o_r_o_n!", "mo-r0n"]
    clean = ["more on this", "a well-known state-of-the-art x-ray", "a b c d", "mo - ron", None, "", "a" * 2_000_000 + "-b"]
    assert (model.densities(hidden) > 4).all() and not model.densities(clean).any()
    assert model.densities(["moron-like idiot"])[0] == pytest.approx(model.densities(["moron like idiot"])[0])


def test_toxicity_finds_hidden_terms_and_spares_exceptions():
    model = toxicity.ToxicityModel({"moron": 5.0, "trash": 5.0})
    scores = model.scores(["you mor0n", "you mоron", "MÓRON!", "the trash can", "kind words", None, ""])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.1).all()


def test_classifiers_learn_held_out_labels(spark, sf001):
    for module, column in ((toxicity, "toxic"), (quality, "quality")):
        scored = module.score_corpus(spark, sf001)
        rows = scored.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("held_out").collect()
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
        assert np.mean([r.predicted == r[column] for r in rows]) >= 0.9


def test_page_text_leaves_menus_and_repeated_notices(spark):
    page = ("<html><head><title>x</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy {0}</div><article>"
            "<h1>Title {0}</h1><p>First &amp; <b>bold{0}<br><p>Second&nbsp;  part {0} with many more words</article>"
            "<div class='comments'><p>me too {0}</div><script>var a='</p>{0}'</script></body></html>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(90, None, None), (91, "http://b.example", "")]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[90] == got[91] == ""
    assert got[3] == "Title 3\nFirst & bold3\nSecond part 3 with many more words"


@pytest.mark.parametrize("before, after", [
    ("<div class='page has-sidebar'>", "</div>"), ("<article class='post comments-open'>", "</article>"), ("<div class='no-banner'>", "</div>"),
    ("<div class='layout-sidebar wide'>", "</div>"), ("<form id=all><a href=#>Skip</a>", "</form>"), ("<nav><ul><li>Home</li></ul>", ""),
    ("<a href=it's></a>", "")])
def test_wrappers_named_like_menus_keep_their_article(before, after):
    page = (f"<html><body>{before}<nav>Menu</nav><h1>Title</h1>" + "<p>A paragraph of the article.</p>" * 9
            + f"<div class='comments'><p>me too</p></div>{after}<footer>End</footer></body></html>")
    assert page_text.main_text(page).removeprefix("Skip\n").split("\n") == ["Title"] + ["A paragraph of the article."] * 9


def test_long_comments_and_menus_do_not_pass_for_the_article():
    comments = "<div class='comment-list'>" + "<p>A reader's opinion</p>" * 500 + "</div>"
    assert page_text.main_text(f"<body><p>Short news.</p>{comments}</body>") == "Short news."
    assert page_text.main_text("<body><nav>" + "<li>Entry</li>" * 50 + "</nav></body>") == ""


@pytest.mark.parametrize("part", ["<a ", "<div>", "<b>", "<div></p>", "<p class='", "<a =\""])
def test_broken_pages_take_time_in_proportion(part):
    """Ten times the page may take twenty times as long, not a hundred times."""
    def seconds(n):
        start = time.process_time()
        page_text.main_text(part * n + "end")
        return time.process_time() - start

    assert seconds(200_000) < 20 * max(seconds(20_000), 0.05)


def page_texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_text.extract_text(pages).collect()}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_copied_pages_keep_their_article(spark, tag):
    page = "<body><nav>Menu</nav><{1}><h1>Same title</h1><p>The same long article on each page</p></{1}><p>Visit {0}</p></body>"
    rows = [(i, f"http://copies.example/?s={i}", page.format(i, tag)) for i in range(24)]
    rows += [(100 + i, f"http://twice.example/{i // 2}", page.format(i // 2, tag)) for i in range(48)]
    got = page_texts(spark, rows)
    assert got == {i: f"Same title\nThe same long article on each page\nVisit {i if i < 100 else (i - 100) // 2}" for i, _, _ in rows}


def test_headline_outside_the_body_wrapper_stays(spark):
    page = "<body><article><h1>Title {0}</h1><p>Lead {0}</p><div>" + "<p>Part {0} of the long text</p>" * 9 + "</div></article></body>"
    got = page_texts(spark, [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)])
    assert all(text.startswith(f"Title {i}\nLead {i}\nPart {i}") and text.count("\n") == 10 for i, text in got.items())


def test_unnamed_menus_leave_despite_odd_pages(spark):
    page = ("<body><div><span>Home</span> <span>About us</span></div><div><h1>Title {0}</h1><h2>Summary</h2><p>Text {0} and many more words</p>"
            "<p>More text {0} and many more words</p></div>{1}</body>")
    notice = "<div><ul><li>Shop closed</li></ul></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i, notice * (i % 3 == 0))) for i in range(30)]
    rows += [(90, "http://a.example/90", ""), (91, "http://a.example/91", "<body><p>Not found</p></body>"),
             (92, "http://a.example/92", "<body><article><p>One</p></article><article><p>Two</p></article></body>")]
    got = page_texts(spark, rows)
    assert [got.pop(i) for i in (90, 91, 92)] == ["", "Not found", "One\nTwo"]
    assert got == {i: f"Title {i}\nSummary\nText {i} and many more words\nMore text {i} and many more words" for i in range(30)}


def test_license_notices_are_found_with_their_spans(spark):
    header = license_scan.TEMPLATES["Apache-2.0"][1]
    rows = [(1, "words before. Licensed under CC BY-NC 4.0. And after"), (2, header.replace("this file", "this one file")),
            (3, "licensed plumbers under contract"), (4, None), (5, "")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "CC-BY-NC-4.0"), (2, "Apache-2.0")}
    first = next(r for r in got if r.doc_id == 1)
    assert rows[0][1][first.start:first.end] == "Licensed under CC BY-NC 4.0" and first.coverage == 1


def test_related_licenses_are_told_apart():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    for name, notices in license_scan.TEMPLATES.items():
        for notice in notices:
            text = f"Some words before it. {notice} Zebras follow"
            found = scanner.scan(text)
            assert [h[0] for h in found] == [name] and found[0][1] == 1, (name, notice, found)
            assert text[found[0][3]:found[0][4]] == notice.rstrip("./"), notice
    assert scanner.scan("Licensed under CC BY-XX 4.0. Released under the Other License.") == []
    for before in ("the", "software", "of the software", "license", "copyright holders", "in any way"):
        assert [h[0] for h in scanner.scan(f"{before} all rights reserved {before}")] == ["Proprietary"]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(none).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, tokenizer_file("byte_bpe_50k.json"))).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "url string, html string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module in (toxicity, quality):
        model = module.train(none, labels, toxicity.remainder("doc_id", 5) != 0)
        assert module.score(none, model).count() == 0
