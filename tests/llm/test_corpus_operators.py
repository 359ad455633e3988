"""The corpus operators against plain computations on small texts that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_unidentified
from featurekiln.llm import licenses
from featurekiln.llm import near_duplicates as near_duplicates_module
from featurekiln.llm.decontamination import find_benchmark_text
from featurekiln.llm.html_text import Page, extract_main_text
from featurekiln.llm.language_id import identify_languages
from featurekiln.llm.licenses import letters, license_scan
from featurekiln.llm.line_dedup import without_shared_lines
from featurekiln.llm.near_duplicates import near_duplicates
from featurekiln.llm.packing import packed_sequences
from featurekiln.llm.personal_data import find_personal_data, sanitised_documents
from featurekiln.llm.quality_rules import apply_quality_rules, binomial_at_most
from featurekiln.llm.token_counts import count_in_chunks, encoder, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\f\r"
#: Odd texts, made up for the tests: missing, empty, blank, very long, repeated, beyond ASCII.
ODD = [None, "", " \n\t ", "x" * 30_000, "same text " * 3000, "same text " * 3000, "é😀 ÀB c\n\nd", "one"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "ABcdefgh" for b in "aeiou"]
    lines = [" ".join(draw.choices(words, k=9)) for _ in range(12)]
    found = [" ".join(draw.choices(words, k=draw.randint(1, 90))) + "\n" + "\n".join(draw.sample(lines, 3)) for _ in range(60)]
    for base in found[:12]:
        parts = base.split(" ")
        for _ in range(3):
            parts[draw.randrange(len(parts))] = "changed"
            found.append(" ".join(parts))
    return ODD + found


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The columns named key, dropped and spans could clash with those that the operators use.
    rows = [(i, text, "en" if i % 3 else None, "k", 1, "s") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, dropped int, spans string")


def by_id(rows):
    return {row[0]: row for row in rows.collect()}


def all_pairs_groups(texts):
    """The shingle set of each text and the first text of its group, by comparing all pairs."""
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_duplicates_match_all_pairs(documents, texts):
    sets, group = all_pairs_groups(texts)
    found = by_id(near_duplicates(documents))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert len(set(group.values())) < len(group) - 5


def test_documents_of_one_template_are_linked_only_if_similar_enough(spark, monkeypatch):
    # Made-up forms: 150 edited in places of their own, so that pairs lie on both sides of the limit, and 150 with other endings.
    draw = random.Random(3)
    form = [f"form{k}" for k in range(110)]
    texts = []
    for i in range(150):
        words = list(form)
        for place in draw.sample(range(110), draw.choice([2, 3, 4])):
            words[place] = f"own{i}x{place}"
        texts.append(" ".join(words))
    texts += [" ".join([f"other{k}" for k in range(99)] + [f"end{i}x{k}" for k in range(17)]) for i in range(150)]
    compared = []
    exact_step = near_duplicates_module._rare_shingle_pairs

    def counted(*args):
        pairs = exact_step(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates_module, "_rare_shingle_pairs", counted)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, group = all_pairs_groups(texts)
    assert {i: r["component_id"] for i, r in by_id(near_duplicates(rows)).items()} == group
    assert 1 < len(set(list(group.values())[:150])) < 150 and compared[0] < 1000


def test_near_duplicates_when_the_last_text_is_very_long(spark):
    # The long text fills a group of sketches by itself, and no text follows it.
    texts = ["one two three", " ".join(f"w{k}" for k in range(500_010))]
    found = by_id(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)))
    assert {i: (r["n_shingles"], r["kept"]) for i, r in found.items()} == {0: (1, True), 1: (500_006, True)}


def test_shared_lines_stay_in_the_last_document_only(documents, texts):
    holders = defaultdict(set)
    lines = {i: (text or "").split("\n") for i, text in enumerate(texts)}
    for i, own in lines.items():
        for line in own:
            holders[line.strip(SPACE).translate(LOWER)].add(i)
    found = by_id(without_shared_lines(documents))
    for i, own in lines.items():
        keys = [line.strip(SPACE).translate(LOWER) for line in own]
        kept = [x for x, key in zip(own, keys, strict=True) if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        assert (found[i]["text"] or "", found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert sum(r["n_dropped"] for r in found.values()) > 50


def test_benchmark_windows_are_found_and_removed(spark, documents, texts):
    items = [(1, texts[10][:150]), (2, "one"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(find_benchmark_text(documents, benchmark))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(str(item))
    for i, text in enumerate(texts):
        words, hit, named = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named |= windows[tuple(words[k : k + size])]
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(named))
        if found[i]["clean_text"] is not None:
            assert word.findall(found[i]["clean_text"].translate(LOWER)) == [w for k, w in enumerate(words) if k not in hit]


def test_large_benchmarks_are_searched_in_parts(spark, documents, texts):
    items = [(i, texts[i]) for i in range(10, 40, 3)] + [(1, "one"), (2, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = by_id(find_benchmark_text(documents, benchmark))
    assert sum(row["n_hit"] > 0 for row in whole.values()) > 10
    assert by_id(find_benchmark_text(documents, benchmark, most_words=50)) == whole


def test_tokens_and_sequences_match_the_tokenizer(documents, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    assert {i: r["n_tokens"] for i, r in by_id(token_counts(documents, folder)).items()} == {i: len(x) for i, x in ids.items()}
    pieces = packed_sequences(documents, folder).collect()
    taken, filled = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = np.array([*ids[p["doc_id"]], 0], "<u4")
        assert p["start"] == taken[p["doc_id"]] and p["doc_tokens"] == len(own)
        assert crc32(own[p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"]
        taken[p["doc_id"]] += p["length"]
    assert taken == {i: len(x) + 1 for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 1024
    starts = encoder(folder, "byte_bpe_50k").token_starts
    for text in ("word, " * 900, "x" * 3000, " \n a  b" * 300, "<|endoftext|> é" * 90):
        assert count_in_chunks(text, starts, 200, 3) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_quality_measures_and_verdict(spark, documents, texts):
    good = [(1000 + i, f"w{i} " + " ".join(f"a{i}b{k}" for k in range(60)), "en", "", 0, "") for i in range(2000)]
    bad = [(5000 + i, f"w{i} " + " ".join(f"a{i}b{k}###" for k in range(60)), "en", "", 0, "") for i in range(50)]
    rows = documents.union(spark.createDataFrame(good + bad, documents.schema))
    labels = spark.createDataFrame([(r[0], int(r[0] < 5000)) for r in good + bad[:40]], "doc_id long, quality int")
    found = by_id(apply_quality_rules(rows, labels))
    assert all(found[r[0]]["kept"] for r in good) and not any(found[r[0]]["kept"] for r in bad)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    chance = spark.range(1).select(binomial_at_most(F.lit(2), F.lit(100), 0.05)).first()[0]
    assert chance == pytest.approx(0.118263, abs=1e-5)


def test_cutoffs_need_few_labels(spark):
    rows = [(1000 * k + i, " ".join(f"{lang}{i}b{j}{'###' * (i >= 300)}" for j in range(60)), lang) for k, lang in enumerate("wxyz") for i in range(340)]
    labels = spark.createDataFrame([(r[0], int(r[0] % 1000 < 300)) for r in rows if not 220 <= r[0] % 1000 < 300], "doc_id long, quality int")
    found = by_id(apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels))
    assert all(row["kept"] == (i % 1000 < 300) for i, row in found.items())


def test_personal_data_is_found_and_replaced(spark):
    # Addresses and numbers are made up for the test.
    texts = ["Mail a.b@c.org, or call +1 (555) 123-4567\nCard 4111 1111 1111 1111 at 10.0.0.255", "256.1.1.1 4111111111111112 a@b", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(find_personal_data(rows))
    assert [(s["kind"], texts[0][s["start"] : s["end"]]) for s in found[0]["spans"]] == [
        ("email", "a.b@c.org"), ("phone", "+1 (555) 123-4567"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"),
    ]
    assert not found[1]["spans"] and not found[2]["spans"] and not found[3]["spans"]
    assert by_id(sanitised_documents(rows))[0]["text"] == "Mail [EMAIL], or call [PHONE]\nCard [CARD] at [IP]"
    near = [(i, f"Zebulon{'' if i else 's'} w{i} has +1 (555) 123-4567") for i in range(9)] + [(50 + i, f"w{i} has") for i in range(90)]
    clean = by_id(sanitised_documents(spark.createDataFrame(near, rows.schema)))
    assert clean[3]["text"] == " w3 has [PHONE]" and clean[53]["text"] == "w3 has"


def test_languages_learned_from_labels(spark, documents):
    made_up = {"xa": "bado kimu sali", "yb": "terk wulf zond"}
    rows = [(i, " ".join(random.Random(i).choices(made_up[lang].split(), k=20)), lang) for i in range(60) for lang in made_up]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "bado badosali"), (2, "zondwulf"), (3, "12 ²!"), (4, None), (5, "")], "doc_id long, text string")
    found = by_id(identify_languages(asked, labelled))
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["xa", "yb", "und", "und", "und"]
    assert {r["lang_pred"] for r in identify_languages(asked, labelled.limit(0)).collect()} == {"und"}


def test_documents_stay_if_none_states_its_language(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None)]
    kept = drop_unidentified(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert [tuple(row) for row in kept.collect()] == [(1, "some words", None)]


def test_licences_of_lines_and_whole_texts(spark):
    texts = ["Copyright 2020 A. Author\nReleased under the MIT Licence", "Text.\nlicensed under the apache license version 2.0!", "No permission", None]
    found = by_id(license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r["licenses"], r["whole_text"]) for _, r in sorted(found.items())] == [(["MIT"], "MIT"), (["Apache-2.0"], None), ([], None), ([], None)]


def test_full_licence_texts_are_recognised(spark):
    # The text of the ISC licence with a made-up holder.
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    line = isc.replace("\n", " ")
    texts = ["ISC License\n\nCopyright (c) 2020, A. Author\n\n" + isc, "A program.\n" + line, "Another " + line]
    found = by_id(license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(found[i]["licenses"], found[i]["whole_text"]) for i in range(3)] == [(["ISC"], "ISC"), (["ISC"], None), ([], None)]


def test_main_text_follows_the_hosts_common_path(spark):
    page = '<body><nav><a href="/">Home</a></nav><div class="post-{}"><h1>T &amp; u</h1><p>{}<p>two<br>lines</div><div class="box"><p>{}</div><footer>f'
    rows = [(i, "http://h.example/x", page.format(i, "long text " * 20, "short")) for i in range(5)]
    rows += [(9, "http://h.example/y", page.format(9, "tiny", "longer box " * 20)), (10, None, None), (11, "x", "")]
    found = by_id(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found[9]["text"] == "T & u\ntiny\ntwo lines" and found[10]["text"] == found[11]["text"] == ""


@pytest.mark.parametrize("outer", ["article", 'div class="post"', "body"])
def test_titles_and_leads_outside_the_inner_container_are_kept(outer):
    inner = '<div class="side"><p>Other</p></div>' if outer != "body" else ""
    page = Page(f'<body>{inner}<{outer}><h1>Title</h1><p>lead</p><div class="body"><p>{"long text " * 50}</p></div></{outer.split()[0]}>')
    scores = page.path_scores()
    assert page.text(max(scores, key=scores.get)) == "Title\nlead\n" + ("long text " * 50).strip()


def test_article_sections_stay_whatever_their_anchors_say():
    page = Page(
        '<article><h1>T</h1><section id="social-history"><p>One</p></section><h2 id="related-work">Two</h2><div class="notice-period">Three</div>'
        '<div class="related-posts"><h3>More</h3><a href="/">Another post</a></div><div class="share"><p>Tell others</p></div>'
        '<div class="comment-list"><p>A reader</p></div></article>'
    )
    assert page.text("/article") == "T\nOne\nTwo\nThree"


def test_empty_tables(spark, documents):
    none, folder = documents.limit(0), os.environ["TOKENIZER_DIR"]
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_duplicates(none), without_shared_lines(none), find_benchmark_text(none, benchmark), token_counts(none, folder),
        packed_sequences(none, folder), apply_quality_rules(none, labels), find_personal_data(none), license_scan(none),
    ):
        assert result.count() == 0


PARAGRAPH = "A paragraph with a good number of plain words in it, made up for this test. " * 3


@pytest.mark.parametrize("html, expected", [
    (f'<article title="The hidden cost"><p>{PARAGRAPH}</p></article>', [PARAGRAPH]),
    (f'<div class="post"><p title="a hidden gem">{PARAGRAPH}</p><p>Second.</p></div>', [PARAGRAPH, "Second."]),
    (f'<div><nav>Menu</nav><div class="post"><header><h1>Headline</h1></header><p>{PARAGRAPH}</p></div></div>', ["Headline", PARAGRAPH]),
    (
        f'<div class="post"><p>{PARAGRAPH}</p><div class="notice-period">Three months.</div><p class="social-history">Work.</p>'
        '<p hidden>Unseen.</p><p style="display: none">Unseen.</p><div class="comment-list"><p>A reader.</p></div></div>',
        [PARAGRAPH, "Three months.", "Work."],
    ),
])
def test_main_text_is_whole(html, expected):
    page = f'<html><body><header><a href="/">Site</a></header>{html}<footer>Imprint</footer></body></html>'
    assert Page(page).text(None).split("\n") == [line.strip() for line in expected]


def test_full_licence_texts_in_either_spelling(spark, monkeypatch):
    # A made-up full text takes the place of the known ones.
    text = "The Made-up License. This license comes without warranty.\n" * 20
    digest = spark.createDataFrame([(text,)], "text string").select(F.sha2(letters(F.col("text")), 256)).first()[0]
    monkeypatch.setattr(licenses, "FULL_TEXTS", {"Made-up-1.0": [digest]})
    texts = [text, text.replace("icense", "icence"), text.replace("This license", "This licence"), text + "More words."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["whole_text"] for r in license_scan(rows).collect()} == {0: "Made-up-1.0", 1: "Made-up-1.0", 2: "Made-up-1.0", 3: None}
