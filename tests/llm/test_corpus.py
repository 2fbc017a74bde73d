"""Corpus operations against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import html
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from playlens.llm import (
    exact_dedup, main_text, mixing, near_dedup, packing, passages, personal_data, quality_rules, token_files,
    toxicity,
)
from playlens.llm.tokenize import Encoder, tokenizer_file
from playlens.llm.textbatch import LOWER

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def fold(text):
    return (text or "").encode().translate(LOWER).decode()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("w" + str(i) for i in rng.integers(0, 5000, n))


# Made-up texts: nulls, empty and long ones, repeats, near copies and a repeated row.
LONG = prose(1, 400)
ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "One two", "b"), (5, "one TWO", "b"),
    (6, LONG, "a"), (7, LONG.upper(), "c"), (8, LONG + " more", "c"), (9, LONG.replace("w1 ", "x "), "a"),
    (10, prose(2, 300) + " " + LONG[:900], None), (11, prose(3, 20000), "b"), (12, "É! É! É!", "a"),
    (12, "É! É! É!", "a"), (None, "no id", "a"), (13, "a b c " * 60, "b"), (14, prose(4, 90) + "\n" + "#*$ " * 80, "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs):
    got = {(r.doc_id, r.n_words): r for r in quality_rules.ledger(docs).collect()}
    for i, text, _ in ROWS:
        words = WORD.findall(text or "")
        row = got[i, len(words)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert row.word_chars == sum(map(len, words)) and row.n_repeat_words == len(repeated)
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    kept = {r.doc_id for r in quality_rules.keep_passing(docs).collect()}
    assert {6, 11} <= kept and not kept & {1, 2, 13, 14}
    effect = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(docs)).collect()}
    assert effect["few_words"].n_failed >= effect["few_words"].n_only > 0


# The second pair of primes is so small that unlike texts get equal fingerprints.
@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_groups(docs, primes):
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(fold(text), []).append(i)
    rows = exact_dedup.duplicate_groups(docs, primes=primes, copies_per_task=1).collect()
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == len(groups)
    for row in rows:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == max(ids, key=lambda i: i or -1)


def test_fingerprints_combine():
    data = np.frombuffer(LONG.encode(), dtype=np.uint8)
    prime = exact_dedup.PRIMES[0]
    left, right = (exact_dedup.chunk_print(part, prime) for part in (data[:700], data[700:]))
    assert exact_dedup.combine(left, right, len(data) - 700, prime) == exact_dedup.chunk_print(data, prime)


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=3, threshold=0.85).collect()}
    assert {got[i].component_id for i in (6, 7, 8, 9)} == {6} and got[4].component_id == got[5].component_id == 4
    assert got[1].n_shingles == 0 and got[1].component_id == 1 and got[10].component_id == 10


def test_many_near_copies_form_one_group(spark):
    base = prose(5, 300).split()
    rows = [(i, " ".join([*base[: i + 20], f"new{i}", *base[i + 21 :]])) for i in range(150)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("component_id").distinct().count() == 1


def test_near_pair_with_an_unlucky_sketch(spark):
    # Made-up sketches that share 17 of 32 values, which two texts alike by 0.85 do about once in 50,000 times.
    base = prose(90, 300).split()
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join([*base[:-1], "new"]))], "doc_id long, text string")
    sketches = [(i, 298, i, i, [*range(17), *range(100 * i, 100 * i + 15)]) for i in (1, 2)]
    sketches = spark.createDataFrame(sketches, "doc_id long, n long, mark long, total long, sketch array<long>")
    links = near_dedup.similar_pairs(rows, sketches, 3, 0.85).collect()
    assert {tuple(sorted(r)) for r in links} == {(1, 2)}


def test_repeated_passages(docs):
    pairs = {(r.doc_id, r.first_doc_id) for r in passages.repeated_passages(docs).collect()}
    assert {(7, 6), (8, 6), (9, 6), (10, 6)} <= pairs and not any({11, 13, 14} & set(p) for p in pairs)


def shared_passages(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.first_doc_id): (r.start_word, r.n_words) for r in passages.repeated_passages(rows).collect()}


def test_passage_after_partial_quotes(spark):
    # Earlier documents quote parts of each passage; two later ones have all of it.
    texts, pairs = [], []
    for seed in range(100, 1300, 30):
        passage = prose(seed, 60).split()
        for i, at in enumerate((0, 14, 30, 11)):
            quote = passage[at : at + (30 if i < 3 else 49)]
            texts.append(" ".join([prose(seed + i + 1, 80), *quote, prose(seed + i + 5, 80)]))
        for i in (10, 12):
            texts.append(" ".join([prose(seed + i, 80), *passage, prose(seed + i + 1, 80)]))
        pairs.append((len(texts) - 1, len(texts) - 2))
    found = shared_passages(spark, texts)
    assert [found.get(p) for p in pairs] == [(80, 60)] * len(pairs)


def test_compact_windows_are_those_of_the_cartesian_tree():
    rng = np.random.default_rng(9)
    for n, values in ((0, 1), (7, 9), (60, 1 << 31), (300, 1 << 31), (300, 12)):
        row = rng.integers(0, values, n, dtype=np.uint64) << np.uint64(32)
        expected = set()
        for a in range(n):
            for b in range(a + 7, n):  # a stretch of 8 or more and its first lowest place
                at = a + int(np.argmin(row[a : b + 1]))
                start, end = at, at
                while start and row[start - 1] > row[at]:
                    start -= 1
                while end + 1 < n and row[end + 1] >= row[at]:
                    end += 1
                expected.add((at, start, end))
        assert set(zip(*(c.tolist() for c in passages.compact_windows(row, 8)))) == expected


def test_passages_store_few_rows(spark, monkeypatch):
    # Made-up texts without anything in common: what is stored for them is all overhead.
    rows = spark.createDataFrame([(i, prose(9000 + i, 500)) for i in range(40)], "doc_id long, text string")
    stored, write = [], passages.write

    def counted(df, *options):
        path = write(df, *options)
        stored.append(spark.read.schema(df.schema).parquet(path).count())
        return path

    monkeypatch.setattr(passages, "write", counted)
    assert passages.repeated_passages(rows).count() == 0
    assert sum(stored) < 40 * 500 / 4


def test_replaced_words_leave_an_equal_run():
    assert passages.equal_run(46, 0.8, 5) == 14  # 50 shingles, of which two words change 10
    assert passages.equal_run(46, 1.0, 5) == 46


def test_changed_passage_after_half_quotes(spark):
    # Two documents quote half of each passage; two later ones have it whole, one with a changed word.
    texts, pairs = [], []
    for seed in range(5000, 5800, 20):
        passage = prose(seed, 60).split()
        changed = [*passage[:30], "changed", *passage[31:]]
        for i, words in enumerate((passage[:30], passage[30:], passage, changed)):
            texts.append(" ".join([prose(seed + 2 * i + 1, 80), *words, prose(seed + 2 * i + 2, 80)]))
        pairs.append((len(texts) - 1, len(texts) - 2))
    found = shared_passages(spark, texts)
    assert set(found) <= set(pairs) and sum(p in found for p in pairs) >= 0.95 * len(pairs)


def test_passage_with_an_inserted_word(spark):
    passage, texts = prose(50, 80).split(), []
    for words in (passage, [*passage[:40], "inserted", *passage[40:]], passage[:40] + passage[41:]):
        texts.append(" ".join([prose(51 + len(texts), 70), *words, prose(61 + len(texts), 70)]))
    found = shared_passages(spark, texts)
    assert found == {(1, 0): (70, 81), (2, 0): (70, 79)}


def test_passages_around_a_replaced_sentence(spark):
    before, after = prose(70, 60), prose(71, 70)
    texts = [" ".join([before, prose(72 + i, 40), after]) for i in range(2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.start_word, r.n_words, r.first_start_word) for r in passages.repeated_passages(rows).collect()}
    assert found == {(0, 60, 0), (100, 70, 100)}


def test_passages_that_repeat_a_phrase(spark):
    # Verses three and six times over; earlier documents have single verses or two in a row.
    texts, pairs = [], []
    for seed in range(2000, 2600, 30):
        verse, times = (prose(seed, 20), 3) if seed % 60 else (prose(seed, 10), 6)
        for i, n in enumerate((1, 2, times, times)):
            start = " ".join([verse] * (2 * i % 3)) + " " + prose(seed + i + 1, 40)
            texts.append(" ".join([start, *[verse] * n, prose(seed + i + 5, 60)]))
        pairs.append((len(texts) - 1, len(texts) - 2))
    texts += ["na " * 60, "so it goes " + "na " * 70]
    found = shared_passages(spark, texts)
    assert all(found[p][1] >= 60 for p in [*pairs, (len(texts) - 1, len(texts) - 2)])


def test_tokens_equal_whole_texts():
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    for text in [*(t or "" for _, t, _ in ROWS), " a  b \n c.", "x  y,z. ", "it's 5,000.5 (é)."]:
        whole = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == whole


def test_token_files_are_in_order(docs):
    rows = token_files.positions(token_files.token_rows(docs, tokenizer_file(), 2)).collect()
    rows.sort(key=lambda r: r.corpus_start)
    assert [r.doc_id or 0 for r in rows] == sorted(i or 0 for i, _, _ in ROWS)
    assert [r.corpus_start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert all(r.tokens[-1] == 2 and len(r.tokens) == r.n_tokens for r in rows)


def test_packing_round_trip(docs):
    packed = packing.pack_documents(docs, length=128)
    rows = packed.collect()
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 128
    for r in rows:
        ids = np.array(sequences[r.sequence_id][r.offset : r.offset + r.length], dtype="<u4")
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)


def test_first_fit_takes_the_first_bin_with_room():
    assert packing.first_fit_decreasing([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], 2)


def test_mixture_meets_targets(docs):
    sizes = mixing.with_sizes(docs.select("doc_id", "source", "text"), keep_text=False)
    plan = mixing.water_fill(mixing.cyclic_weights(sizes))
    taken = mixing.mixture(sizes, plan)
    assert taken.where("_taken > 3 * _size").isEmpty()
    for r in taken.groupBy("source").agg(F.sum("_taken").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r.n - r.t) <= 1
    words = sum(len(WORD.findall(t or "")) for _, t, _ in ROWS)
    mixed = [len(WORD.findall(r.text)) for r in mixing.mix_documents(docs).collect()]
    assert abs(sum(mixed) - words) <= 4


def test_personal_data_offsets(spark):
    # Invented addresses and numbers; the second card number has a wrong check digit.
    text = "é a.b@c.de, _x@y.zz 10.0.0.255 10.0.0.256, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999, +12"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 50000)], "doc_id long, text string")
    got = {r.doc_id: [(m.kind, text[m.start : m.end]) for m in r.sure] for r in personal_data.candidates(docs).collect()}
    assert got[1] == [
        ("email", "a.b@c.de"), ("email", "_x@y.zz"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert got[2] == got[3] == []


def test_personal_data_in_loose_forms(spark):
    # Invented addresses and numbers; the long numbers have a wrong check digit.
    rows = []
    for i in range(200):
        text = f"{prose(i, 6)} +1 ({200 + i}) 555-{1000 + i} or a{i}@mail.example.com, {prose(i + 1, 4)} 41111111111{10000 + i * 10 + 3}"
        rows.append((i, text))
    odd = "ring 1 (476) 555-6291 or write to jane (at) example.com by 2024-01-15, from 10.0.0.256, 4111111111111112"
    docs = spark.createDataFrame([*rows, (1000, odd)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs)).where("doc_id = 1000").first()
    assert found.sure == [] and {(m.kind, odd[m.start : m.end]) for m in found.spans} == {
        ("phone", "1 (476) 555-6291"), ("email", "jane (at) example.com"),
    }


def test_mixture_keeps_columns_named_like_its_own(docs):
    own = docs.where("doc_id IS NOT NULL").selectExpr("*", "doc_id AS Target", "'x' AS SOURCE_size")
    mixed = mixing.mix_documents(own)
    assert mixed.columns == own.columns
    assert all(r.Target == r.doc_id and r.SOURCE_size == "x" for r in mixed.collect())


def test_empty_tables_give_empty_results(spark, empty):
    assert passages.repeated_passages(empty).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract(pages, main_text.learn_weights(pages)).count() == 0


def test_main_text_without_labels():
    page = "<nav><a href=x>Home</a></nav><div><p>Tea &amp; <b>ca</b>ke</p><div class='ad'>Buy</div><p>now it is served</p></div><footer>(c)</footer>"
    assert main_text.main_text(page, {}) == "Tea & cake now it is served" and main_text.main_text("", {}) == ""


def test_main_text_around_long_inner_boxes():
    opening, closing = prose(80, 40), prose(81, 8)
    advert = "<div class='ad'>" + "<p><a href=x>Buy now</a></p>" * 60 + "</div>"
    page = f"<nav>Home</nav><article><p>{opening}</p>{advert}<p>{closing}</p></article><footer>(c)</footer>"
    weights = {"article": 5.0, "div ad": -5.0, "nav": -5.0, "footer": -5.0, "<p": -1.0, "<a": -1.0}
    assert main_text.main_text(page, weights) == main_text.main_text(page, {}) == f"{opening} {closing}"


def test_main_text_keeps_the_whole_article():
    # Made-up articles with stray quotes, and with names that only resemble those of boxes.
    words = "it's a long story of tea and its \"price\" " * 8
    for opening in ("<p title=it's>", '<p class=x">', "<p data-a='\"'>", "<p title=\"a > b\">", '<section class="comments-policy">',
                    '<table class="notice-period"><tr><td>', "<ul><li>", '<a class="share-price" href=/x>'):
        page = f"<head><title>T</title><body class=sidebar-right><nav>Home</nav><article>{opening}{words}</article><footer>it's (c)</footer>"
        for weights in ({}, {"ul": -5.0, "article": 3.0, "nav": -5.0}):
            assert main_text.main_text(page, weights) == " ".join(words.split()), opening
    boxes = "".join(
        f"<div {name}>not this</div>"
        for name in ("class=ad-slot", "id='commentList'", 'class="x share-buttons"', "class=cookie_notice", "class=related-posts")
    )
    boxes += "<section id=comments><article class=comment>nor that</article></section><svg/><script>a='</p>'</script >"
    assert main_text.main_text(f"<main><p>one two{boxes}<p>three</main>", {}) == "one two three"


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<div>", "<div></section>", "</script ", "<!--", "<svg ", "<p a=\"'", "<script>", "< a=b"])
def test_main_text_takes_linear_time(piece):
    page = "<section>" + piece * (1_000_000 // len(piece))
    start = time.process_time()
    main_text.main_text(page, {})
    assert time.process_time() - start < 5


def test_main_text_of_pages(spark, sf_small):
    rows = main_text.page_texts(spark, sf_small).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf_small, "pages.parquet")).collect()}
    for r in rows:
        inside = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        plain = re.sub(r"<[^>]+>", " ", re.sub(r"</?b>", "", inside))
        assert r.text == " ".join(html.unescape(plain).split()) and r.n_chars == len(r.text)


def test_toxicity_on_unseen_spellings(spark):
    # "grobnik" and "flurzen" are made-up insults; the unseen texts spell them otherwise.
    rows = []
    for i in range(240):
        insult = ["grobnik", "flurzen"][i % 4 // 2] if i % 2 else ""
        rows.append((i, f"{prose(i, 5)} stone river {insult} garden {['lamp', 'table', 'window'][i % 3]}", i % 2))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    odd = [(1, "river grobbnik lamp"), (2, "river g.r.o.b.n.i.k lamp"), (3, "river table lamp"), (4, None), (5, "")]
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert min(got[1], got[2]) > max(got[3], got[4], got[5])
