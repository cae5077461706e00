"""Corpus operators against plain-Python versions, on small invented texts with
nulls, empty and repeated rows, ties and clashing extra columns."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from estatelens.llm import bpe, contamination, fingerprints, language, licenses, near_duplicates, page_text
from estatelens.llm import quality, shards

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, size int, start int, fingerprint string, id int"


def invented_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    words = ["red", "Über", "fox", "a", "9", "lazy", "dog's", "漢字", "THE", "of"] + [f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(12)]
    texts = [", ".join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(60)]
    odd = [None, "", " \n\t ", "!!!", "one", "a" * 400, "ab" * 200, texts[0], texts[0] + " x", "é" * 70]
    return [*enumerate(texts + odd), (3, texts[3]), (None, texts[4])]


@pytest.fixture(scope="module")
def rows():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(d, t, 1, 2, "x", 3) for d, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, rows, none):
    def simhash(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, p - (p >> 63 << 64), smallest[g]) for (d, _), p, g in zip(rows, prints, group))
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates.near_duplicates(none).count() == 0


def test_crowded_groups_lose_no_link(spark):
    rng = random.Random(8)
    centre = rng.getrandbits(62)
    near = {centre ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(300)}
    codes = spark.createDataFrame([(c,) for c in near], "fp long")
    # Chunks of 40 fingerprints stand for groups that no task could hold.
    roots = near_duplicates.connected(near_duplicates.fingerprint_links(codes, 3, group_rows=40))
    assert {r.root for r in roots.collect()} == {min(near)} and roots.count() == len(near) - 1


def test_small_groups_beside_a_large_one_lose_no_link():
    rng = random.Random(9)
    codes, groups = [], []
    for group, size in enumerate([rng.randint(3, 10) for _ in range(200)] + [400]):
        centre = rng.getrandbits(64)
        near = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(size)}
        codes += near
        groups += [group] * len(near)
    expected = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(groups.index(groups[i]), i):
            if (a ^ codes[j]).bit_count() <= 3 and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    found = near_duplicates.Components(len(codes))
    found.link(*near_duplicates.near_links(np.array(codes, np.uint64), np.array(groups), 3))
    assert found.settle().tolist() == expected


def test_contamination_equals_brute_force(spark, docs, rows, none):
    items = [(1, rows[0][1]), (1, rows[0][1]), (2, "lazy " + rows[5][1]), (3, "THE of w3"), (4, None), (5, "..."), (6, "one")]
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = _WORDS.findall((text or "").translate(_LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    expected = Counter()
    for doc_id, text in rows:
        words, hit, found = _WORDS.findall((text or "").translate(_LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        expected[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contamination(docs, table)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect()) == expected
    clean = contamination.without_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == got.where("NOT contaminated").count()
    assert contamination.contamination(none, table).count() == 0
    assert contamination.contamination(docs, table.limit(0)).where("contaminated").count() == 0


def test_tokens_equal_the_tokenizer_library(docs, rows):
    tokens = bpe.read_ranks(bpe.ranks_path())
    library = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    expected = Counter((d, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for d, t in rows)
    found = bpe.encode_documents(docs, tokens).collect()
    unpacked = ((r.doc_id, struct.unpack(f"<{len(r.ids) // 4}I", r.ids), bytes(r.decoded)) for r in found)
    assert Counter(unpacked) == expected


def test_shards_have_no_gaps_and_grow_into_the_new_one(docs, rows, none):
    found = shards.shard_documents(docs, 8, slot_groups=4).toPandas()
    assert len(found) == len(rows)
    for _, of in found.groupby("shard"):
        assert sorted(of["slot"]) == list(range(len(of)))
    assert set(found.loc[found["shard"] != found["grown_shard"], "grown_shard"]) <= {8}
    assert Counter(found["text_crc32"]) == Counter(zlib.crc32((t or "").encode()) for _, t in rows)
    assert shards.shard_documents(none, 8).count() == 0


def test_near_fingerprints_equal_brute_force(spark, docs, rows):
    found = fingerprints.fingerprint(docs, ["doc_id", "text"]).collect()
    assert sum(r.rows for r in found) == len(rows)
    codes = {(r.fp_a, r.fp_b) for r in found}
    codes |= {(a ^ 5, b ^ 1) for a, b in codes} | {(a ^ 1, b) for a, b in codes}
    table = spark.createDataFrame(list(codes), "fp_a long, fp_b long")
    apart = lambda x, y: ((x[0] ^ y[0]) & (1 << 64) - 1).bit_count() + ((x[1] ^ y[1]) & (1 << 64) - 1).bit_count()
    expected = {(x, y) for x in codes for y in codes if apart(x, y) <= 3}
    pairs = fingerprints.within_radius(table, table).collect()
    assert len(pairs) == len(expected)
    assert {((r.query_a, r.query_b), (r.fp_a, r.fp_b)) for r in pairs} == expected


@pytest.mark.parametrize("groups", [1, 4])
def test_next_text_follows_by_id(docs, rows, groups):
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = Counter((*a, b[1]) for a, b in zip(order, order[1:] + order[:1]))
    assert Counter(tuple(r) for r in fingerprints.with_next_text(docs, groups).collect()) == expected


def test_licences_in_context():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES)
    text = b"Under the MIT License, or under the mit-license. Apache License, Version 2.0"
    assert scanner.scan(text)[:5] == (14, 3, 0, 9, "apache-2,mit")
    assert scanner.scan(b"") == (0, 0, None, None, "", "", 0.0)
    for label, notice in licenses.NOTICES.items():
        assert label in scanner.scan(f"x {notice} y".encode())[5].split(",")


@pytest.mark.parametrize("label", [label for label in licenses.NOTICES if label.startswith("cc-")])
def test_related_licences_are_told_apart(label):
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES)
    assert scanner.scan(f"This work is {licenses.NOTICES[label]}.".encode())[4:6] == ("", label)
    assert scanner.scan(b"Creative Commons Attribution-NonCommercial 4.0")[5] == ""


def test_licence_phrases_equal_looking_at_every_place(spark):
    rng = random.Random(9)
    parts = ["under the mit license", "Apache License, Version 2", "CC-BY-NC", "cc by", "under the", "mit", "license", "é", "x"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)]
    table = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert len(found) == len(texts) + 1 and licenses.scan_licenses(table.limit(0)).count() == 0
    for doc_id, text in [*enumerate(texts), (None, "")]:
        words = _WORDS.findall(text.translate(_LOWER))
        places = [
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts, row = [at for at, _ in places], found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_article_without_its_surroundings(spark):
    # Invented pages; the first labels its article, the second doesn't.
    page = (
        "<html><head><title>t</title></head><body><nav><a>Home page</a></nav><article><h1>A &amp; B</h1>"
        "<p>First  part<br>goes on<p><b>Second</b> part</article><footer>(c) us</footer>"
    )
    plain = (
        "<div class=menu>Home</div><div><p>Text of it all.<div class='comments'>no one reads this</div>"
        "<p>The end.</div><form>Your name</form><script>var p='<p>no</p>'</script>"
    )
    table = spark.createDataFrame(
        [(1, "u", page, "x"), (2, "u", plain, "x"), (3, None, None, "x"), (4, "u", "", "x")],
        "page_id long, url string, html string, text string",
    )
    found = page_text.extract_text(table, page_text.learn_from_pages(table)).orderBy("page_id").collect()
    assert [r.text for r in found] == ["A & B\nFirst part goes on\nSecond part", "Text of it all.\nThe end.", "", ""]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><meta charset=x><title>t</title><body><p>Real text.", "Real text."),
        ("<title>t<p>Real text.", "Real text."),
        ("<select><option>A<option>B<p>After it.</p></div><p>More.", "After it.\nMore."),
        ("<p>a</p><script>var x='<p>b</p>'", "a"),
        ("<div class='post search-result'><p>Found text.</p></div>", "Found text."),
        ("<article><p>One <span class=advert>BUY <span>now</span></span> two.</article>", "One two."),
        ("<article>A b.<div class=ad>buy</div><aside>x</aside><p>c</article><aside><article>t t</article>", "A b.\nc"),
        ("<article>Text.</article><section>" + "<p>A long teaser.</p>" * 99, "Text."),
        ("<div>Main words.</div><div id=comments><article class=comment><p>I like it</article></div>", "Main words."),
        ("<div><a>Home</a> <a>News</a></div><div>Words of an article.</div>", "Words of an article."),
        ("Only text &lt;3", "Only text <3"),
        ("<p>" + "word " * 300_000 + "<button>" * 20_000 + "<p>end", "word " * 300_000 + "\nend"),
    ],
)
def test_no_text_is_lost_and_no_other_kept(page, text):
    # Invented pages.
    assert page_text.main_text(page, page_text.USUAL) == text.replace(" \n", "\n")


def test_best_run_equals_trying_all_runs():
    rng = random.Random(1)
    for _ in range(300):
        scores = [(rng.choice([0.0, 1.0, 7.0]), float(rng.randint(0, 5))) for _ in range(rng.randint(0, 9))]

        def total(start: int, end: int) -> float:
            return sum(gain for _, gain in scores[start:end]) - sum(cost for cost, _ in scores[start + 1 : end])

        runs = [total(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        assert total(*page_text.best_run(scores)) == max([0.0, *runs])


def test_the_scan_ends_an_article_where_tags_prevail():
    page = "<p>A whole sentence of the article.</p>" + "<i></i>" * 40 + "<p>Imprint"
    assert page_text.main_text(page, page_text.USUAL) == "A whole sentence of the article."


def test_word_scores_equal_the_sum_over_listed_segmentations():
    pieces = ("a", "ab", "abc", "b", "bca", "ca", language.WORD_START, language.WORD_START + "ab")
    texts = {"x": ["abc ab abca a"] * 3, "y": ["bca ca b", "cab"]}
    model = language.fit_pieces(texts, pieces)
    row = {piece: i + 2 for i, piece in enumerate(pieces)}

    def listed(word: str) -> np.ndarray:
        if not word:
            return np.ones(2)
        total = np.zeros(2)
        for size in range(1, len(word) + 1):
            piece = word[:size]
            at = row.get(piece, 1 if size == 1 else 0)
            total += np.exp(model.log_probability[at]) * listed(word[size:])
        return total

    scorer = language.LanguageScorer(model)
    for word in ("a", "abcab", "bcabca", "abzcab", "é"):
        expected = listed(language.WORD_START + word)
        lang, score = scorer.predict([word])[0]
        assert lang == "xy"[expected.argmax()] and np.isclose(score, expected.max() / expected.sum())
    assert scorer.predict(["ab" * 20_000]) == [("x", 1.0)]


def test_unseen_letters_speak_for_no_language():
    pieces = language.read_pieces()
    english = "the house of the old man is by the river and he goes there with his dog " * 200
    model = language.fit_pieces({"en": [english], "de": ["das alte haus und der fluss mit dem hund ist da"]}, pieces)
    scorer = language.LanguageScorer(model)
    mixed = "the old man goes with his dog to the river " + "\u4e00\u9fa5\u8c61" * 14
    assert [lang for lang, _ in scorer.predict([mixed, "\u00b2 \u00bd 7 _"])] == ["en", language.UNKNOWN]


def test_held_out_languages_and_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.col("doc_id") % 3 == 1
    model = language.learn_languages(docs.where(~held), language.read_pieces(), 100)
    found = language.identify_language(docs.where(held), model).join(docs.withColumnRenamed("lang", "real"), "doc_id")
    assert found.where("lang = real").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")
    assert [r.lang for r in language.identify_language(odd, model).collect()] == [language.UNKNOWN] * 2

    scorer = quality.learn_quality(docs, labels.where(~held))
    scored = quality.score_quality(docs, scorer).join(labels.where(held), "doc_id")
    right = (F.col("score") >= 0.3) == (F.col("quality") == 1)
    assert scored.where(right).count() >= 0.9 * scored.count()
    assert quality.score_quality(odd, quality.learn_quality(docs, labels.limit(0))).where("score = 0.5").count() == 2


def test_dictionaries_hold_later_parts_of_texts(spark):
    docs = spark.createDataFrame([(i, "word " * 900 + "closing remark") for i in range(4)], "doc_id long, text string")
    model = quality.learn_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert b"closing remark" in model.good


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert 0 < corpus_pipeline.run(spark, folder).count() <= 200
    assert os.environ["TOKENIZER_DIR"]
