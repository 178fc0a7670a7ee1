"""Each operator against a plain reading of its rule, on small made-up rows, odd ones among them."""

from __future__ import annotations

import os
import random
import time
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import language_model
from blotter.llm.byte_bpe import byte_bpe
from blotter.llm.decontaminate import find_items
from blotter.llm.inner_products import greatest_products
from blotter.llm.licenses import NAMES, NOTICES, find_licenses
from blotter.llm.main_text import extract_main_text, main_text
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import pack_documents, plan_sequences
from blotter.llm.repeated_passages import first_windows, remove_repeats
from blotter.llm.suffix_array import common_prefixes, suffix_array
from blotter.llm.token_counts import count_tokens
from blotter.llm.toxicity import score_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length long, number int, score double"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(count))


LONG = words(1, 400)
NEAR = LONG.replace(" ", " changed ", 1)
ITEM = words(2, 30)
TEXTS = [LONG, LONG, NEAR, None, "", " ", "one", f"{words(3, 300)} {ITEM} {words(4, 300)}", "MIT License, cc by and the MIT license", words(5, 3000), "x" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, a near copy, null, empty, short and long texts, with columns named like the operators' own."""
    return spark.createDataFrame([(i, text, 7, 7, 7.0) for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_prefix_counts_and_ids_are_the_librarys():
    encoder, library = byte_bpe(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "'re", "'s", "é", "ß", "12", ".", "!!", "<|endoftext|>", "<|end", "中", "😀", "\x1c", "　", "\x00", "हि", "a" * 20]
    for _ in range(800):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        expected = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(1, len(text) + 1)]
        assert encoder.prefix_counts(text).tolist() == expected, text
        assert encoder.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_counts(documents, nothing):
    rows = {row["doc_id"]: row for row in count_tokens(documents, TOKENIZER).collect()}
    library = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(TEXTS):
        assert rows[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert len(rows[i]["prefix_tokens"]) == len(text or "")
    assert count_tokens(nothing, TOKENIZER).collect() == []


def test_packing_holds_every_piece_without_gaps(documents, nothing):
    rows = pack_documents(documents, TOKENIZER, 512).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for held in places.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 512
    library = Tokenizer.from_file(TOKENIZER)
    assert sum(row["length"] for row in rows) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert pack_documents(nothing, TOKENIZER).collect() == []


def test_plans_are_as_small_as_can_be():
    assert sum(times for times, _ in plan_sequences({6: 1, 5: 2, 4: 2, 3: 2}, 10)) == 3
    assert sum(times for times, _ in plan_sequences({7: 1000, 3: 1000}, 10)) == 1000
    assert plan_sequences({}, 10) == []


def test_suffix_arrays():
    rng = random.Random(4)
    for size in (1, 2, 30, 200):
        for letters in (1, 2, 250):
            text = bytes(rng.randrange(letters) for _ in range(size))
            data = np.frombuffer(text, np.uint8)
            order = suffix_array(data, 64)
            found = [text[i : i + 64] for i in order]
            assert sorted(order.tolist()) == list(range(size)) and found == sorted(found)
            shared = common_prefixes(data, order, 8)
            assert all((shared[i] == 8) >= (text[order[i - 1] :][:8] == text[order[i] :][:8] and size - max(order[i - 1], order[i]) >= 8) for i in range(1, size))


def test_chosen_suffixes_are_sorted_like_all():
    text = (words(6, 40) + words(7, 40)[:150]) * 3
    data = np.frombuffer(text.encode(), np.uint8)
    places = np.arange(0, len(data) - 60, 3)
    order = suffix_array(data, 60, places)
    found = [text[i : i + 60] for i in order]
    assert sorted(order.tolist()) == places.tolist() and found == sorted(found)


def test_memory_for_repeats_is_bounded():
    """What is held while windows are told apart, against the text's size; most of a short stretch starts no window."""
    contents = [words(seed, 40)[:130].encode() for seed in range(2000)]
    ids, starts = np.arange(len(contents)), np.zeros(len(contents), np.int64)
    tracemalloc.start()
    kept = list(first_windows(ids, starts, contents, 100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kept == [(i, 0, 31) for i in range(len(contents))]
    assert peak < 50 * sum(map(len, contents))


def test_repeats_are_cut_once_they_stood_before(documents, nothing):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {row["doc_id"]: bytes(row["kept"]) for row in remove_repeats(documents).collect()} == expected
    assert remove_repeats(nothing).collect() == []


def test_repeats_are_found_at_anchors_with_many_surroundings(spark):
    """One passage in all texts, each time between other words; no suffix array may hold its edges."""
    passage = words(70, 60)
    texts = [f"{words(100 + i, 30)} {passage} {words(300 + i, 30)}" for i in range(40)]
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        data, gone = text.encode(), set()
        for start in range(len(data) - 99):
            if (window := data[start : start + 100]) in seen:
                gone.update(range(start, start + 100))
            seen.add(window)
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"]: bytes(row["kept"]) for row in remove_repeats(frame, array_bytes=1000).collect()} == expected


def test_near_duplicates(documents, nothing):
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates(documents).collect()}
    assert found == {i: {1: 0, 2: 0, 4: 3}.get(i, i) for i in range(len(TEXTS))}
    assert near_duplicates(nothing).collect() == []


def test_benchmark_items(spark, documents, nothing):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, words(9, 30)), (5, "one")], "item_id long, text string")
    found = [(row["doc_id"], row["item_id"], row["first_word"]) for row in find_items(documents, items).collect()]
    assert sorted(found) == [(6, 5, 0), (7, 1, 300)]
    assert find_items(nothing, items).collect() == []
    assert find_items(documents, items.limit(0)).collect() == []


def test_licenses(documents, nothing):
    rows = {row["doc_id"]: row for row in find_licenses(documents).collect()}
    assert len(rows) == len(TEXTS) and rows[3]["n_words"] == 0
    row = rows[8]
    assert (row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (3, 0, 6, "cc-by,mit")
    assert find_licenses(nothing).collect() == []


def test_notices_may_differ_in_a_word(spark):
    rows, expected = [], []
    for notice, label in NOTICES.items():
        text = notice.split()
        if len(text) <= 10:
            continue
        for at in range(1, len(text) - 1):
            if NAMES.isdisjoint(text[at - 1 : at + 2]):
                for middle in (["other"], [text[at], "other"], []):
                    rows.append((len(rows), " ".join(["so", *text[:at], *middle, *text[at + 1 :], "so"])))
                    expected.append(label)
    others = [
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
        "this source code form is subject to the terms of the eclipse public license",
        "licensed under a creative commons attribution sharealike 4 0 international license",
        "licensed under the gnu general public license version 3",
    ]
    rows += [(len(rows) + i, text) for i, text in enumerate(others)]
    expected += ["isc", "", "", "", "gpl,gpl-3.0"]
    found = {row["doc_id"]: row["labels"] for row in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [(text, found[i], label) for (i, text), label in zip(rows, expected, strict=True) if label not in found[i].split(",") and found[i] != label]
    assert wrong == []


def test_inner_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (60, 6))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(98, None), (99, [1, None])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in greatest_products(frame, frame.where("vec_id % 20 = 0"), 5).collect()}
    for query in (0, 20, 40):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(60), -scores)) if i != query][:5]
        assert [found[query, rank] for rank in range(1, 6)] == [(i, scores[i]) for i in best]
    assert greatest_products(frame.limit(0), frame.limit(0)).collect() == []


def test_toxicity(spark, nothing):
    # Made-up texts: a harmless stand-in word marks the toxic ones.
    rows = [(i, f"{words(i, 40)} {'grumblefoot' if i % 4 == 0 else ''} {words(i + 500, 40)}") for i in range(200)] + [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(150, None)], "doc_id long, toxic int")
    scores = {row["doc_id"]: row["score"] for row in score_toxicity(documents, labels).collect()}
    assert all((scores[i] > 0.5) == (i % 4 == 0) for i in range(200)) and scores[900] == scores[901] < 0.3
    assert score_toxicity(nothing, labels).collect() == []
    assert len(score_toxicity(documents, labels.limit(0)).collect()) == len(rows)


def test_every_telling_word_counts(spark):
    """Made-up texts: each of many harmless stand-in words marks four toxic examples and one text without a label."""
    marks = [f"{a}{b}{c}q" for a in "bcdfghjk" for b in "aeiouy" for c in "lmnprstvwxz"][:520]
    rows = [(i, f"{marks[i % 520]} and so on") for i in range(5 * 520)] + [(i, "and so on") for i in range(5000, 9000)]
    labels = [(i, int(i < 5000)) for i, _ in rows if not 4 * 520 <= i < 5000]
    scores = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert scores.where("doc_id >= 2080 and doc_id < 5000 and score < 0.5").count() == 0


def test_page_texts(spark):
    # A made-up page with what surrounds an article.
    page = (
        "<html><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title</h1><p>First &amp; long  paragraph of the text.<p>Ok."
        "<div class='comments'><p>Nice post, very nice indeed!</p></div></article><footer>Imprint</footer>"
    )
    assert main_text(page) == "Title\nFirst & long paragraph of the text.\nOk."
    rows = extract_main_text(spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")).collect()
    assert [row["text"] for row in rows][1:] == ["", ""]


def test_pages_without_an_article_element_keep_all_of_it():
    """Made-up pages, whose layout stands in class names or in a form around everything."""
    opening, body = words(50, 40), [words(51 + i, 60) for i in range(4)]
    inner = f"<h1>Title</h1><p>{opening}</p><div class='text'>{''.join(f'<p>{p}</p>' for p in body)}</div>"
    expected = "\n".join(["Title", opening, *body])
    menu = "<div class='menu'><a href='a'>One</a><a href='b'>Two</a></div>"
    for page in (f"<div>{inner}</div>", f"<div class='content has-sidebar'>{inner}</div>", f"<form>{menu}<div>{inner}</div></form>"):
        assert main_text(f"<html><body>{menu}{page}<footer>Imprint</footer></body></html>") == expected


def test_long_comments_and_notices_go_but_layout_words_stay():
    """Made-up pages with one comment longer than the article."""
    article, comment = words(60, 80), words(61, 300)
    for around in ("<article><h1>Title</h1><p>{}</p>{}</article>", "<div class='has-comments no-ads'><h1>Title</h1><p>{}</p></div>{}"):
        for mark in ("class='comments'", "id='user-comments'", "class='post ad'", "class=\"cookie-notice\"", "id='disqus_thread'"):
            page = around.format(article, f"<div {mark}><p>{comment}</p></div>")
            assert main_text(f"<html><body><div>{page}</div></body></html>") == f"Title\n{article}", (around, mark)


def test_unclosed_elements_take_no_longer_than_their_number():
    """A made-up broken page with thousands of elements inside each other."""
    page = "<html><body>" + "".join(f"<div><b><span>{words(i, 6)} </i>" for i in range(8000))
    start = time.process_time()
    assert len(main_text(page).split("\n")) > 7000
    assert time.process_time() - start < 3


def test_base_score_adds_one_to_each_count(spark):
    documents = spark.createDataFrame([(1, "a a b"), (2, "c")], "doc_id long, text string")
    # Six tokens (a, a, b, end, c, end) of four kinds: a divisor of 6 + 4 + 1.
    model = language_model.fit(documents)
    scores = {row["doc_id"]: row["base_score"] for row in language_model.score(documents.union(spark.createDataFrame([(3, "new")], documents.schema)), model).collect()}
    expected = {1: 3 * 3 * 2 * 3 / 11**4, 2: 2 * 3 / 11**2, 3: 1 * 3 / 11**2}
    assert scores == pytest.approx({i: np.log10(chance) for i, chance in expected.items()})


def test_word_model_knows_what_it_read_once(spark):
    """Of two texts with the same pairs of words, the one that was read is likelier."""
    read = [(1, "a b c"), (2, "d b e"), (3, "a c b e"), (4, "d e b c a")]
    model = language_model.fit(spark.createDataFrame(read, "doc_id long, text string"))
    rows = language_model.score(spark.createDataFrame([(1, "a b c"), (2, "a b e")], "doc_id long, text string"), model).collect()
    score = {row["doc_id"]: row["score"] for row in rows}
    assert score[1] > score[2]


def test_word_model_prefers_what_it_has_read(spark, documents, nothing):
    model = language_model.fit(documents.where("doc_id < 6"))
    rows = {row["doc_id"]: row for row in language_model.score(documents, model).collect()}
    assert rows[0]["n_tokens"] == 401 and rows[3]["n_tokens"] == 1 and rows[0]["n_known"] == 401
    assert rows[0]["score"] / 401 > rows[9]["score"] / rows[9]["n_tokens"]
    assert len(language_model.score(documents, language_model.fit(nothing)).collect()) == len(TEXTS)
