"""Vector codes, spelling variants and repeated passages against brute-force versions on small rows.

All words and texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from coursecast.llm import repeated_passages, spelling_variants, vector_codes


def plain_codebooks(rows, parts, entries, rounds, scale):
    """Codebooks and codes worked out vector by vector."""
    whole = [(i, label, [int(np.floor(scale * x)) for x in v]) for i, label, v in rows]
    width = len(whole[0][2]) // parts
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][2]))[:entries]
    books = [[whole[i][2][p * width : (p + 1) * width] for i in first] for p in range(parts)]

    def nearest(part, own):
        apart = [sum((a - b) ** 2 for a, b in zip(own, entry)) for entry in books[part]]
        return apart.index(min(apart)), min(apart)

    for _ in range(rounds):
        new = [list(book) for book in books]
        for part in range(parts):
            cuts = [v[part * width : (part + 1) * width] for _, _, v in whole]
            codes = [nearest(part, own)[0] for own in cuts]
            for entry in set(codes):
                members = [own for own, code in zip(cuts, codes) if code == entry]
                new[part][entry] = [sum(column) // len(members) for column in zip(*members)]
        books = new
    coded = []
    for i, label, v in whole:
        found = [nearest(p, v[p * width : (p + 1) * width]) for p in range(parts)]
        coded.append((i, label, bytes(code for code, _ in found), sum(error for _, error in found)))
    return books, coded


VECTORS = "id long, label int, vector array<float>, code string"


def test_vector_codes_match_plain_clustering(spark):
    rng = random.Random(3)
    rows = [(i % 90, rng.choice([1, 2, None]), [rng.choice([-0.5, -0.25, 0.125, 0.75]) + rng.randint(0, 3) / 64 for _ in range(8)]) for i in range(120)]
    odd = [(7, 1, None), (8, 1, []), (9, 1, [0.5] * 7 + [None]), (10, 1, [0.5] * 7 + [float("nan")]), (11, 1, [float("inf")] * 8), (12, 1, [0.5] * 4)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd], VECTORS)
    books = vector_codes.fit_codebooks(vectors, parts=4, entries=5, rounds=3, scale=64)
    wanted, coded = plain_codebooks(rows, 4, 5, 3, 64)
    assert books.tolist() == wanted
    found = [(r["id"], r["label"], bytes(r["code"]), r["error"]) for r in vector_codes.encode_vectors(vectors, books, 64).collect()]
    order = lambda row: (row[0], str(row[1]), row[2], row[3])
    assert sorted(found, key=order) == sorted(coded, key=order)


def test_vector_codes_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0
    two = spark.createDataFrame([(1, 1, [1.0] * 8, ""), (None, None, [2.0] * 8, "")], VECTORS)
    books = vector_codes.fit_codebooks(two)
    assert books.shape == (8, 2, 1)
    assert {r["error"] for r in vector_codes.encode_vectors(two, books).collect()} == {0}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.fit_codebooks(two, parts=3)


def plain_variants(n: dict[str, int], times: int = 10) -> dict[str, tuple]:
    letters = {letter for word in n for letter in word}
    near = {}
    for word in n:
        places = range(len(word) + 1)
        edits = {word[:i] + word[i + 1 :] for i in places} | {word[:i] + x + word[i + cut :] for i in places for x in letters for cut in (0, 1)}
        near[word] = [other for other in edits if other in n and other != word]
    form = {word: min(others, key=lambda x: (-n[x], x), default=None) for word, others in near.items()}
    form = {word: x if x is not None and n[x] >= times * n[word] else None for word, x in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {word: (form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}


@pytest.mark.parametrize("group_words", [50_000, 20])
def test_spelling_variants_match_all_edits(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", group_words)
    rng, n = random.Random(5), {}
    for _ in range(900):
        word = "".join(rng.choices("abé", k=rng.randint(1, 8)))
        n[word] = rng.choice([2, 3, 40, 700, 9000])
        if rng.random() < 0.3:  # many words with the same beginning or end
            n["begin" * 5 + word], n[word + "end" * 9] = 5, 60
    found = spelling_variants.group_variants(spark, spark.createDataFrame(list(n.items()), "word string, n long"))
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == plain_variants(n)


def test_words_are_whole_runs_of_letters(spark):
    texts = [("Straßen-Bahnen, straßen_bahnen",), ("naïveté naïveté NAÏVETÉ 1abcdefg2abcdefg",), (None,), ("",), ("x" * 100_000 + " " + "X" * 100_000,)]
    docs = spark.createDataFrame([(text, 1) for (text,) in texts], "text string, n int")
    found = {row["word"]: row["n"] for row in spelling_variants.count_words(docs).collect()}
    assert found == {"straßen": 2, "naïveté": 2, "abcdefg": 2, "x" * 100_000: 2}
    assert spelling_variants.group_variants(spark, spelling_variants.count_words(docs.limit(0))).count() == 0


def plain_removal(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                gone[start : start + width] = [True] * width
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), b" ".join(word for word, out_ in zip(words, gone) if not out_).decode())
    return out


@pytest.mark.parametrize(("width", "common"), [(20, 10_000), (20, 5), (8, 20), (3, 10_000)])
def test_repeated_passages_match_a_plain_search(spark, monkeypatch, width, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    rng = random.Random(width)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(width - 2, 3 * width))) for _ in range(8)]
    rows = [(None, passages[0] + " end"), (1000, None), (1001, ""), (1002, " \n"), (1003, "a " * 500)]
    for doc_id in range(200):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 2 * width))) for _ in range(3)]
        if doc_id % 3 == 0:
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        rows.append((doc_id * 7 % 211, "\t".join(parts)))
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_words string").repartition(7)
    found = {row[0]: tuple(row)[1:] for row in repeated_passages.remove_repeats(spark, docs, width).collect()}
    assert found == plain_removal(rows, width)


def test_repeated_rows_of_one_document_have_one_result(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, "other")], "doc_id long, text string")
    found = sorted(tuple(row)[:3] for row in repeated_passages.remove_repeats(spark, docs).collect())
    assert found == [(1, 30, 0), (1, 30, 0), (2, 1, 0), (2, 30, 30)]
    assert repeated_passages.remove_repeats(spark, docs.limit(0)).count() == 0


def test_very_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 10)
    text = b"one two  three\nfour " * 50 + b"x" * 100
    assert [word for words in repeated_passages.words_of(text) for word in words] == text.split()
