"""The corpus operators on small rows: brute-force versions, round trips and odd input.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursecast.llm import (
    decontamination,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secrets,
    token_store,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _rank string"
PROSE = "the river runs past the old mill and under a bridge of stone where two boats wait for the rain to end today"
ODD = [
    (1, None, None, None, None, "x"),
    (2, "", "en", "a", 0, None),
    (3, " \n\t ", "en", "a", 3, None),
    (4, PROSE, "en", "a", 5, "y"),
    (5, PROSE, "en", "b", 5, "y"),
    (5, PROSE, "en", "b", 5, "y"),
    (6, "one two", "en", None, 7, None),
    (7, "été à côté de l'eau " * 3000, "fr", "b", 60000, None),
    (None, "row without an id", "en", "a", 1, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def some_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(count)]


def test_simhash_is_the_majority_of_shingle_hashes():
    for text in [*some_texts(20), "A b", "É x Y z w"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text.encode(), 4) % (1 << 64) == want


@pytest.mark.parametrize("max_bits", [3, 4])
def test_fingerprints_link_as_all_pairs_do(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0}
    for _ in range(60):
        near = rng.getrandbits(64)
        for _ in range(6):
            near ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(near)
    values = sorted(values)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = near_duplicates.near_duplicate_links(spark.createDataFrame(rows, "node long, fingerprint long"), max_bits).collect()
    assert all((values[a] ^ values[b]).bit_count() > 0 for a, b in links)

    def classes(pairs):
        root = list(range(len(values)))
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= max_bits]
    assert classes(links) == classes(close)


def test_near_duplicates_of_odd_rows(spark, odd, none):
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(spark, odd).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 7)}
    kept = near_duplicates.keep_one_of_each(spark, odd)
    assert kept.columns == odd.columns
    groups = {None: 0, 1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 4}
    assert sorted(groups[r.doc_id] for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert near_duplicates.near_duplicates(spark, none).count() == 0


def test_mix_meets_targets(spark, odd, none):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "", f"s{i % 3}", 0, "") for i in range(900)]
    mixed = mixing.mix_sources(spark, spark.createDataFrame(rows, SCHEMA)).toPandas()
    sums = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum())
    assert (abs(sums.taken - sums.target) <= 7).all()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    again = mixing.mix_sources(spark, spark.createDataFrame(rows[::-1], SCHEMA)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix_sources(spark, odd).count() == len(ODD)
    assert mixing.mix_sources(spark, none).count() == 0


def test_mix_keeps_rows_with_null_and_repeated_ids(spark, none):
    rows = [(None if i % 2 else 7, f"{PROSE} {i}", "en", "a", 0, "") for i in range(40)]
    mixed = mixing.repeat_by_mix(spark, spark.createDataFrame(rows, SCHEMA), share=2.0)
    assert mixed.columns == none.columns
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == {(row[0], row[1]): 2 for row in rows}
    some = mixing.repeat_by_mix(spark, spark.createDataFrame(rows, SCHEMA), share=0.75).where("doc_id IS NULL").count()
    assert 0 < some < 20
    assert mixing.repeat_by_mix(spark, none).count() == 0


def test_pareto_sample_keeps_unequal_chances(spark):
    items = spark.range(4000).select(
        F.lit(1).alias("group"), "id", F.lit(1).alias("size"), F.when(F.col("id") % 2 == 0, 0.2).otherwise(1.6).alias("expected")
    )
    copies = mixing.pareto_sample(spark, items).groupBy(F.col("id") % 2).agg(F.avg("copies"), F.sum("copies")).toPandas().sort_values("(id % 2)")
    assert copies["avg(copies)"].tolist() == pytest.approx([0.2, 1.6], abs=0.04)
    assert abs(copies["sum(copies)"].sum() - 3600) <= 1


def test_token_store_round_trip(spark, odd, none, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    odd_words = "It's x.,!! don't... É. ﬁ. İ. x² a<|endoftext|>b ſ. \u0958. a\x1cb\x85c Σ. 漢字. 's"
    docs = odd.union(spark.createDataFrame([(8, odd_words, "", "", 0, "")], SCHEMA))
    token_store.write_store(docs, str(tmp_path / "store"), file, 2)
    got = token_store.with_global_start(token_store.read_documents(spark, str(tmp_path / "store"))).orderBy("start").collect()
    want = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    at = 0
    assert len(got) == len(want)
    for row, (key, text) in zip(got, want):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    token_store.write_store(none, str(tmp_path / "empty"), file, 2)
    assert token_store.read_documents(spark, str(tmp_path / "empty")).count() == 0


def test_encoder_remembers_words_of_a_batch_larger_than_its_memory(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_store.Encoder(file.read(), "<u2", 2)
    learned, learn = [], encoder._learn
    monkeypatch.setattr(token_store, "CACHED_WORDS", 3)
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.append(words) or learn(words))
    texts = pa.array(["the river, the house", "and a bridge the"])
    first, second = encoder.encode(texts), encoder.encode(texts)
    assert learned == [{b"the", b"river,", b"house", b"and", b"a", b"bridge"}, {b"and", b"a", b"bridge"}]
    want = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts.to_pylist()]
    for ids, counts in (first, second):
        assert ids.tolist() == sum(want, []) and counts.tolist() == [len(x) for x in want]


def test_documents_found_by_key_in_their_shards_only(spark, odd, none, tmp_path):
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "store")
    rows = [(i * 3, f"{PROSE} {i}", "", "", 0, "") for i in range(10, 400)]
    token_store.write_store(odd.union(spark.createDataFrame(rows, SCHEMA)), path, file, 2)
    shards = token_store.list_shards(spark, path)
    ranges = sorted((r.first_key, r.last_key, r.file) for r in shards.collect())
    assert len(ranges) > 2 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    wanted = spark.createDataFrame([(k,) for k in (5, 5, 30, 31, 600, 1197, 1198, -4, None)], "doc_id long")
    want = {r.doc_id: r.ids for r in token_store.read_documents(spark, path).collect()}
    got = token_store.find_documents(spark, shards, wanted).collect()
    assert sorted((r.doc_id, bytes(r.ids)) for r in got) == [(k, bytes(want[k])) for k in (5, 5, 30, 600, 1197)]
    low = [r for r in ranges if r[0] <= 30]
    for other in (r for r in ranges if r not in low):  # a shard that isn't needed may be gone
        os.remove(other[2].removeprefix("file:"))
    kept = spark.createDataFrame(ranges, "first_key long, last_key long, file string")
    assert token_store.find_documents(spark, kept, wanted.where("doc_id = 30")).count() == 1
    assert token_store.find_documents(spark, kept, none).count() == token_store.find_documents(spark, kept.limit(0), wanted).count() == 0


def test_index_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    arrays = token_store.build_index(keys, np.arange(len(keys)))
    assert sorted(token_store.find_slots(arrays, keys)) == list(range(len(keys)))
    content = token_store.pack_shard(3, [b"\1\0"] * len(keys), "<u2", keys, 0, np.ones(len(keys), np.int64)) + b"\n"
    shard = token_store.Shard(content)
    assert (shard.find(keys) == np.arange(len(keys))).all()
    assert (shard.find(keys + 1) >= 0).sum() <= 1


def test_language_of_held_out_texts(spark, odd):
    words = {"en": "the and with from river house", "fr": "les dans avec été rivière maison", "de": "der und mit für fluss häuser"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang, "", 0, "") for i in range(240) for lang in words]
    docs = spark.createDataFrame(rows, SCHEMA)
    trees = language_id.fit_languages(docs.where("doc_id < 200"))
    found = language_id.identify(docs.where("doc_id >= 200").select("lang", "text"), trees).collect()
    assert len(found) == 120 and all(r.lang == r.lang_pred for r in found)
    by_id = {r.doc_id: r for r in language_id.identify(odd.select("doc_id", "text"), trees).collect()}
    assert [by_id[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and by_id[7].lang_pred == "fr"
    # pieces of a long text add up to the whole
    data = np.frombuffer((ODD[7][1] * 20).encode(), np.uint8)
    whole = trees.code_lengths(data, np.array([len(data)]))
    halves = trees.code_lengths(data, np.array([5, len(data)])).sum(0)
    assert np.abs(whole - halves).max() < 60


def test_license_places(spark, odd, none):
    texts = [
        "All rights reserved. all  RIGHTS reserved",
        "CC-BY 4.0 and the GNU General Public License",
        "Licensed under the fine Apache License, Version 2.0",
        "all rights are reserved",
    ]
    rows = spark.createDataFrame([(i, t, "", "", 0, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [(s.label, s.first, s.exact) for s in r.spans] for r in licenses.license_spans(rows).collect()}
    assert found[0] == [("reserved", 0, True), ("reserved", 3, True)]
    assert found[1] == [("cc-by", 0, True), ("gpl", 7, True)]
    assert [label for label, _, _ in found[2]] == ["apache-2.0"] and found[3] == []
    counts = sorted((r.doc_id or 0, r.n_words) for r in licenses.license_spans(odd).collect())
    assert counts[:4] == [(0, 4), (1, 0), (2, 0), (3, 0)] and len(counts) == len(ODD)
    assert licenses.license_spans(none).count() == 0


def test_secrets(spark, odd):
    # invented credentials
    key, value = "AKIA" + "Q7X2" * 4, "zT9qLw3VbX8rNc5KpYd2HsGf"
    rows = [(1, f"é {key} passwd: abcdef", "", "", 0, ""), (2, f"see {value} soon", "", "", 0, ""), (3, f"{PROSE} internationalization", "", "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = secrets.fit_random_strings(docs.where("doc_id = 3").union(odd))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, model).collect()}
    assert found == {1: [("access", 2, 22), ("assign", 23, 37)], 2: [("random", 4, 28)], 3: []}
    assert secrets.find_secrets(odd, model).count() == len(ODD)


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/x", "allow"), ("a.net", "/en/", "block")], url_filter.RULE_SCHEMA)
    urls = ["http://A.net/en/x1?q", "http://b.a.net/en/y", "http://ba.net", "http://ba.net/#/en/", "a.net/en/", None, "x://h?/p", "http://a.net.com/"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [tuple(r)[1:] for r in found.orderBy("page_id").collect()] == [
        ("a.net", "/en/x1", "a.net/en/x", "allow"),
        ("b.a.net", "/en/y", "a.net/en/", "block"),
        ("ba.net", "", None, "allow"),
        ("ba.net", "/", "net/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("h", "", None, "allow"),
        ("a.net.com", "/", None, "allow"),
    ]


def test_quality_measures_match_plain_counting(spark, odd, none):
    texts = [*some_texts(40, 3), "a a a a a", "x\nx\n\n \nx y\nx y", "# $ |", "a b c d a b c"]
    rows = spark.createDataFrame([(i, t, "", "s", 0, "") for i, t in enumerate(texts)], SCHEMA)
    for row in quality_rules.quality_rules(spark, rows).collect():
        text, words = texts[row.doc_id], texts[row.doc_id].split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), sum(text.count(c) for c in "#*$%&|<>"))
    assert quality_rules.quality_rules(spark, odd).count() == len(ODD)
    assert quality_rules.quality_rules(spark, none).count() == 0


def test_classifier_learns_telling_words(spark, odd):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(PROSE.split(), k=40) + ["dreadful"] * (i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 5}", 0, "") for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    model = quality_classifier.fit_quality(docs, labels)
    judged = quality_classifier.judge_quality(spark, docs.where("doc_id >= 200"), model).collect()
    assert len(judged) == 200 and all(r.kept == (r.doc_id % 4 != 0) for r in judged)
    assert quality_classifier.judge_quality(spark, odd, model).count() == len(ODD)
    assert quality_classifier.fit_quality(docs, labels.limit(0)).chance_bad(b"dreadful") < 1e-6


def test_leaks_also_when_edited(spark, odd):
    rng = random.Random(7)
    items = [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(25)) for _ in range(30)]
    edited = [item.replace(item[40:44], "zz", 1).upper() for item in items]
    rows = [(i, f"{PROSE}\n{text} {PROSE}", "", "", 0, "") for i, text in enumerate(edited)]
    docs = spark.createDataFrame(rows, SCHEMA).union(odd.withColumn("doc_id", F.col("doc_id") + 100))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(30)} and len(found) >= 27
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - len(found)


def invented(rng: random.Random, length: int) -> str:
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(length))[:length].strip()


@pytest.mark.parametrize("length", [26, 40, 70, 150, 400, 1500])
def test_leaks_with_a_tenth_of_the_bytes_edited(length):
    rng = random.Random(length)
    items = [invented(rng, length) for _ in range(100)]
    copies = [decontamination.edited(item.encode(), len(item) // 10, rng) for item in items]
    index = decontamination.build_index(list(enumerate(items)))
    found = index.search([decontamination.normalized(f'{PROSE} "'.encode() + copy + PROSE.encode()) for copy in copies])
    assert {(text, item) for text, item, _ in found} <= {(i, i) for i in range(100)} and len(found) >= 90


def test_leaks_match_a_comparison_of_all_pairs():
    rng = random.Random(11)
    items = [invented(rng, rng.randint(30, 200)) for _ in range(40)]
    texts = [decontamination.normalized(" ".join([invented(rng, 80), *parts, invented(rng, 80)]).encode()) for parts in (
        [decontamination.edited(item.encode(), rng.randint(0, len(item) // 6), rng).decode() for item in rng.sample(items, rng.randint(0, 3))] for _ in range(60)
    )]
    pairs = {(i, j): decontamination.least_edits(item.encode(), text) for i, text in enumerate(texts) for j, item in enumerate(items)}
    wanted = {pair for pair, edits in pairs.items() if edits <= len(items[pair[1]]) // 10}
    found = {(text, item): edits for text, item, edits in decontamination.build_index(list(enumerate(items))).search(texts)}
    assert found.keys() <= wanted and len(found) >= 0.95 * len(wanted) > 20
    assert all(edits >= pairs[pair] for pair, edits in found.items())


def test_short_items_are_found_word_for_word():
    index = decontamination.build_index([(1, "Two  boats"), (2, "two boats"), (3, "oats"), (4, ""), (5, None), (6, "the")])
    texts = [decontamination.normalized(text) for text in (b"two boats", b"(TWO\nboats)", b"two boatsmen", b"the two boats", b"", b"other then")]
    assert sorted((text, index.ids[item]) for text, item, _ in index.search(texts)) == [(0, 1), (0, 2), (1, 1), (1, 2), (3, 1), (3, 2), (3, 6)]


def test_leaks_in_text_without_spaces():
    rng = random.Random(10)
    items, rest = (["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(60)) for _ in range(20)] for _ in range(2))
    index = decontamination.build_index(list(enumerate(items)))
    found = index.search([(other * 3 + item + other).encode() for item, other in zip(items, rest)])
    assert sorted(found) == [(i, i, 0) for i in range(20)]


def test_least_edits_matches_the_table():
    rng = random.Random(9)
    for _ in range(200):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(low, 9))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.least_edits(item, text) == min(row)
