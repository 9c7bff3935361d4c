"""Token ids as raw binary shards with a keyed index.

A store is a folder of shard files in ascending order of document key. A shard is

    ids of all its documents, one after the other, each with the end id
    arrays of its index (see ``Shard``)
    a JSON line that lists the arrays, its length as a 32-bit number, a line feed

Ids take two bytes when the vocabulary allows, else four, little-endian. The index
is a minimal perfect hash of the shard's keys: it gives each key a slot of its own
without storing keys, and the slot holds a fingerprint of the key, which tells
foreign keys apart, and the position of its first document. Spark's own writer
commits the files, so a task that runs again leaves no second copy, and any file
system that Spark knows will do.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursecast.llm.common import LOWER, UPPER, slices
from coursecast.plans.outputs import materialize

SHARD_BYTES = 64 << 20  # of text, about
BATCH_BYTES = 3 << 20  # of text tokenized at once
CACHED_WORDS = 400_000  # word encodings that a Python worker remembers, about 30 bytes each
FINGERPRINT_SEED = 1 << 20
TAIL = ".,;:!?"
TAIL_BYTES = TAIL.encode()


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits for each key."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Index arrays for distinct ``keys`` and the positions of their first documents.

    Level by level, keys that are alone at their place of a bit array stay there,
    the others go on to the next, smaller level. A key's slot is the number of set
    bits before its own.
    """
    levels, left = [], keys
    while len(left):
        size = 64 * (len(left) // 32 + 1)
        place = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = left[~alone[place]]
    bits = np.concatenate(levels) if levels else np.zeros(0, "<u8")
    counts = np.bitwise_count(bits).astype(np.int64)
    arrays = {"sizes": np.array([len(x) for x in levels], "<i8"), "bits": bits, "ranks": (np.cumsum(counts) - counts).astype("<i8")}
    slots = find_slots(arrays, keys)
    prints, positions = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4")
    prints[slots], positions[slots] = _mixed(keys, FINGERPRINT_SEED) >> np.uint64(32), first
    return arrays | {"fingerprints": prints, "positions": positions}


def find_slots(arrays: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 where the bit arrays show that the key isn't there."""
    slots, start = np.full(len(keys), -1, np.int64), 0
    left = np.arange(len(keys))
    for level, size in enumerate(arrays["sizes"].tolist()):
        place = _mixed(keys[left], level) % np.uint64(64 * size)
        word, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        bits = arrays["bits"][word]
        there = (bits >> bit) & np.uint64(1) == 1
        before = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[left[there]] = (arrays["ranks"][word] + before)[there]
        left, start = left[~there], start + size
    return slots


class Shard:
    """One shard file in memory: documents by key in constant time.

    ``keys`` and ``ends`` (ids up to each document's end) are in document order;
    documents without a key come first and can only be read in order.
    """

    def __init__(self, content: bytes | pa.Buffer):
        content = memoryview(content)
        size = int.from_bytes(content[-5:-1], "little")
        head = json.loads(bytes(content[-5 - size : -5]))
        self.number, self.nulls, at = head["shard"], head["nulls"], head["payload"]
        self.ids = np.frombuffer(content, head["ids"], at // np.dtype(head["ids"]).itemsize)
        self.arrays = {}
        for name, kind, length in head["arrays"]:
            self.arrays[name] = np.frombuffer(content, kind, length, at)
            at += self.arrays[name].nbytes
        self.keys, self.ends = self.arrays["keys"], self.arrays["ends"]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of the first document of each key, or -1."""
        slots = find_slots(self.arrays, keys)
        known = slots >= 0
        known[known] = self.arrays["fingerprints"][slots[known]] == _mixed(keys[known], FINGERPRINT_SEED) >> np.uint64(32)
        found = np.full(len(keys), -1, np.int64)
        found[known] = self.arrays["positions"][slots[known]]
        return found

    def span(self, position: int) -> tuple[int, int]:
        """Where the ids of the document at a position begin and end."""
        return int(self.ends[position - 1]) if position else 0, int(self.ends[position])


def pack_shard(number: int, payload: list[bytes], kind: str, keys: np.ndarray, nulls: int, lengths: np.ndarray) -> bytes:
    """The content of a shard file but for its last line feed; ``keys`` ascend after ``nulls`` zeros."""
    own, first = np.unique(keys[nulls:], return_index=True)
    arrays = {"keys": keys.astype("<i8"), "ends": np.cumsum(lengths).astype("<i8")} | build_index(own, first + nulls)
    head = {
        "shard": number, "nulls": nulls, "ids": kind, "payload": int(lengths.sum()) * np.dtype(kind).itemsize,
        "arrays": [(name, x.dtype.str, len(x)) for name, x in arrays.items()],
    }
    line = json.dumps(head).encode()
    return b"".join([*payload, *(x.tobytes() for x in arrays.values()), line, len(line).to_bytes(4, "little")])


class Encoder:
    """Encodes texts with a tokenizer file, remembering the first words it has seen.

    A tokenizer that drops white space encodes a text as the encodings of its
    words, one after the other. If it also lower-cases and parts letters from the
    punctuation after them, a word is encoded without that punctuation, and one of
    plain letters goes straight to the tokenizer's model. Whether these hold is
    tested on the tokenizer; where they don't, whole texts or words are encoded.
    Known words and their packed ids are Arrow arrays, far smaller than Python objects.
    """

    def __init__(self, tokenizer_json: str, kind: str, end_id: int):
        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer_json), kind
        self.end = np.array([end_id], kind).tobytes()
        self.words, self.ids = pa.array([], pa.binary()), pa.array([], pa.large_binary())
        self.endings: dict[str, bool] = {}
        self.packers = [struct.Struct(f"<{count}{'H' if kind == '<u2' else 'I'}").pack for count in range(32)]
        probe = "One two,  THREE's\n\tfour "
        self.by_word = self._ids(probe) == [i for word in probe.split() for i in self._ids(word)] and not self._ids(" \n")
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word &= not any(len(str(token.content).split()) != 1 for token in added)
        self.by_letters = self.by_word and self._takes_letters_alone() and not any(str(token.content).isalpha() for token in added)

    def _takes_letters_alone(self) -> bool:
        normalizer, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or parts is None or normalizer.normalize_str(UPPER + LOWER) != LOWER + LOWER:
            return False
        return [part for part, _ in parts.pre_tokenize_str(LOWER + TAIL)] == [LOWER, TAIL] and self._ids(LOWER) == self._letters(LOWER)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _pack(self, ids: list[int]) -> bytes:
        return self.packers[len(ids)](*ids) if len(ids) < len(self.packers) else np.array(ids, self.kind).tobytes()

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ends_in_letter(self, word: bytes) -> bool:
        """Whether a word still ends in a letter once it is normalized."""
        last = word.decode()[-1:]
        if last not in self.endings:
            self.endings[last] = self.tokenizer.normalizer.normalize_str(last)[-1:].isalpha()
        return self.endings[last]

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The packed ids of new words (and of their parts)."""
        if not self.by_letters:
            return dict(zip(words, self._packed([word.decode() for word in words])))
        known = {b"": b""}
        plain = {word for word in words if word.isalpha()}  # of bytes, letters are A to Z only
        ended, other = [], []
        for word in words - plain:
            stem = word.rstrip(TAIL_BYTES)
            if stem.isalpha():
                plain.add(stem)
                ended.append((word, stem))
            elif stem and len(stem) < len(word) and self._ends_in_letter(stem):
                other.append(stem)
                ended.append((word, stem))
            else:
                other.append(word)
        tails = {word[len(stem) :] for word, stem in ended}
        other = list({*other, *tails} - {b""})
        tokenize, pack = self.tokenizer.model.tokenize, self._pack
        for word in plain:
            known[word] = pack([token.id for token in tokenize(word.decode().lower())])
        texts = [word.decode() for word in other]
        letters = [i for i, text in enumerate(texts) if text.isalpha()]
        normal = self.tokenizer.normalizer.normalize_str(" ".join([texts[i] for i in letters]))
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        if len(parts) == len(letters):  # else some letter isn't one any more when normalized
            for i, (part, _) in zip(letters, parts):
                known[other[i]] = pack([token.id for token in tokenize(part)])
        left = [i for i, word in enumerate(other) if word not in known]
        known.update(zip([other[i] for i in left], self._packed([texts[i] for i in left])))
        for word, stem in ended:
            known[word] = known[stem] + known[word[len(stem) :]]
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id after it, and how many each text has."""
        if self.by_word:
            split = pc.ascii_split_whitespace(texts)  # may give empty words
            coded = split.flatten().dictionary_encode()
            words, counts = coded.dictionary.cast(pa.binary()), pc.list_value_length(split).to_numpy()
            places = pc.index_in(words, value_set=self.words)
            new = words.filter(places.is_null())
            listed = new.to_pylist()
            learned = self._learn(set(listed))
            units = pa.concat_arrays([self.ids, pa.array([*map(learned.__getitem__, listed), self.end], pa.large_binary())])
            places = places.fill_null(-1).to_numpy().copy()
            places[places < 0] = np.arange(len(self.words), len(units) - 1)
            codes = np.insert(places[coded.indices.to_numpy()], np.cumsum(counts), len(units) - 1)
            if len(self.words) < CACHED_WORDS:  # frequent words come early
                self.words = pa.concat_arrays([self.words, new[: CACHED_WORDS - len(self.words)]])
                self.ids = units[: len(self.words)]
        else:
            units = pa.array([ids + self.end for ids in self._packed(texts.to_pylist())], pa.large_binary())
            codes, counts = np.arange(len(units)), np.zeros(len(units), np.int64)
        taken = units.take(pa.array(codes))
        _, ends, ids = taken.buffers()
        ends = np.frombuffer(ends, np.int64)[np.cumsum(counts + 1)] // np.dtype(self.kind).itemsize
        return np.frombuffer(ids or b"", self.kind)[: ends[-1] if len(ends) else 0], np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, kind: str, end_id: int) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer_json, kind, end_id)


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the shards in ascending order of the key.

    A NULL text is an empty one. Rows with a NULL key come first. Documents that
    share a key stay next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    kind = "<u2" if max(vocabulary, end_id) < 1 << 16 else "<u4"

    def shards(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, payload, sizes, keys, nulls = _encoder(tokenizer_json, kind, end_id), [], [], [], 0
        for batch in batches:
            key, lengths = batch.column(0), pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for start, stop in slices(lengths, BATCH_BYTES):
                ids, counts = encoder.encode(batch.column(1)[start:stop])
                payload.append(ids.tobytes())
                sizes.append(counts)
            nulls += key.null_count
            keys.append(key.fill_null(0).to_numpy(zero_copy_only=False))
        if payload:
            content = pack_shard(TaskContext.get().partitionId(), payload, kind, np.concatenate(keys), nulls, np.concatenate(sizes))
            payload.clear()
            ends = pa.py_buffer(np.array([0, len(content)], np.int32))
            yield pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(pa.binary(), 1, [None, ends, pa.py_buffer(content)])], ["value"])
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spark = docs.sparkSession
    count = max(size // SHARD_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(count, F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first())
    ordered.mapInArrow(shards, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``shard``, ``position``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts ids within the shard; ``ids`` are 32-bit little-endian. Keys are
    looked up in the index, repeated ones take the places after the first.
    """

    def documents(batches):
        for batch in batches:
            for content in batch.column(0):
                content = content.as_buffer()  # the file as it lies in the batch
                if content.size < 2:
                    continue
                shard = Shard(content)
                own = shard.keys[shard.nulls :]
                first = np.ones(len(own), bool)
                first[1:] = own[1:] != own[:-1]
                places = np.arange(len(own))
                repeat = places - np.maximum.accumulate(np.where(first, places, 0)) if len(own) else places
                position = np.concatenate([np.arange(shard.nulls), shard.find(own) + repeat])
                for at, stop in slices(np.diff(shard.ends, prepend=0), BATCH_BYTES // 4):
                    spans = [shard.span(p) for p in position[at:stop].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard.keys[at:stop], mask=np.arange(at, stop) < shard.nulls),
                            pa.array(np.full(stop - at, shard.number, np.int64)),
                            pa.array(position[at:stop]),
                            pa.array([a for a, _ in spans], pa.int64()),
                            pa.array([b - a for a, b in spans], pa.int64()),
                            pa.array([shard.ids[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                        ],
                        ["doc_id", "shard", "position", "start", "n_tokens", "ids"],
                    )

    return _files(spark, path).select("content").mapInArrow(documents, "doc_id long, shard long, position long, start long, n_tokens long, ids binary")


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(paths)


def list_shards(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``first_key`` and ``last_key`` of every shard with keys; reads the whole store, so keep it for later lookups."""

    def ranges(batches):
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                content = content.as_buffer()
                keys = Shard(content) if content.size > 1 else None
                keys = keys.keys[keys.nulls :] if keys else []
                if len(keys):
                    yield pa.RecordBatch.from_pylist([{"file": file.as_py(), "first_key": int(keys[0]), "last_key": int(keys[-1])}])

    return _files(spark, path).select("path", "content").mapInArrow(ranges, "file string, first_key long, last_key long")


def find_documents(spark: SparkSession, shards: DataFrame, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of the documents with a wanted key, read from the shards that may hold one.

    ``shards`` comes from ``list_shards``; every task gets the key ranges, a few
    bytes for each shard. Unknown and NULL keys give no row, wanted keys that repeat
    count once, and documents that share a key all come.
    """
    ranges = shards.orderBy("first_key").collect()
    firsts, lasts = (np.array([row[name] for row in ranges], np.int64) for name in ("first_key", "last_key"))

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        at = np.searchsorted(firsts, keys, "right") - 1
        return pa.array(at, pa.int32(), mask=(at < 0) | (keys > lasts[at]))

    keys = wanted.select(F.col(id_col).cast("long").alias("key")).where("key IS NOT NULL").distinct()
    schema = "doc_id long, n_tokens long, ids binary"
    if not ranges:
        return spark.createDataFrame([], schema)
    placed = keys.withColumn("shard", shard_of("key")).where("shard IS NOT NULL")
    listed = materialize(spark, placed.groupBy("shard").agg(F.collect_list("key").alias("keys")), "wanted_keys")
    files = [(row.shard, ranges[row.shard].file) for row in listed.select("shard").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    listed = listed.join(spark.createDataFrame(files, "shard int, path string"), "shard")

    def documents(batches):
        for batch in batches:
            for content, keys in zip(batch.column(0), batch.column(1)):
                shard, keys = Shard(content.as_buffer()), keys.values.to_numpy()
                first = shard.find(keys)
                first = first[(first >= 0) & (shard.keys[first] == keys)]
                positions = [first]
                while len(first):  # the documents after it may share the key
                    first = first[first + 1 < len(shard.keys)]
                    first = first[shard.keys[first + 1] == shard.keys[first]] + 1
                    positions.append(first)
                positions = np.concatenate(positions)
                spans = np.array([shard.span(p) for p in positions.tolist()], np.int64).reshape(-1, 2)
                for at, stop in slices(spans[:, 1] - spans[:, 0], BATCH_BYTES // 4):
                    ids = [shard.ids[a:b].astype("<u4").tobytes() for a, b in spans[at:stop].tolist()]
                    columns = [pa.array(shard.keys[positions[at:stop]]), pa.array(spans[at:stop, 1] - spans[at:stop, 0]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    return _files(spark, [file for _, file in files]).join(listed, "path").select("content", "keys").mapInArrow(documents, schema)


def with_global_start(documents: DataFrame) -> DataFrame:
    """``start`` counted over all shards; sums one row per shard in one task."""
    shards = documents.groupBy("shard").agg(F.sum("n_tokens").alias("_ids"))
    before = F.sum("_ids").over(Window.orderBy("shard")) - F.col("_ids")
    return documents.join(shards.select("shard", before.alias("_before")), "shard").withColumn("start", F.col("start") + F.col("_before")).drop("_before")
