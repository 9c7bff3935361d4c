"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``d`` bits have a common variant within
half of ``d`` bits of each. So every fingerprint emits its variants, equal
variants meet, and the fingerprints that meet are checked and linked.

With 64 bits and ``d = 4`` a fingerprint has 2,081 variants, which would make the
shuffle hundreds of times larger than the fingerprints. The variants are therefore
dealt out by region: the region of a value is the parities of fixed groups of its
bits, and a variant within two bits lies in one of a few dozen regions. Only the
fingerprint travels to each of these regions, and the variants that lie there are
made where they meet.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.common import slices, text_bytes
from coursecast.operators.components import connected_components
from coursecast.plans.outputs import materialize

BITS = 64
SEED = 42
REGION_FINGERPRINTS = 128  # distinct fingerprints for each region, on average
CHUNK = 1 << 16  # shingles hashed at once
PIECE = 1 << 20  # bytes of text held at once


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a text: each bit is the majority of that bit over the hashes of all shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        cuts = map(slice, starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``fingerprint``) of every document; a text without words has fingerprint 0."""

    def batches(rows):
        for batch in rows:
            lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            pieces = (text_bytes(batch.column(1)[first:stop]) for first, stop in slices(lengths, PIECE))
            values = [simhash(text, shingle_words) for texts in pieces for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(batches, "doc_id long, fingerprint long")


def _flips(radius: int, regions: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Bit flips of up to ``radius`` bits and their sizes, by the region bits they change."""
    found: dict[int, list[tuple[int, int]]] = {}
    for size in range(radius + 1):
        for bits in combinations(range(BITS), size):
            change = mask = 0
            for bit in bits:
                change ^= 1 << bit % regions
                mask |= 1 << bit
            found.setdefault(change, []).append((mask, size))
    return {k: (np.array([m for m, _ in v], np.uint64), np.array([s for _, s in v], np.uint8)) for k, v in found.items()}


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest item reachable from each of ``n`` items by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_region(values: np.ndarray, changes: np.ndarray, flips: dict, max_bits: int) -> np.ndarray:
    """Among fingerprints whose variants meet in one region, the first one that each is linked with."""
    variants, owners, sizes = [], [], []
    for change in np.unique(changes):
        own = np.flatnonzero(changes == change)
        masks, flipped = flips[int(change)]
        variants.append((values[own, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
        sizes.append(np.tile(flipped, len(own)))
    variants, owners, sizes = map(np.concatenate, (variants, owners, sizes))
    ordered = np.sort(variants)
    slots = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    met = np.zeros(1 << 20, bool)
    met[slots(ordered[1:][ordered[1:] == ordered[:-1]])] = True
    keep = met[slots(variants)]  # few variants are left to be grouped
    variants, owners, sizes = variants[keep], owners[keep], sizes[keep]
    order = np.lexsort((sizes, variants))
    variants, owners, sizes = variants[order], owners[order], sizes[order]
    first = np.ones(len(variants), bool)
    first[1:] = variants[1:] != variants[:-1]
    leader = np.maximum.accumulate(np.where(first, np.arange(len(variants)), 0)) if len(variants) else owners
    close = np.bitwise_count(values[owners] ^ values[owners[leader]]) <= max_bits
    close &= sizes.astype(int) + sizes[leader] <= max_bits
    return _roots(len(values), owners[close], owners[leader][close])


def near_duplicate_links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` bits of each other.

    ``nodes`` holds distinct fingerprints and a number for each. Within a region
    the links are reduced to one per fingerprint, so a dense group of ``n``
    fingerprints makes links in proportion to ``n``, not to its pairs.
    """
    count = nodes.count()
    regions = min(32, max(6, ceil(log2(max(count, 1) / REGION_FINGERPRINTS + 1))))
    radius = (max_bits + 1) // 2
    flips = _flips(radius, regions)
    region = F.lit(0)
    for bit in range(regions):
        mask = sum(1 << i for i in range(bit, BITS, regions))
        parity = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask))) % 2
        region = region.bitwiseOR(F.shiftleft(parity.cast("int"), bit))
    changes = F.array(*(F.lit(np.int32(np.uint32(change)).item()) for change in sorted(flips)))
    dealt = nodes.select("node", "fingerprint", region.alias("own"), F.explode(changes).alias("change"))
    dealt = dealt.select("node", "fingerprint", "change", F.col("own").bitwiseXOR(F.col("change")).alias("region"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        values, changes = group.fingerprint.to_numpy().view(np.uint64), group.change.to_numpy().view(np.uint32)
        root = _link_region(values, changes, flips, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        node = group.node.to_numpy()
        return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    return dealt.groupBy("region").applyInPandas(link, "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every document.

    ``component_id`` is the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits. Exact copies share one fingerprint and are linked
    through it, however many there are. NULL and empty texts have fingerprint 0
    and are linked like any other. Rows without an id are left out; repeated rows
    give repeated rows.
    """
    prints = materialize(spark, fingerprints(docs.where(F.col(id_col).isNotNull()), shingle_words, id_col, text_col), "fingerprints")
    nodes = materialize(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    links = near_duplicate_links(nodes, max_bits)
    found = connected_components(spark, links)
    classes = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without the near copies: one of each group stays, the same one at every run.

    Rows are told apart by a hash of their id and text, so ids may be NULL or shared.
    Rows with equal ids and texts count once.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    found = near_duplicates(spark, keyed.select("key", "row.text"), shingle_words, max_bits, id_col="key")
    # most documents are single, so the others are listed: it takes less to tell the tasks
    listed = found.groupBy(F.col("doc_id").alias("key"), (F.col("component_id") == F.col("doc_id")).alias("stays")).count()
    listed = materialize(spark, listed.where("NOT stays OR count > 1"), "copied_documents")
    left = keyed.join(listed, "key", "left_anti")
    repeated = listed.where("stays")
    if not repeated.isEmpty():
        left = left.union(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return left.select("row.*")
