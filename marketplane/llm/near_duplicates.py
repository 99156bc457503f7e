"""Group near-duplicate documents by HyperMinHash signatures and confirm the links on full shingle sets.

A signature keeps, per bucket of shingle hashes, the leading-zero count and the top mantissa bits of the smallest
hash.  Documents that agree on a band of registers are compared by a Jaccard estimate corrected for chance register
collisions; what passes forms clusters, inside which exact set overlap decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.llm import text as tx
from marketplane.operators.graph import connected_components
from marketplane.llm.grouped import whole_groups
from marketplane.session import staged

WORDS = tx.word_table(b" \t\n\x0b\x0c\r")
SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 36, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# A pair at the threshold falls below the estimate's lower limit about once in 100,000 times.
DEVIATIONS = 4.5
FILTER_BITS = 1 << 22
# Shingle sets of about this many bytes are compared with as many others by one task.
PART_BYTES = 1 << 22


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text of fewer words is one shingle, without words none."""
    for row, stop, data, offsets in tx.pieces(column):
        codes, bounds = tx.word_hashes(data, offsets, WORDS)
        shingles = tx.shingle_hashes(codes, SHINGLE_WORDS)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield tx.shingle_hashes(codes[a:b], b - a) if b > a else codes[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set of shingle hashes."""
    return int(tx.mix(np.array([np.add.reduce(tx.mix(shingles + np.uint64(1))) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: leading zeros of a bucket's smallest hash (6 bits), then its mantissa."""
    h = tx.mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    bucket = ((h >> np.uint64(40)) * np.uint64(REGISTERS)) >> np.uint64(24)
    smallest = np.full(REGISTERS, 1 << 40, np.uint64)
    np.minimum.at(smallest, bucket, h & np.uint64((1 << 40) - 1))
    # As a float, a number is its exponent followed by its mantissa.
    bits = (smallest + np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 40) - (bits >> np.uint64(52))
    packed = (zeros << np.uint64(MANTISSA_BITS)) | ((bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1))
    return np.where(smallest == np.uint64(1 << 40), EMPTY, packed).astype(np.uint16)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, packed = [], [], []
        for s in shingle_sets(batch["text"]):
            sizes.append(len(s))
            nodes.append(set_id(s) if len(s) else None)
            packed.append(registers(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
            ["doc_id", "n_shingles", "node", "registers"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        all_registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, BANDS, BAND_REGISTERS)
        key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(all_registers), 1))
        for k in range(BAND_REGISTERS):
            key = tx.mix(key * np.uint64(tx.BASE) + all_registers[:, :, k])
        filled = (all_registers != EMPTY).any(axis=2)
        nodes = np.repeat(batch["node"].to_numpy(), BANDS).reshape(-1, BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(key[filled].view(np.int64)), pa.array(nodes[filled])], ["key", "node"])


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jaccard estimate from registers, freed of chance collisions; registers used; registers that differ."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    total = (size_a + size_b).astype(np.float64)
    # Two unrelated minima share a register with this probability: a cell is 2**-MANTISSA_BITS of its octave.
    chance = size_a * size_b.astype(np.float64) / total**2 * np.log(2) / (1 << MANTISSA_BITS)
    return (equal / np.maximum(used, 1) - chance) / (1 - chance), used, used - equal


def may_link(a, b, size_a, size_b, threshold: float) -> np.ndarray:
    guess, used, differ = estimate(a, b, size_a, size_b)
    spread = np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))
    # Each register that differs needs a shingle of its own that only one of the sets has.
    most = (1 - threshold) / (1 + threshold) * (size_a + size_b) + 1e-9
    near = np.minimum(size_a, size_b) >= threshold * np.maximum(size_a, size_b) - 1e-9
    return near & (differ <= most) & (guess >= threshold - DEVIATIONS * spread)


def in_parts(rows: DataFrame, group: str, share: Column, *more: Column) -> DataFrame:
    """Deal groups of ``node`` rows into parts in which every row that isn't ``linked`` meets all others of its group.

    ``share`` is how much of a part a row may fill; a part holds about two such fillings, however large its group is.
    Groups without open rows are left out.  The columns ``more``, aggregated per group, are added with ``part``.
    """
    counts = staged(rows.groupBy(group).agg(
        F.ceil(F.sum(share)).alias("wide"), F.ceil(F.sum(F.when(~F.col("linked"), share))).alias("high"), *more).where("high > 0"), "parts")
    column, line = F.pmod(F.xxhash64("node", F.lit(1)), F.col("wide")), F.pmod(F.xxhash64("node", F.lit(2)), F.col("high"))
    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("high") - 1), lambda i: F.xxhash64(group, i, column))
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("wide") - 1), lambda i: F.xxhash64(group, line, i))
    return rows.join(counts, group).withColumn("part", F.explode(F.when(F.col("linked"), down).otherwise(F.array_union(down, across))))


def _near_hub(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, hub = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in ("registers", "hub_registers"))
            linked = may_link(own, hub, batch["n_shingles"].to_numpy(), batch["hub_shingles"].to_numpy(), threshold)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["node"], batch["hub"], pa.array(linked)], ["key", "node", "hub", "linked"])
    return run


def _candidate_links(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "key"):
            nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
            r = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            ends = np.append(starts[1:], len(nodes))
            hub = np.repeat(starts, ends - starts)
            linked = may_link(r, r[hub], sizes, sizes[hub], threshold)
            found = [(nodes[linked], nodes[hub[linked]])]
            left_over = np.add.reduceat((~linked).astype(np.int64), starts)
            for a, b in zip(starts[left_over > 0], ends[left_over > 0]):
                rows = np.arange(a, b)
                frontier, rest = rows[linked[a:b]].tolist()[1:], rows[~linked[a:b]]
                while len(rest):
                    if not frontier:
                        frontier, rest = [int(rest[0])], rest[1:]
                    x = frontier.pop()
                    hit = may_link(r[rest], r[x][None], sizes[rest], sizes[x], threshold)
                    found.append((nodes[rest[hit]], np.full(int(hit.sum()), nodes[x])))
                    frontier += rest[hit].tolist()
                    rest = rest[~hit]
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
    return run


def _shared(keys: DataFrame) -> DataFrame:
    """Rows of keys that several nodes have; of keys with the same nodes one stays."""
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("node"), 20)).alias("members"))
    return keys.join(groups.where("n > 1").groupBy("n", "members").agg(F.min("key").alias("key")), "key").select("key", "node", "n")


def _wanted_sets(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(FILTER_BITS, bool)
        wanted[slots] = True
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch["slot"].to_numpy()]))
            sets = list(shingle_sets(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc_id", "node", "shingles"])
    return run


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common members of two sorted sets."""
    at = np.searchsorted(a, b)
    return int((a[np.minimum(at, len(a) - 1)] == b).sum())


def _similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    both = _overlap(a, b)
    return both, len(a) + len(b) - both


def _against_hub(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, distance = [], []
            for own, hub in zip(batch["shingles"], batch["hub_shingles"]):
                both, union = _similarity(np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(hub.as_buffer(), np.uint64))
                linked.append(100 * both >= percent * union)
                distance.append(1 - both / union)
            yield pa.RecordBatch.from_arrays(
                [batch["cluster"], batch["node"], batch["shingles"], pa.array(linked, pa.bool_()), pa.array(distance, pa.float64())],
                ["cluster", "node", "shingles", "linked", "distance"])
    return run


def _exact_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "part"):
            nodes, clusters, linked = (table[x].to_numpy() for x in ("node", "cluster", "linked"))
            sets, found = table["shingles"].to_pylist(), []
            for a, b in zip(starts, np.append(starts[1:], len(nodes))):
                own = [np.frombuffer(x, np.uint64) for x in sets[a:b]]
                sizes = np.array([len(x) for x in own])
                ends = np.cumsum(sizes)
                known, codes = np.unique(np.concatenate(own), return_inverse=True)
                # Documents linked to the hub are connected already and go by its name.
                names = np.where(linked[a:b], clusters[a], nodes[a:b])
                root = np.where(linked[a:b], np.argmax(linked[a:b]), np.arange(b - a))
                for x in np.flatnonzero(~linked[a:b]):
                    if (root == root[0]).all():
                        break
                    mine = np.zeros(len(known), bool)
                    mine[codes[ends[x] - sizes[x] : ends[x]]] = True
                    both = np.add.reduceat(mine[codes], ends - sizes, dtype=np.int64)
                    for other in np.unique(root[100 * both >= percent * (sizes + sizes[x] - both)]):
                        if other != root[x]:
                            found.append((names[x], names[other]))
                            root[root == other] = root[x]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 85, group_limit: int = 5000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their sets of distinct five-word shingles (A-Z folded) overlap in at least ``percent`` of their
    union.  ``component_id`` is the smallest id reachable over links; ``kept`` marks the document that has it.  A text
    without words, or null, has no shingles and links with nothing.  A document without an id is compared with nothing
    and kept, its component is null.  Of rows that repeat an id, all carry the same component if their texts link.

    Of groups with more than ``group_limit`` documents, all meet one hub first; those it doesn't settle are compared with
    the others in parts of about that size.
    """
    threshold = percent / 100
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = staged(docs.select("doc_id", "text").mapInArrow(_signatures, f"doc_id {kind}, n_shingles long, node long, registers binary"), "signatures")
    sets = signed.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    bands = staged(sets.select("node", "registers").mapInArrow(_bands, "key long, node long"), "bands")
    met = staged(_shared(bands), "band-groups")
    signatures = sets.select("node", "n_shingles", "registers")
    pairs, stars = met.where(F.col("n") <= group_limit).select("key", "node"), None
    large = met.where(F.col("n") > group_limit).select("key", "node")
    if not large.isEmpty():
        hubs = staged(large.groupBy("key").agg(F.min("node").alias("hub")).join(
            signatures.toDF("hub", "hub_shingles", "hub_registers"), "hub"), "group-hubs")
        stars = staged(large.join(signatures, "node").join(hubs, "key").select(
            "key", "node", "n_shingles", "registers", "hub", "hub_shingles", "hub_registers").mapInArrow(
                _near_hub(threshold), "key long, node long, hub long, linked boolean"), "group-stars")
        pairs = pairs.union(in_parts(stars, "key", F.lit(1 / group_limit)).select("part", "node"))
    links = (
        pairs.join(signatures, "node").repartition("key").sortWithinPartitions("key", "node")
        .mapInArrow(_candidate_links(threshold), "a long, b long")
    )
    if stars is not None:
        links = links.union(stars.where("linked and node != hub").select("node", "hub"))
    clusters = connected_components(links).withColumnRenamed("component", "cluster")

    # Full sets are needed of one document per clustered set only; a filter of fixed size spares the others the work.
    chosen = staged(clusters.join(sets.select("node", "first_id"), "node"), "clusters")
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    slots = chosen.select(slot("first_id").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    full = docs.where("doc_id is not null").select("doc_id", "text", slot("doc_id").alias("slot")).mapInArrow(
        _wanted_sets(slots), f"doc_id {kind}, node long, shingles binary")
    members = staged(chosen.join(full.withColumnRenamed("doc_id", "first_id"), ["first_id", "node"]).select("cluster", "node", "shingles"), "cluster-sets")

    # All members meet their cluster's hub.  A member at distance d from the hub can link only to members at a distance
    # of at least d - (1 - threshold), so most of a large group of copies is settled here.
    # Written first, so that the join can split a cluster that holds a large share of all documents.
    hubs = staged(members.where("node = cluster").select("cluster", F.col("shingles").alias("hub_shingles")).dropDuplicates(["cluster"]), "hubs")
    judged = staged(members.join(hubs, "cluster").select("cluster", "node", "shingles", "hub_shingles").mapInArrow(
        _against_hub(percent), "cluster long, node long, shingles binary, linked boolean, distance double"), "hub-links")
    # What the hub leaves open is compared in parts, so that no task holds a whole cluster.
    near = (F.min(F.when(~F.col("linked"), F.col("distance"))) - (1 - threshold) - 1e-9).alias("near")
    share = F.greatest(F.lit(1 / group_limit), F.octet_length("shingles") / PART_BYTES)
    joined = connected_components(
        in_parts(judged, "cluster", share, near).where("distance >= near").select("part", "cluster", "node", "shingles", "linked")
        .repartition("part").sortWithinPartitions("part", "node").mapInArrow(_exact_links(percent), "a long, b long"))
    # A hub is the smallest node of its cluster, so it names what is joined to it.
    labels = judged.where("linked").select("node", F.col("cluster").alias("label")).union(joined).distinct()
    labelled = sets.select("node", "first_id").join(labels, "node")
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("smallest"))
    component = staged(labelled.join(smallest, "label").select("node", "smallest").union(
        sets.join(labels, "node", "left_anti").select("node", "first_id")), "components")
    return signed.select("doc_id", "n_shingles", "node").join(component, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
