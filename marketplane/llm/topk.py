"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and kept in blocks of rows.  A block stores, for every component and every bit of
its value, one bitmap over its rows.  A query adds the slices of all components, shifted by the bits of its own
components, with carry-save bitmap arithmetic.  The top rows are then read off from the most significant slice of the
sum downward, and rows that tie at the boundary are taken by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketplane.session import staged

INDEX_SCHEMA = "block long, size int, dims int, ids binary, rows binary, low binary, bits int, slices binary"
HIT_SCHEMA = "query long, query_id long, vec_id long, row long, score long"


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``values`` = floor(scale * component) for every usable vector.

    Rows with a null id, a null or empty vector, or a null or non-finite component are left out.
    """
    x = F.transform(vector_column, lambda v: v.cast("double"))
    good = F.forall(vector_column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & good).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("values"))


def build_block(key: tuple, table: pa.Table) -> pa.Table:
    """The bit slices of one block of rows, with its rows in order of id."""
    table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    ids, rows = table["vec_id"].to_numpy(), table["row"].to_numpy()
    values = table["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    low = values.min(axis=0)
    above = (values - low).T  # dims x rows, not negative
    bits = max(1, int(above.max()).bit_length())
    width = -(-len(ids) // 64) * 64
    slices = np.zeros((above.shape[0], bits, width // 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((above >> b) & 1, axis=1, bitorder="little")
        slices[:, b, : packed.shape[1]] = packed
    return pa.table({
        "block": pa.array([key[0].as_py()], pa.int64()), "size": pa.array([len(ids)], pa.int32()),
        "dims": pa.array([len(low)], pa.int32()), "ids": [ids.tobytes()], "rows": [rows.tobytes()],
        "low": [low.tobytes()], "bits": pa.array([bits], pa.int32()), "slices": [slices.tobytes()],
    })


def add_bitmaps(levels: list[np.ndarray]) -> np.ndarray:
    """Sum bitmaps row by row: ``levels[w]`` holds bitmaps that count 2**w each.  Returns the slices of the sum."""
    out, w = [], 0
    levels = list(levels)
    while w < len(levels):
        column = levels[w]
        carries = []
        while len(column) > 1:
            if len(column) == 2:
                carries.append(column[:1] & column[1:])
                column = column[:1] ^ column[1:]
                break
            k = len(column) // 3
            a, b, c = column[:k], column[k : 2 * k], column[2 * k : 3 * k]
            either = a ^ b
            carries.append((a & b) | (either & c))
            column = np.concatenate([either ^ c, column[3 * k :]])
        if carries:
            if w + 1 == len(levels):
                levels.append(np.zeros((0, column.shape[1]), np.uint64))
            levels[w + 1] = np.concatenate([levels[w + 1], *carries])
        out.append(column[0] if len(column) else np.zeros(levels[w].shape[1], np.uint64))
        w += 1
    return np.stack(out)


def top_rows(total: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest sums among the ``allowed`` rows; ties go to the lower positions."""
    sure, tied = np.zeros_like(allowed), allowed
    for piece in total[::-1]:
        reached = sure | (tied & piece)
        if int(np.bitwise_count(reached).sum()) > k:
            tied = tied & piece
        else:
            sure, tied = reached, tied & ~piece
    unpack = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    found = unpack(sure)
    return np.concatenate([found, unpack(tied)[: k - len(found)]])


def search_block(query: np.ndarray, own: int, slices: np.ndarray, low: np.ndarray, size: int, k: int):
    """Positions and scores of the block's best rows for one query; ``own`` is a position to skip or -1."""
    dims, bits, width = slices.shape
    weight = np.abs(query)
    flip = query < 0
    levels: list[list] = [[] for _ in range(int(weight.max()).bit_length() + bits)]
    for shift in range(int(weight.max()).bit_length()):
        used = np.flatnonzero((weight >> shift) & 1)
        for b in range(bits):
            part = slices[used, b]
            # A negative component counts what its value lacks to the largest one: the complement of each slice.
            part[flip[used]] ^= np.uint64(0xFFFFFFFFFFFFFFFF)
            levels[shift + b].append(part)
    total = add_bitmaps([np.concatenate(x) if x else np.zeros((0, width), np.uint64) for x in levels] or [np.zeros((1, width), np.uint64)])
    allowed = np.zeros(width * 64, np.uint8)
    allowed[:size] = 1
    if own >= 0:
        allowed[own] = 0
    best = top_rows(total, np.packbits(allowed, bitorder="little").view(np.uint64), k)
    word, bit = best // 64, (best % 64).astype(np.uint64)
    sums = sum((((total[w][word] >> bit) & np.uint64(1)).astype(np.int64) << w for w in range(len(total))), np.zeros(len(best), np.int64))
    return best, sums + int((query * low).sum()) - int(weight[flip].sum()) * ((1 << bits) - 1)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                get = lambda name: batch[name][at].as_py()
                dims, bits, size = get("dims"), get("bits"), get("size")
                ids, rows, low = (np.frombuffer(get(x), np.int64) for x in ("ids", "rows", "low"))
                slices = np.frombuffer(get("slices"), np.uint64).reshape(dims, bits, -1)
                asked = batch["asked"][at].values
                numbers, query_ids = asked.field("row").to_numpy(), asked.field("vec_id").to_numpy()
                values = asked.field("values").flatten().to_numpy().reshape(-1, dims)
                place = {r: i for i, r in enumerate(rows.tolist())}
                out = []
                for number, query_id, query in zip(numbers.tolist(), query_ids.tolist(), values):
                    best, scores = search_block(query, place.get(number, -1), slices, low, size, k)
                    out.append((np.full(len(best), number), np.full(len(best), query_id), ids[best], rows[best], scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 ["query", "query_id", "vec_id", "row", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
          vector_column: str = "embedding", block_rows: int = 16384, batch_queries: int = 256) -> DataFrame:
    """For every usable row for which ``is_query`` (over ``vec_id``) holds, its k best other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the quantised vectors; ties
    go to the smaller id.  With fewer than k other rows all are returned.  Vectors meet only vectors of the same
    length.  Every row is a row of its own, so a repeated row finds its copies.
    """
    # Row numbers are stored, so that the index and the queries read the same ones however the files are split.
    rows = staged(quantised(vectors, id_column, vector_column, scale).withColumn("row", F.monotonically_increasing_id()), "vectors").select(
        "vec_id", "values", F.size("values").alias("dims"), "row")
    blocks = -(-rows.count() // block_rows) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)) + F.col("dims").cast("long") * blocks)
    index = staged(dealt.select("block", "row", "vec_id", "values").groupBy("block").applyInArrow(build_block, INDEX_SCHEMA), "slices")
    asked = (
        rows.where(is_query).withColumn("batch", F.pmod(F.xxhash64("row", F.lit(1)), F.ceil(F.lit(rows.where(is_query).count() / batch_queries))))
        .groupBy("dims", "batch").agg(F.collect_list(F.struct("row", "vec_id", "values")).alias("asked"))
        .select("batch", "asked", F.explode(F.sequence(F.col("dims").cast("long") * blocks, (F.col("dims") + 1).cast("long") * blocks - 1)).alias("block"))
    )
    met = asked.join(index, "block").repartition("block", "batch")
    hits = met.select("asked", "size", "dims", "ids", "rows", "low", "bits", "slices").mapInArrow(_search(k), HIT_SCHEMA)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
