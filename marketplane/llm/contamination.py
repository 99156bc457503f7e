"""Find benchmark passages in documents.

A benchmark item is cut into windows of consecutive words, and a window into shingles.  A document can hold a window
only if it holds the window's rarest shingle, so that one alone is joined (the prefix a full containment needs).
Length and position then rule out documents whose run of known shingles is too short around it, and the rest is
confirmed shingle by shingle over the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketplane.llm import text as tx
from marketplane.session import staged

# ASCII other than digits and letters separates words.
WORDS = tx.word_table(bytes(b for b in range(128) if not chr(b).isalnum()))
SHINGLE_WORDS = 5
# The filter sent to all tasks has 16 to 32 bits for each shingle of the benchmark, but at most 32 MB.  A fuller filter lets
# more shingles through to the join, which decides.
LEAST_FILTER_BITS = 1 << 22
MOST_FILTER_BITS = 1 << 28
# Spark's bitmap aggregate covers this many bits.
BITMAP_BITS = 1 << 15


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, lengths, shingles = [], [], []
            for row, stop, data, offsets in tx.pieces(batch["text"]):
                codes, bounds = tx.word_hashes(data, offsets, WORDS)
                for i in range(row, stop):
                    own = codes[bounds[i - row] : bounds[i - row + 1]]
                    size, span = min(SHINGLE_WORDS, len(own)), min(window, len(own))
                    if not size:
                        continue
                    known = tx.shingle_hashes(own, size).view(np.int64)
                    for at in range(len(own) - span + 1):
                        items.append(batch["item"][i].as_py())
                        lengths.append(span)
                        shingles.append(known[at : at + span - size + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(lengths, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))],
                ["item", "n", "shingles"])
    return run


def _shingle_filter(shingles: DataFrame) -> np.ndarray:
    """A bit for every possible low part of a hash, set where ``shingles`` holds one; eight bits to a byte."""
    wanted = 16 * shingles.agg(F.approx_count_distinct("shingle")).first()[0]
    bits = min(max(1 << wanted.bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)
    slot = F.col("shingle").bitwiseAND(bits - 1)
    parts = shingles.groupBy(F.shiftright(slot, BITMAP_BITS.bit_length() - 1).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(BITMAP_BITS - 1)).alias("bitmap"))
    known = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, bitmap in parts.collect():
        known[part] = np.frombuffer(bitmap, np.uint8)
    return known.ravel()


def _known_runs(known: np.ndarray, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs = [], []
            for row, stop, data, offsets in tx.pieces(batch["text"]):
                codes, bounds = tx.word_hashes(data, offsets, WORDS)
                counts += np.diff(bounds).tolist()
                found: list[list] = [[] for _ in range(stop - row)]
                for size in lengths:
                    shingles = tx.shingle_hashes(codes, size)
                    slot = shingles & np.uint64(8 * len(known) - 1)
                    hit = np.flatnonzero(known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    doc = np.searchsorted(bounds, hit, "right") - 1
                    inside = hit + size <= bounds[doc + 1]
                    hit, doc = hit[inside], doc[inside]
                    cuts = np.flatnonzero((np.diff(hit) != 1) | (np.diff(doc) != 0)) + 1
                    for part, owner in zip(np.split(hit, cuts), doc[np.concatenate([[0], cuts])] if len(hit) else []):
                        found[owner].append({"size": size, "start": int(part[0] - bounds[owner]), "shingles": shingles[part].view(np.int64)})
                runs += found
            kind = pa.list_(pa.struct([("size", pa.int32()), ("start", pa.int32()), ("shingles", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(runs, kind)], ["doc_id", "n_words", "runs"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids of items found) and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, A-Z folded.  A window is ``window`` consecutive words of
    an item, or the whole item if it has fewer.  A word of a document is hit when it lies in an occurrence of a window;
    the document is contaminated when at least ``share`` of its words are hit.  Null and empty texts have no words;
    items without words or without an id are ignored.  Equal rows are judged each for itself.
    """
    windows = staged(
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null")
        .mapInArrow(_item_windows(window), "item string, n int, shingles array<long>").distinct(), "windows")
    sized = windows.select(F.explode("shingles").alias("shingle"), F.least("n", F.lit(SHINGLE_WORDS)).alias("size"))
    lengths = sorted(r[0] for r in sized.select("size").distinct().collect())
    seen = staged(
        docs.select("doc_id", "text").mapInArrow(
            _known_runs(_shingle_filter(sized), lengths),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<size:int,start:int,shingles:array<long>>>")
        .withColumn("row", F.monotonically_increasing_id()), "shingle-runs").select(
            "row", "doc_id", "n_words", "runs")
    runs = seen.select("row", F.inline("runs"))
    counts = runs.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    rarest = (
        windows.select("item", "n", "shingles", F.posexplode("shingles").alias("at", "shingle"))
        .join(counts, "shingle", "left")
        .groupBy("item", "n", "shingles").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "at")).alias("first"))
        .where("first.count > 0")
        .select("item", "n", F.col("shingles").alias("wanted"), "first.shingle", "first.at")
    )
    # Around each shingle as much of its run as the longest window can need.
    reach = window - 1
    spots = runs.select("row", "start", F.size("shingles").alias("length"), "shingles", F.posexplode("shingles").alias("place", "shingle")).select(
        "row", "shingle", (F.col("start") + F.col("place")).alias("word"), F.least("place", F.lit(reach)).alias("left"),
        F.slice("shingles", F.greatest(F.col("place") - reach, F.lit(0)) + 1, 2 * reach + 1).alias("near"))
    fits = (F.col("left") >= F.col("at")) & (F.col("left") - F.col("at") + F.size("wanted") <= F.size("near"))
    same = F.slice("near", F.greatest(F.col("left") - F.col("at"), F.lit(0)) + 1, F.size("wanted")) == F.col("wanted")
    hits = spots.join(rarest, "shingle").where(fits & same).select(
        "row", "item", (F.col("word") - F.col("at")).alias("start"), (F.col("word") - F.col("at") + F.col("n")).alias("end"))
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), zero,
        lambda a, s: F.struct((a["words"] + F.greatest(s["end"] - F.greatest(s["start"], a["reach"]), F.lit(0))).alias("words"),
                              F.greatest(a["reach"], s["end"]).alias("reach")),
        lambda a: a["words"])
    found = hits.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return seen.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(10,6)")))
