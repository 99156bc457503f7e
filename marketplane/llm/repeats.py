"""Remove long passages that occur more than once in a corpus, within a document or across documents.

Windows of a fixed number of bytes are compared.  Each window is assigned to its least gram (by hash), so equal windows
always have equal grams; most text has unique ones and is done.  Stretches of windows whose whole text recurs are
repeated as they stand.  What is left, mostly the edges of passages, is sorted as suffixes next to the stretches that
share its gram, and neighbours with a long enough common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.llm import text as tx
from marketplane.llm.grouped import whole_groups
from marketplane.session import staged
from marketplane.llm.suffixes import END, smaller_than_next, sort_suffixes

FILTER_BITS = 1 << 22


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of one row that share their least gram.

    Returns per run: row, hash of the gram, hash of all the text that the windows cover, first and last window.
    """
    starts = np.arange(len(data) - length + 1)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    prefix = tx.prefix_hashes(data)
    places = max(24, len(data).bit_length())
    at = np.arange(len(data) - gram + 1)
    hashes = tx.run_hashes(prefix, at, at + gram)
    least = sliding_minimum((hashes >> np.uint64(places) << np.uint64(places)) | at.astype(np.uint64), length - gram + 1)
    least = (least & np.uint64((1 << places) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(starts)]
    inside = starts + length <= offsets[row + 1]
    starts, row, least = starts[inside], row[inside], least[inside]
    if not len(starts):
        return row, hashes[:0], hashes[:0], starts, starts
    first = np.concatenate([[0], np.flatnonzero((np.diff(least) != 0) | (np.diff(row) != 0)) + 1])
    last = np.append(first[1:], len(starts)) - 1
    whole = tx.run_hashes(prefix, starts[first], starts[last] + length)
    return (row[first], hashes[least[first]], tx.mix(whole + (least[first] - starts[first]).astype(np.uint64)),
            starts[first] - offsets[row[first]], starts[last] - offsets[row[first]])


def _stretches(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row"].to_numpy()
            for at, stop, data, offsets in tx.pieces(batch["text"]):
                row, anchor, whole, first, last = stretches(data, offsets, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at:stop][row]), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["row", "anchor", "whole", "first", "last"])
    return run


def _slot(row: Column) -> Column:
    return F.pmod(F.xxhash64(row), F.lit(FILTER_BITS))


def _slots(rows: DataFrame) -> np.ndarray:
    """Which of a fixed number of slots the rows fall into; small enough to send to all tasks at any scale."""
    return np.packbits(np.bincount(rows.select(_slot(F.col("row")).alias("slot")).distinct().toArrow()["slot"].to_numpy(), minlength=FILTER_BITS).astype(bool))


def _only(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(slots).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(wanted[batch["slot"].to_numpy()])).select(["row", "text"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, parts in zip(batch["text"], batch["row"].to_pylist(), batch["parts"].to_pylist()):
                data = text.as_buffer()
                view = memoryview(data)
                for at in range(0, len(parts), 4096):
                    some = parts[at : at + 4096]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p["anchor"] for p in some], pa.int64()), pa.array([p["whole"] for p in some], pa.int64()),
                         pa.array([row] * len(some), pa.int64()), pa.array([p["first"] for p in some], pa.int32()),
                         pa.array([bytes(view[p["first"] : p["last"] + length]) for p in some], pa.binary())],
                        ["anchor", "whole", "row", "first", "bytes"])
    return run


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place of every window of ``length`` bytes that occurs twice or more in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8)
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    number = np.repeat(np.arange(len(texts)), sizes + 1)
    place = np.arange(len(data)) - begin[number]
    window = place + length <= sizes[number]
    # Induction reaches the last windows from the next suffix that is smaller than its successor.
    turns = np.append(np.flatnonzero(smaller_than_next(data)), len(data) - 1)
    ends = np.flatnonzero(window[:-1] & ~window[1:])
    reach = np.zeros(len(data) + 1, np.int64)
    np.add.at(reach, ends, 1)
    np.add.at(reach, turns[np.searchsorted(turns, ends)] + 1, -1)
    order = sort_suffixes(data, window | (np.cumsum(reach[:-1]) > 0), length)
    order = order[window[order]]
    prefix = tx.prefix_hashes(data)
    code = tx.run_hashes(prefix, order, order + length)
    same = code[1:] == code[:-1]  # the common prefix of neighbours reaches the length
    found = np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) else order
    return number[found], place[found]


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "anchor"):
            # A row that occurs twice in the input brings its stretch twice; once is enough, its copies are known.
            keys = np.stack([table["anchor"].to_numpy(), table["whole"].to_numpy()])
            keep = np.sort(np.unique(keys, axis=1, return_index=True)[1])
            table = table.take(pa.array(keep))
            number, place = repeated_windows(table["bytes"].to_pylist(), length)
            if not len(number):
                continue
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(place) != 1)) + 1
            head, tail = np.concatenate([[0], cuts]), np.append(cuts, len(number)) - 1
            rows, first = table["row"].to_numpy()[number[head]], table["first"].to_numpy()[number[head]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array((first + place[head]).astype(np.int32)), pa.array((first + place[tail]).astype(np.int32))],
                ["row", "first", "last"])
    return run


def _window_codes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, text in zip(batch["row"].to_pylist(), batch["first"].to_pylist(), batch["bytes"].to_pylist()):
                at = np.arange(len(text) - length + 1)
                codes = tx.run_hashes(tx.prefix_hashes(np.frombuffer(text, np.uint8)), at, at + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row)), pa.array((first + at).astype(np.int32)), pa.array(codes.view(np.int64))], ["row", "first", "code"])
    return run


def find_repeats(docs: DataFrame, length: int, gram: int, group_limit: int) -> DataFrame:
    """``row`` and ``windows`` (array of ``first`` and ``last``): where windows start that also start elsewhere."""
    cut = staged(docs.where(F.octet_length("text") >= length).mapInArrow(
        _stretches(length, gram), "row long, anchor long, whole long, first int, last int"), "stretches")
    # Written first: a join of two plain tables can split a gram that a large share of all documents has.
    anchors = staged(
        cut.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("open")).where("n > 1").select("anchor", "open"), "shared-grams")
    met = staged(cut.join(anchors, "anchor"), "shared-stretches")
    kinds = staged(
        met.where("open").groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")), "stretch-kinds")
    wanted = kinds.select("one.row", "one.first", "one.last", "anchor", "whole")
    some = docs.select("row", "text", _slot(F.col("row")).alias("slot")).mapInArrow(_only(_slots(wanted)), "row long, text string")
    texts = staged(
        some.join(wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "whole", "first", "last")).alias("parts")), "row")
        .select("row", "text", "parts").mapInArrow(_cut(length), "anchor long, whole long, row long, first int, bytes binary"), "stretch-texts")
    # A gram that very many different stretches share has its windows compared by digest, spread over all tasks.
    crowded = kinds.groupBy("anchor").count().where(F.col("count") > group_limit).select("anchor")
    sorted_out = (
        texts.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "row long, first int, last int"))
    codes = texts.join(crowded, "anchor").dropDuplicates(["anchor", "whole"]).select("row", "first", "bytes").mapInArrow(
        _window_codes(length), "row long, first int, code long")
    by_code = codes.join(codes.groupBy("code").count().where("count > 1").select("code"), "code").select("row", "first", F.col("first").alias("last"))
    again = met.where("open").join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("row", "first", "last")
    return (
        met.where("not open").select("row", "first", "last").union(again).union(sorted_out).union(by_code)
        .groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    )


def kept_bytes(text: bytes, windows: list[dict], length: int) -> tuple[bytes, int]:
    """The text without the bytes that the windows cover, and the number of runs removed."""
    parts, at, runs, end = [], 0, 0, -1
    for first, last in sorted((w["first"], w["last"]) for w in windows):
        if first > end:
            parts.append(text[at:first] if first > at else b"")
            runs += 1
        end = max(end, last + length)
        at = end
    return b"".join([*parts, text[at:]]), runs


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 128, group_limit: int = 20_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary).

    A byte goes when any string of ``length`` UTF-8 bytes around it also starts at another place, in the same document or
    another one; all copies go, judged on the input as it is.  A null text is empty.  Equal rows are documents of their
    own, so their texts repeat each other.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    windows = staged(find_repeats(known.select("row", "text"), length, gram, group_limit), "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                sizes, texts, runs = [], [], []
                for text, found in zip(some["text"], some["windows"].to_pylist()):
                    data = text.as_buffer().to_pybytes()
                    kept, n = kept_bytes(data, found or [], length)
                    sizes.append(len(data))
                    texts.append(kept)
                    runs.append(n)
                sizes = np.array(sizes, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(sizes), pa.array(sizes - np.array([len(t) for t in texts], np.int64)), pa.array(runs, pa.int64()), pa.array(texts, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return known.join(windows, "row", "left").select("doc_id", "text", "windows").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
