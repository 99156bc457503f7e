"""Token ids of a corpus in shard files, one compressed file each, that can be searched without decoding them.

A shard holds the ids of consecutive documents as a wavelet matrix, with the documents' ids and ends.  It is one row of
a Parquet file of its own, so Spark's committer publishes whole shards only and any task can read any of them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketplane.llm.ordering import with_start
from marketplane.session import staged
from marketplane.llm.wavelet import Plane, WaveletMatrix
from marketplane.llm.words import RunEncoder, WordEncoder

# Characters of text encoded at a time.
STRETCH = 1 << 22
# Part and number give a shard's place in the order of documents.
SHARD = "part int, number int, size long, doc_ids array<{id}>, ends array<long>, planes array<struct<zeros:long,bits:binary,ones:binary>>"
# Tokenizers that work on lower-case runs of letters, single digits and runs of marks prepare texts in this way.
RUNS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> tuple[Callable[[list[str]], list[np.ndarray]], int]:
    """The function that encodes texts without added tokens, and the size of the vocabulary, from a tokenizer's JSON."""
    # Every Spark task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made, known = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    encode = lambda texts: [e.ids for e in made.encode_batch_fast(texts, add_special_tokens=False)]
    if encode([" "])[0]:
        # Spaces count, so words can't be encoded on their own.
        return lambda texts: [np.array(ids, np.uint32) for ids in encode(texts)], made.get_vocab_size()
    if any(known[k] != v for k, v in RUNS.items()) or not all("<" in t["content"] for t in known["added_tokens"]):
        return WordEncoder(encode), made.get_vocab_size()
    model = Tokenizer.from_str(json.dumps(known | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
    return RunEncoder(encode, model), made.get_vocab_size()


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int, shard_tokens: int = 1 << 22) -> None:
    """Encode every text and write shards in ascending order of ``doc_id`` to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer's JSON file, and ``end`` the id put after every document.  A shard is
    closed once it holds ``shard_tokens`` ids; a document is never cut.  A null text is empty and leaves just the end id.
    Null ids come first; rows with equal ids all stay, ordered by a hash of the text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select(
        F.spark_partition_id().alias("part"), "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, n_ids = encoder(tokenizer)
        depth = max(n_ids - 1, end, 1).bit_length()
        doc_ids, ids, size, number = [], [], 0, 0
        for part, kind, names, texts in _some(batches):
            for doc_id, own in zip(names, encode(texts)):
                doc_ids.append(doc_id)
                ids.append(np.append(own, np.uint32(end)))
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield _shard(part, number, kind, doc_ids, ids, depth)
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield _shard(part, number, kind, doc_ids, ids, depth)

    shards = rows.mapInArrow(run, SHARD.format(id=docs.schema["doc_id"].dataType.simpleString()))
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _some(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.DataType, list, list[str]]]:
    """Part, type of ids, ids and texts of some documents, about as much text at a time as ``STRETCH`` says."""
    part, kind, names, texts, size = 0, pa.null(), [], [], 0
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for part, doc_id, text in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
            names.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= STRETCH:
                yield part, kind, names, texts
                names, texts, size = [], [], 0
    if names:
        yield part, kind, names, texts


def _shard(part: int, number: int, kind: pa.DataType, doc_ids: list, ids: list[np.ndarray], depth: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(ids), depth)
    planes = [{"zeros": p.zeros, "bits": p.bits.tobytes(), "ones": p.ones.tobytes()} for p in matrix.planes]
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "size": pa.array([matrix.size], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(kind)), "ends": pa.array([np.cumsum([len(i) for i in ids])], pa.list_(pa.int64())),
        "planes": pa.array([planes], pa.list_(pa.struct([("zeros", pa.int64()), ("bits", pa.binary()), ("ones", pa.binary())])))})


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["size"], [Plane(p["zeros"], np.frombuffer(p["bits"], np.uint8), np.frombuffer(p["ones"], np.uint32)) for p in row["planes"]])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.DataType]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0], batch.schema.field("doc_ids").type.value_type


def _read(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    shards = spark.read.parquet(path)
    return shards, shards.schema["doc_ids"].dataType.elementType.simpleString()


def _with_shard_start(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``before``: the ids in all shards before a row's own."""
    sizes = with_start(shards.select("part", "number", "size"), F.col("size"), "earlier")
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "number", (F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("before"))
    return rows.join(staged(starts, "shard-starts"), ["part", "number"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids`` (little-endian 32-bit integers) per document."""
    shards, kind = _read(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, id_type in _shards(batches):
            ids, ends = _matrix(row).values().astype("<u4"), np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            for at in range(0, len(ends), 1024):
                some = slice(at, at + 1024)
                n = len(ends[some])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * n, pa.int32()), "number": pa.array([row["number"]] * n, pa.int32()),
                    "doc_id": pa.array(row["doc_ids"][some], id_type), "start": pa.array(starts[some]),
                    "n_tokens": pa.array(ends[some] - starts[some]),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary())})

    docs = shards.mapInArrow(run, f"part int, number int, doc_id {kind}, start long, n_tokens long, ids binary")
    return _with_shard_start(docs, shards).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def count_ids(spark: SparkSession, path: str, wanted: Sequence[int]) -> DataFrame:
    """``id`` and ``n``: how often each wanted id occurs, counted on the bit planes; 0 for ids that don't occur."""
    shards, _ = _read(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _shards(batches):
            matrix = _matrix(row)
            yield pa.RecordBatch.from_pydict({"id": pa.array(wanted, pa.int64()), "n": pa.array([matrix.count(i) for i in wanted], pa.int64())})

    return shards.select("size", "doc_ids", "planes").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def find_ids(spark: SparkSession, path: str, wanted: Sequence[int]) -> DataFrame:
    """``id``, ``doc_id`` and ``place`` (from 0 within the document) of every occurrence of the wanted ids."""
    shards, kind = _read(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, id_type in _shards(batches):
            matrix, ends, names = _matrix(row), np.array(row["ends"]), pa.array(row["doc_ids"], id_type)
            for i in wanted:
                places = matrix.find(i)
                doc = np.searchsorted(ends, places, "right")
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(np.full(len(doc), i, np.int64)), "doc_id": names.take(pa.array(doc)),
                    "place": pa.array(places - np.concatenate([[0], ends])[doc])})

    return shards.select("size", "doc_ids", "ends", "planes").mapInArrow(run, f"id long, doc_id {kind}, place long")
