"""How the tokens of two vocabularies correspond, text by text and over a whole corpus.

Every distinct text is tokenised once.  Places where tokens of both vocabularies end cut a text into groups, and the tokens
of a group are linked with each other.  No token reaches over the space before a word, so words are aligned on their own,
and a word that recurs in a block of texts is aligned once.  A block keeps a list of the id pairs it links and refers to
them by number, so the corpus-wide counts are looked up once per pair and block instead of once per token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sized
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketplane.session import staged
from marketplane.llm.words import Numbers, byte_of_letter, spread
from marketplane.operators.joins import left_join_skipping_nulls

# An id pair is the first vocabulary's id times PAIR plus the second's.
PAIR = 1 << 20
# Groups with more links than this are counted per distinct pair instead of being written out.
WIDE = 4096
# Characters of words aligned at a time.
STRETCH = 1 << 19
# How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts from this length on are left to the encoder that takes runs of any length.
SHORT = 10_000
# Where words are cut: before a space that follows anything but white space, and isn't all that is left.
CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)

MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


@dataclass
class Vocabulary:
    # Ids of many texts, each of which starts with a space.
    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    lengths: np.ndarray
    # The text of every id followed by a comma, and followed by the sign that closes a group's list.
    names: tuple[list[str], list[str]]

    @classmethod
    def of(cls, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], close: str) -> Vocabulary:
        names = [f"{i}," for i in range(len(tokens))], [f"{i}{close}" for i in range(len(tokens))]
        return cls(encode, tokens, np.array([len(t) for t in tokens], np.int64), names)

    def joins_words(self) -> bool:
        """Whether a token may go on over the space before a word."""
        return any(re.search(r"\S ", t.decode(errors="replace")) for t in self.tokens)


@lru_cache(maxsize=1)
def byte_level(tokenizer: str) -> Vocabulary:
    """From a byte-level tokenizer's JSON; the strings of special tokens are ordinary text."""
    # Every Spark task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made, letters, model = Tokenizer.from_str(tokenizer), byte_of_letter(), json.loads(tokenizer)
    made.encode_special_tokens = True
    tokens = [bytes(letters[c] for c in made.id_to_token(i) or "") for i in range(made.get_vocab_size())]
    slow = lambda text: made.encode_batch_fast([text], add_special_tokens=False)[0].ids
    special = {t["id"] for t in model["added_tokens"]}
    # Ids that follow the order of the merges serve as ranks, which is several times as fast for short texts.
    merged = [model["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        return Vocabulary.of(lambda texts: list(map(slow, texts)), tokens, "|")
    fast = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens) if i not in special}, special_tokens={})
    return Vocabulary.of(lambda texts: [fast.encode_ordinary(t) if len(t) < SHORT else slow(t) for t in texts], tokens, "|")


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Vocabulary:
    """From a SentencePiece model that puts a space before each text."""
    made = SentencePieceProcessor(model_proto=model)
    name = made.id_to_piece
    tokens = [bytes([int(name(i)[3:5], 16)]) if made.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(made.get_piece_size())]
    return Vocabulary.of(lambda texts: made.encode([t[1:] for t in texts], num_threads=1), tokens, ";")


def _ends(lists: Iterable[Sized]) -> np.ndarray:
    return np.cumsum([0, *map(len, lists)])


@dataclass
class Links:
    """What words link: measures and groups (written out) of each, and its id pairs with their number of links.

    The pairs of word ``k`` are those from ``first[k]`` up to ``first[k + 1]``.
    """
    sound: np.ndarray
    measures: np.ndarray
    groups: list[str]
    first: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align_words(words: list[str], a: Vocabulary, b: Vocabulary) -> Links:
    """Link the tokens of every word; a word that one of the vocabularies doesn't reproduce is not ``sound`` and has none."""
    lists_a, lists_b, sound = a.encode(words), b.encode(words), np.ones(len(words), bool)
    read = lambda side, lists: b"".join([side.tokens[i] for ids in lists for i in ids])
    if not read(a, lists_a) == read(b, lists_b) == "".join(words).encode():
        for k, word in enumerate(words):
            if not read(a, lists_a[k : k + 1]) == read(b, lists_b[k : k + 1]) == word.encode():
                lists_a[k], lists_b[k], sound[k] = [], [], False
    ids_a, ids_b = (np.array([i for ids in lists for i in ids], np.int64) for lists in (lists_a, lists_b))
    last_a, last_b = _ends(lists_a), _ends(lists_b)
    # All words form one run of bytes here: every word ends at a common end, so no group reaches into the next word.
    at_a, at_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    cuts = np.intersect1d(at_a, at_b, assume_unique=True)
    end_a, end_b = np.searchsorted(at_a, cuts) + 1, np.searchsorted(at_b, cuts) + 1
    start_a, start_b = np.concatenate([[0], end_a])[:-1], np.concatenate([[0], end_b])[:-1]
    size_a, size_b = end_a - start_a, end_b - start_b
    links = size_a * size_b
    last_group = np.searchsorted(end_a, last_a, "right")
    word_of = np.repeat(np.arange(len(words)), np.diff(last_group))

    group_a, group_b = np.repeat(np.arange(len(cuts)), size_a), np.repeat(np.arange(len(cuts)), size_b)
    names = np.empty(len(ids_a) + len(ids_b), object)
    for ids, group, end, before, sides in ((ids_a, group_a, end_a, start_b, a.names), (ids_b, group_b, end_b, end_a, b.names)):
        place = np.arange(len(ids))
        closing = place + 1 == end[group]
        names[place + before[group]] = [sides[c][i] for c, i in zip(closing.tolist(), ids.tolist())]
    last = (last_a + last_b).tolist()
    groups = ["".join(names[s:e])[:-1] for s, e in zip(last, last[1:])]

    # Each token of the first side meets all of the second side in its group.
    narrow = links <= WIDE
    met = np.where(narrow, size_b, 0)[group_a]
    first = np.cumsum(met) - met
    other = np.arange(int(met.sum())) - np.repeat(first - start_b[group_a], met)
    owner, pair, times = [np.repeat(word_of[group_a], met)], [np.repeat(ids_a, met) * PAIR + ids_b[other]], [np.ones(len(other), np.int64)]
    for g in np.flatnonzero(~narrow):
        (some_a, n_a), (some_b, n_b) = (np.unique(ids[s[g] : e[g]], return_counts=True) for ids, s, e in ((ids_a, start_a, end_a), (ids_b, start_b, end_b)))
        pair.append((some_a[:, None] * PAIR + some_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        owner.append(np.full(len(pair[-1]), word_of[g]))
    owner, pair, times = map(np.concatenate, (owner, pair, times))
    order = np.lexsort((pair, owner))
    owner, pair, times = owner[order], pair[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(pair) != 0)])[: len(pair)])
    times = np.add.reduceat(times, new) if len(new) else times
    sums = np.concatenate([[0], np.cumsum(links)])[last_group]
    measures = np.stack([np.diff(last_a), np.diff(last_b), np.diff(last_group), np.diff(sums)])
    return Links(sound, measures, groups, np.searchsorted(owner[new], np.arange(len(words) + 1)), pair[new], times)


def _stretches(words: Iterable[str]) -> Iterator[list[str]]:
    some, size = [], 0
    for word in words:
        some.append(word)
        size += len(word)
        if size >= STRETCH:
            yield some
            some, size = [], 0
    if some:
        yield some


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _list(values: np.ndarray | list) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _block(keys: list[bytes], copies: list[int], texts: list[np.ndarray], words: Iterable[str], a: Vocabulary, b: Vocabulary) -> pa.RecordBatch:
    """One row for texts given as numbers of words."""
    parts = [align_words(some, a, b) for some in _stretches(words)]
    sound, pair, times = (np.concatenate([getattr(p, name) for p in parts]) for name in ("sound", "pair", "times"))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))])
    measures, groups = np.concatenate([p.measures for p in parts], 1), [g for p in parts for g in p.groups]
    # One word that isn't reproduced leaves its whole text without tokens.
    texts = [t if sound[t].all() else t[:0] for t in texts]
    bounds, word = _ends(texts), np.concatenate(texts)
    digests = [hashlib.sha256(";".join([groups[i] for i in t.tolist()]).encode()).hexdigest() if len(t) else "" for t in texts]

    pairs, link = np.unique(pair, return_inverse=True)
    # Count a pair once per text, however many of the text's words link it.
    text, own = np.divmod(_distinct(np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(sound) + word), len(sound))
    place, entry = spread(first, own)
    text, linked = np.divmod(_distinct(text[entry] * max(len(pairs), 1) + link[place]), max(len(pairs), 1))
    weights = np.zeros(len(pairs), np.int64)
    np.add.at(weights, linked, np.array(copies, np.int64)[text])
    return pa.RecordBatch.from_pydict({
        "key": _list(keys), "copies": _list(np.array(copies, np.int64)),
        **{name: _list(_sums(values[word], bounds)) for name, values in zip(("n_a", "n_b", "n_groups", "n_links"), measures)},
        "groups_sha256": _list(digests), "pairs": _list(pairs), "weights": _list(weights), "bounds": _list(bounds), "first": _list(first),
        # Most numbers are small, so packing lowers what the later join shuffles.
        **{name: pa.array([zlib.compress(values.tobytes(), 1)]) for name, values in (
            ("word", word.astype(np.int32)), ("link", link.astype(np.int32)), ("times", times))}})


def _blocks(texts: DataFrame, tokenizer: str, model: bytes, block_size: int) -> DataFrame:
    """One row per block of texts: their measures, the pairs they link, the words of every text, and the links of every word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(tokenizer), pieces(model)
        whole = a.joins_words() or b.joins_words()
        keys, copies, held, size, number = [], [], [], 0, Numbers()
        for batch in batches:
            for key, text, n in zip(batch["key"], batch["text"], batch["copies"]):
                text = " " + text.as_py()
                words = [text] if whole else CUT.split(text)
                keys.append(key.as_py())
                copies.append(n.as_py())
                held.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                size += len(text)
                if size >= block_size:
                    yield _block(keys, copies, held, number, a, b)
                    keys, copies, held, size, number = [], [], [], 0, Numbers()
        if keys:
            yield _block(keys, copies, held, number, a, b)

    lists = ", ".join(f"{name} array<{kind}>" for name, kind in (c.split() for c in f"key binary, copies long, {MEASURES}".split(", ")))
    made = texts.mapInArrow(run, f"{lists}, pairs array<long>, weights array<long>, bounds array<long>, first array<long>, "
                                 "word binary, link binary, times binary")
    return staged(made.withColumn("block", F.monotonically_increasing_id()), "aligned")


def _measured(blocks: DataFrame) -> DataFrame:
    """One row per text, from blocks with the column ``found``: count and rank of each of their pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                out = {name: batch[name][k].values for name in batch.schema.names if name not in ("word", "link", "times")}
                word, link, times = (np.frombuffer(zlib.decompress(batch[name][k].as_py()), kind) for name, kind in (("word", np.int32), ("link", np.int32), ("times", np.int64)))
                found, bounds, first = out.pop("found"), out.pop("bounds").to_numpy(), out.pop("first").to_numpy()
                for name, field in (("count_sum", "n"), ("n_best", "best")):
                    values = found.field(field).to_numpy(zero_copy_only=False) if found is not None else np.zeros(0, np.int64)
                    out[name] = pa.array(_sums(_sums(values[link] * times, first)[word], bounds))
                yield pa.RecordBatch.from_pydict(out)

    names = [c.split()[0] for c in MEASURES.split(", ")]
    return blocks.select("key", "copies", *names, "bounds", "first", "word", "link", "times", "found").mapInArrow(
        run, f"key binary, copies long, {MEASURES}, count_sum long, n_best long")


def align_vocabularies(docs: DataFrame, tokenizer: str, model: bytes, block_size: int = 1 << 21) -> DataFrame:
    """Per document: tokens of both vocabularies, groups, links, and how common its links are in the corpus.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file and ``model`` that of a SentencePiece model.
    ``block_size`` is how many characters of text one task holds at a time, apart from longer texts.
    Returned are ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose id pair occurs in at least
    as many documents as any other pair with the same first id), ``count_sum`` (documents per pair, summed over links) and
    ``groups_sha256`` (digest of the groups' ids, written ``a1,a2|b1;a3|b2,b3``).  Texts that are null, empty or not
    reproduced byte by byte by both vocabularies have no tokens: zeros and an empty digest.  Repeated rows all stay.
    """
    known = F.when(F.col("text") != "", F.unhex(F.sha2("text", 256)))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("key", known)
    blocks = _blocks(texts, tokenizer, model, block_size)

    counts = staged(blocks.select(F.explode(F.arrays_zip("pairs", "weights")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(
        F.sum("p.weights").alias("n")).withColumn("a", F.expr(f"pair div {PAIR}")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    ranked = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    found = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(ranked, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("at", "n", "best"))).alias("found"))
    measured = staged(_measured(blocks.join(found, "block", "left")), "measured")

    # Texts that make up over a thousandth of the documents are fewer than a thousand, so every task can hold them.
    documents = measured.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") * 1000 > documents
    hot, rare = measured.where(frequent).drop("copies"), measured.where(~frequent).drop("copies")
    rows = docs.select("doc_id", known.alias("own"))
    others = rows.join(F.broadcast(hot.select("key")), F.col("own") == F.col("key"), "left_anti")
    joined = rows.join(F.broadcast(hot), F.col("own") == F.col("key")).union(left_join_skipping_nulls(others, rare, F.col("own"), "key"))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return joined.select("doc_id", *map(number, ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]),
                         F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
