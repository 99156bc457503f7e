"""Count tokens per document, and keep the counts right under edits without encoding whole texts again.

A byte-pair vocabulary is applied within pre-tokens (words with their leading space, numbers, punctuation, white space),
so a text can be cut between any two of them.  Every document keeps a segment tree: leaves hold the length and token
count of a run of pre-tokens, inner nodes the sums below them.  An edit finds its leaves by descending the tree.  Only
those are encoded again, on to the next place where old and new cuts agree, and only the sums above them are renewed.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies with 50,256 ranks split text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF = 64
# A pre-token's end depends on at most two characters after it.
CONTEXT = 3

_one = regex.compile(PRE_TOKEN)
# Cut off from the word after it, white space would split in another way; such places are no cuts.
_bound = regex.compile(r"(?<=\s)(?=\S)")
_run = regex.compile(f"(?:{PRE_TOKEN}){{1,{LEAF}}}+(?:{_bound.pattern}(?:{PRE_TOKEN}))?")

TREE = "tree struct<chars:array<int>,tokens:array<int>>"
Counter = Callable[[str], int]


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> Counter:
    """The function that counts a text's tokens, from the contents of a rank file (``base64 rank`` per line)."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """Rows of characters and tokens; entry 1 is the root, and the children of entry k are 2k and 2k + 1."""
    size = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    tree = np.zeros((2, 2 * size), np.int32)
    tree[:, size : size + leaves.shape[1]] = leaves
    renew(tree, size, 2 * size - 1)
    return tree


def renew(tree: np.ndarray, low: int, high: int) -> None:
    """Renew the sums above the entries ``low`` to ``high`` of one level."""
    while low > 1:
        low, high = low // 2, high // 2
        tree[:, low : high + 1] = tree[:, 2 * low : 2 * high + 2 : 2] + tree[:, 2 * low + 1 : 2 * high + 2 : 2]


def leaf_at(chars: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds a character, and where the leaf starts; the nearest leaf for places outside the text."""
    node, start, size = 1, 0, len(chars) // 2
    position = min(position, int(chars[1]) - 1)
    while node < size:
        node *= 2
        if position - start >= chars[node]:
            start += int(chars[node])
            node += 1
    return node - size, start


def count_text(text: str, count: Counter) -> np.ndarray:
    runs = [m.group() for m in _run.finditer(text)]
    return build_tree(np.array([[len(r) for r in runs], [count(r) for r in runs]], np.int32).reshape(2, -1))


def tidy_edits(edits: list[dict] | None, length: int) -> list[tuple[int, int, str]]:
    """Edits in page order and inside the text; those that overlap become one with the first one's new text."""
    out: list[tuple[int, int, str]] = []
    usable = [e for e in edits or [] if e and e["start"] is not None and e["end"] is not None]
    for e in sorted(usable, key=lambda e: (e["start"], e["end"], e["text"] or "")):
        start = min(max(e["start"], 0), length)
        end = min(max(e["end"], start), length)
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end), out[-1][2])
        else:
            out.append((start, end, e["text"] or ""))
    return out


def edit_text(text: str, tree: np.ndarray, edits: list[tuple[int, int, str]], count: Counter) -> tuple[str, np.ndarray, int]:
    """The edited text, its tree, and how many characters were encoded for it."""
    if not edits:
        return text, tree, 0
    bounds = [0, *(p for start, end, _ in edits for p in (start, end)), len(text)]
    kept = [text[a:b] for a, b in zip(bounds[::2], bounds[1::2])]
    new = "".join(p for pair in zip(kept, [*(e[2] for e in edits), ""]) for p in pair)
    chars, size = tree[0], tree.shape[1] // 2
    changes, shift, k = [], 0, 0
    while k < len(edits):
        first, start = leaf_at(chars, edits[k][0] - CONTEXT)
        stop, end, position = first, start, start + shift
        cuts, found = [position], _one.finditer(new, position)
        while True:
            while k < len(edits) and (stop == first or edits[k][0] - CONTEXT < end):
                shift += len(edits[k][2]) - (edits[k][1] - edits[k][0])
                last, at = leaf_at(chars, edits[k][1])
                if last >= stop:
                    stop, end = last + 1, at + int(chars[size + last])
                k += 1
            while position < end + shift:
                position = next(found).end()
                if not _bound.match(new, position):
                    cuts.append(position)
            if cuts[-1] == end + shift:
                break
            # The next leaf can't stay as it is: what comes before reaches into it.
            end += int(chars[size + stop])
            stop += 1
        changes.append((first, stop, _leaves(new, cuts, stop - first, count)))
    encoded = sum(int(leaves[0].sum()) for _, _, leaves in changes)
    if all(leaves.shape[1] <= stop - first for first, stop, leaves in changes):
        tree = tree.copy()
        for first, stop, leaves in changes:
            tree[:, size + first : size + stop] = 0
            tree[:, size + first : size + first + leaves.shape[1]] = leaves
            renew(tree, size + first, size + stop - 1)
        return new, tree, encoded
    parts, done = [], 0
    for first, stop, leaves in changes:
        parts += [tree[:, size + done : size + first], leaves]
        done = stop
    joined = np.concatenate([*parts, tree[:, size + done :]], axis=1)
    return new, build_tree(joined[:, joined[0] > 0]), encoded


def _leaves(text: str, cuts: list[int], room: int, count: Counter) -> np.ndarray:
    """Leaves for the text between the first and last cut; up to twice as full as usual if they then fit the old places."""
    parts = len(cuts) - 1
    per = LEAF if parts > 2 * LEAF * room else max(LEAF, -(-parts // room))
    ends = [*cuts[:-1:per], cuts[-1]]
    return np.array([[b - a, count(text[a:b])] for a, b in zip(ends, ends[1:])], np.int32).reshape(-1, 2).T


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def _batch(ids: pa.Array, texts: list[str], trees: list[np.ndarray], more: dict[str, pa.Array]) -> pa.RecordBatch:
    tree = pa.StructArray.from_arrays([_lists([t[0] for t in trees]), _lists([t[1] for t in trees])], ["chars", "tokens"])
    total = pa.array([int(t[1, 1]) for t in trees], pa.int64())
    return pa.RecordBatch.from_pydict({"doc_id": ids, "text": pa.array(texts, pa.string()), "n_tokens": total, "tree": tree, **more})


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the segment ``tree`` of every row.

    ``ranks`` is the content of a vocabulary's rank file.  A null text counts as empty and becomes so; invalid UTF-8 is
    replaced by U+FFFD.  Repeated rows stay, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks)
        for batch in batches:
            if batch.num_rows:
                texts = batch["text"].to_pylist()
                yield _batch(batch["doc_id"], texts, [count_text(t, count) for t in texts], {})

    return docs.select("doc_id", _text()).mapInArrow(run, f"{_id(docs)}, text string, n_tokens long, {TREE}")


def recount_tokens(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Apply the column ``edits`` to a result of ``count_tokens`` and bring text, count and tree up to date.

    An edit has ``start`` and ``end`` (code points, end exclusive) and the new ``text``.  Places outside the text move to
    its ends, overlapping edits become one with the first one's new text, and edits without a place are ignored.
    ``n_tokens_before`` is the former count and ``n_encoded`` the number of characters that had to be encoded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks)
        for batch in batches:
            if not batch.num_rows:
                continue
            before, done = [], []
            for text, chars, tokens, edits in zip(batch["text"], batch["chars"], batch["tokens"], batch["edits"]):
                text, tree = text.as_py(), np.stack([chars.values.to_numpy(), tokens.values.to_numpy()])
                before.append(int(tree[1, 1]))
                done.append(edit_text(text, tree, tidy_edits(edits.as_py(), len(text)), count))
            texts, trees, encoded = map(list, zip(*done))
            yield _batch(batch["doc_id"], texts, trees, {
                "n_tokens_before": pa.array(before, pa.int64()), "n_encoded": pa.array(encoded, pa.int64())})

    return counted.select("doc_id", _text(), "tree.chars", "tree.tokens", "edits").mapInArrow(
        run, f"{_id(counted)}, text string, n_tokens long, {TREE}, n_tokens_before long, n_encoded long")


def _text():
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _id(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
