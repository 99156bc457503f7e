"""Extract the main text of web pages with a linear-chain conditional random field over leaf blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketplane.llm.page_blocks import Block, page_blocks

MAIN = 1


def block_features(block: Block) -> list[str]:
    """Names of what holds for a block: the elements around it, their classes, and the form of its text."""
    out = {f"in {name}" for name, _ in block.path}
    out |= {f"named {label}" for _, labels in block.path for label in labels}
    if block.path:
        out.add(f"tag {next((n for n, _ in reversed(block.path) if n not in ('a', 'b', 'span', 'i', 'em', 'strong')), '')}")
    size = len(block.text)
    out.add(f"length {min(size.bit_length(), 9)}")
    out.add(f"links {round(3 * min(1.0, block.linked / size))}")
    out.add(f"stop {block.text[-1] in '.!?:'}")
    if "©" in block.text:
        out.add("copyright")
    return sorted(out)


@dataclass(frozen=True)
class PageModel:
    weights: dict[str, float]  # for the main text, against the rest
    start: tuple[float, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely sequence of labels (Viterbi)."""
        if not blocks:
            return []
        (stay, enter), (leave, keep) = self.steps
        best0, best1, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if i == 0:
                best0, best1 = self.start[0], self.start[1] + own
                continue
            from0, from1 = best0 + enter > best1 + keep, best0 + stay >= best1 + leave
            back.append((0 if from1 else 1, 0 if from0 else 1))
            best0, best1 = max(best0 + stay, best1 + leave), max(best0 + enter, best1 + keep) + own
        out = [int(best1 > best0)]
        for choice in reversed(back):
            out.append(choice[out[-1]])
        return out[::-1]


def train_page_model(pages: Iterable[tuple[str, list[str]]], rounds: int = 150, penalty: float = 0.05, rate: float = 0.3) -> PageModel:
    """Fit the field to labelled pages: HTML, and the texts of the blocks that are main text.

    Maximises the penalised likelihood of the label sequences; all pages go through each forward and backward pass
    together.  Meant for a few hundred to some thousand labelled pages.
    """
    names: dict[str, int] = {}
    rows, labels, sizes = [], [], []
    for html, main in pages:
        blocks, wanted = page_blocks(html), set(main)
        if blocks:
            sizes.append(len(blocks))
            rows += [[names.setdefault(f, len(names)) for f in block_features(b)] for b in blocks]
            labels += [int(b.text in wanted) for b in blocks]
    block = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([np.array(r) for r in rows])
    size = np.array(sizes)
    page = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
    longest = int(size.max())
    there = np.arange(longest)[None, :] < size[:, None]
    truth = np.zeros((len(size), longest), np.int64)
    truth[page, place] = labels
    pairs = there[:, 1:]
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    seen_start = np.bincount(truth[:, 0], minlength=2)
    seen_features = np.bincount(feature, np.array(labels)[block], len(names))

    theta = np.zeros(len(names) + 6)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, start, steps = theta[:-6], theta[-6:-4], theta[-4:].reshape(2, 2)
        score = np.zeros((len(size), longest, 2))
        score[page, place, 1] = np.bincount(block, weights[feature], len(rows))
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = start + score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + score[:, t], ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        for t in range(longest - 2, -1, -1):
            later = behind[:, t + 1] + score[:, t + 1]
            behind[:, t] = np.where(there[:, t + 1, None], np.logaddexp(steps[:, 0] + later[:, :1], steps[:, 1] + later[:, 1:]), 0)
        chance = np.exp(ahead + behind - total[:, None, None])
        joint = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None]) * pairs[:, :, None, None]
        slope = np.concatenate([
            seen_features - np.bincount(feature, chance[page, place, 1][block], len(names)),
            seen_start - chance[:, 0].sum(axis=0), (seen_steps - joint.sum(axis=(0, 1))).ravel()]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8) / np.sqrt(step)
    values = theta.tolist()
    return PageModel({n: values[i] for n, i in names.items()}, tuple(values[-6:-4]), (tuple(values[-4:-2]), tuple(values[-2:])))


def main_text(html: str | None, model: PageModel) -> str:
    blocks = page_blocks(html or "")
    return "\n".join(b.text for b, label in zip(blocks, model.label(blocks)) if label == MAIN)


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every page, from its whole ``html``.

    The text is the article's blocks in page order, one per line.  A null or empty page, or one without an article, has
    an empty text.  Other columns of ``pages`` are not carried.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
