"""Main text of web pages by a conditional random field over their leaf blocks.

The blocks of a page form a chain; each is part of the article or not.  The field weighs
what surrounds a block (tags, class and id words), what its text looks like, and which
label follows which.  It is trained on labelled pages by the gradient of the likelihood,
and the most likely labels of a whole page are found by Viterbi's algorithm.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aerofeat.llm.html_blocks import Block, leaf_blocks
from aerofeat.llm.labelled_pages import labelled_pages

#: Pages that the field is trained on, and passes over them.
TRAINING_PAGES, PASSES = 1_500, 4


def block_features(block: Block) -> list[str]:
    """Names of what holds for a block."""
    text, inner = block.text, block.tag
    size = min(len(text).bit_length(), 9)
    stop = text[-1] in ".!?…:\"'”)"
    dense = round(3 * min(1.0, block.link_chars / len(text)))
    return [*(f"in {tag}" for tag in block.tags), *(f"named {name}" for name in block.names), f"tag {inner}",
            f"size {size}", f"stop {stop}", f"links {dense}", f"{inner} {size} {stop}",
            *(["sign"] if "©" in text else []), "any"]


class ChainField:
    """A linear chain with labels 0 and 1; ``weight`` favours 1 where a feature holds."""

    def __init__(self) -> None:
        self.weight: dict[str, float] = {}
        self.change = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[list[str]]) -> list[float]:
        weight = self.weight
        return [sum([weight.get(f, 0.0) for f in features]) for features in blocks]

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The most likely labels of a page (Viterbi)."""
        (c00, c01), (c10, c11) = self.change
        no, yes, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(blocks)):
            if i:
                from_no, from_yes = (no + c00 < yes + c10), (no + c01 < yes + c11)
                no, yes = max(no + c00, yes + c10), max(no + c01, yes + c11)
                back.append((from_no, from_yes))
            yes += score
        labels = [int(yes > no)] if blocks else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def marginals(self, blocks: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 for each block, and expected number of each change."""
        node = np.exp(np.clip([(0.0, s) for s in self.scores(blocks)], -30, 30))
        change = np.exp(self.change)
        ahead, behind = np.ones_like(node), np.ones_like(node)
        ahead[0] = node[0] / node[0].sum()
        for i in range(1, len(node)):
            ahead[i] = (ahead[i - 1] @ change) * node[i]
            ahead[i] /= ahead[i].sum()
        for i in range(len(node) - 2, -1, -1):
            behind[i] = change @ (node[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        pairs = ahead[:-1, :, None] * change * (node[1:] * behind[1:])[:, None, :]
        return (both / both.sum(1, keepdims=True))[:, 1], (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)

    def learn(self, blocks: list[list[str]], labels: list[int], rate: float) -> None:
        """One step along the gradient of a page's likelihood, with weights drawn to 0."""
        likely, changes = self.marginals(blocks)
        for features, label, p in zip(blocks, labels, likely.tolist()):
            for f in features:
                old = self.weight.get(f, 0.0)
                self.weight[f] = old + rate * (label - p - 0.001 * old)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1], labels[1:]), 1)
        self.change = (np.array(self.change) + 0.2 * rate * (seen - changes)).tolist()


def train(pages: list[tuple[str, list[int]]], passes: int = PASSES, seed: int = 7) -> ChainField:
    """A field fitted to pages with a label for each of their blocks."""
    model, draw = ChainField(), random.Random(seed)
    known = [([block_features(b) for b in leaf_blocks(html)], labels) for html, labels in pages]
    for turn in range(passes):
        draw.shuffle(known)
        for blocks, labels in known:
            if blocks:
                model.learn(blocks, labels, 0.3 / (1 + turn))
    return model


def main_text(html: str | None, model: ChainField) -> str:
    """The blocks of the article, joined by two line ends; empty if there are none."""
    blocks = leaf_blocks(html or "")
    labels = model.decode([block_features(b) for b in blocks])
    return "\n\n".join([b.text for b, label in zip(blocks, labels) if label])


def extract_main_text(pages: DataFrame, html_col: str = "html", model: ChainField | None = None) -> DataFrame:
    """``pages`` without ``html_col``, with ``text`` and ``n_chars`` (its code points).

    Other columns stay; earlier ones named ``text`` or ``n_chars`` are replaced.  A null or
    empty page has an empty text.  Without a ``model``, one is trained on made-up pages.
    """
    model = model or train(list(labelled_pages(TRAINING_PAGES)))
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extracted(batches):
        for batch in batches:
            texts = [main_text(html, model) for html in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*kept, "text", "n_chars"])

    source = pages.select(*kept, html_col)
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return source.mapInArrow(extracted, schema)
