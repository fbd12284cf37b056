"""Quality scores by nearest-neighbour voting in a latent semantic space.

Texts become hashed counts of three-byte sequences, damped and weighted by rarity, with a
profile of how repetitive the text is, and are projected on the leading singular vectors of a labelled sample. The sample's vectors are
broadcast; every text is compared with all of them in blocks, and its nearest neighbours
vote with their similarity as weight.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Hashed sequences, and classes of sequences by their share of the text.
HASHED, SHARES = 4096, 16
FEATURES = HASHED + SHARES
#: Occurrences of a sequence that don't count as repetition.
FEW_REPEATS = 2
DIMENSIONS = 96
NEIGHBOURS = 15
#: Texts compared with the sample at once, and bytes of text turned to features at once.
BLOCK_TEXTS, BLOCK_BYTES = 256, 1_000_000


def count_features(texts: list[str]) -> np.ndarray:
    """Damped counts of hashed three-byte sequences, then the part of the text that sequences
    with a share of about 1/2, 1/4, ... of it make up, as heavy together as the counts.
    Each text starts and ends with a zero byte, so that the shortest ones have features too."""
    raw = np.frombuffer("".join(f"\0{t}\0\0" for t in texts).encode(), np.uint8).astype(np.uint32)
    lengths = np.array([len(t.encode()) + 3 for t in texts])
    ends = np.cumsum(lengths)
    hashed = (raw[:-2] * np.uint32(65_599) + raw[1:-1]) * np.uint32(65_599) + raw[2:]
    hashed = (hashed * np.uint32(2_654_435_761)) >> np.uint32(20)
    within = np.ones(len(raw), bool)
    within[ends - 1] = within[ends - 2] = False  # these sequences reach into the next text
    cell = np.repeat(np.arange(len(texts)) * HASHED, lengths - 2) + hashed[within[:-2]]
    counts = np.bincount(cell, minlength=len(texts) * HASHED).reshape(len(texts), HASHED)
    row, column = np.nonzero(counts)
    share = counts[row, column] / counts.sum(1)[row]
    # A few repeats are common in a short text and say nothing.
    repeated = share * np.maximum(1 - FEW_REPEATS / counts[row, column], 2.0**-SHARES)
    level = np.minimum(-np.log2(repeated), SHARES - 1).astype(np.int64)
    profile = np.bincount(row * SHARES + level, share, len(texts) * SHARES).reshape(len(texts), SHARES)
    damped = np.log1p(counts)
    return np.hstack([damped, unit(profile) * np.linalg.norm(damped, axis=1, keepdims=True)]).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of bounded size; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if len(block) >= BLOCK_TEXTS or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


@dataclass
class NeighbourVote:
    """``projection``: features to latent dimensions, rarity weights included; ``vectors`` and
    ``labels``: the labelled sample."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: list[str | None], labels: list[int]) -> "NeighbourVote":
        """Learn from labelled texts (labels 0 and 1). Without any, all scores are 0.5."""
        if not len(texts):
            return cls(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
        counts = np.concatenate([count_features(b) for b in blocks(texts)])
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = unit(counts * rarity)
        # Leading right singular vectors by a randomised range finder with two power steps.
        width = min(DIMENSIONS, *weighted.shape)
        start = np.random.default_rng(0).standard_normal((FEATURES, min(width + 16, len(weighted))), np.float32)
        basis = np.linalg.qr(weighted @ start)[0]
        for _ in range(2):
            basis = np.linalg.qr(weighted @ np.linalg.qr(weighted.T @ basis)[0])[0]
        directions = np.linalg.svd(basis.T @ weighted, full_matrices=False)[2][:width]
        return cls(rarity[:, None] * directions.T, unit(weighted @ directions.T), np.array(labels, np.float32))

    def score(self, texts: Iterable[str | None]) -> Iterator[float]:
        """Similarity-weighted share of label 1 among each text's nearest neighbours."""
        for block in blocks(texts):
            if not len(self.labels):
                yield from [0.5] * len(block)
                continue
            cosines = unit(count_features(block) @ self.projection) @ self.vectors.T
            k = min(NEIGHBOURS, len(self.labels))
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(np.float64)
            yield from ((weight * self.labels[nearest]).sum(1) / weight.sum(1)).clip(0, 1).tolist()


def quality_column(text: Column, model: NeighbourVote) -> Column:
    """Score of each text from 0 to 1, higher for texts like those labelled 1; null counts as
    empty. The model holds as many vectors as it was fitted on."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(t.as_py() for t in texts), pa.float64())

    return score.asNondeterministic()(text)  # else Spark may run it once per use
