"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model over lower-case letters and single
spaces. The models share sorted arrays of n-gram hashes with one column per language, so
one binary search finds an n-gram in all of them. A text takes the language with the lowest
cross-entropy per character; the prediction is *accepted* if that entropy is one that held
back training texts of the language show.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kestrel.llm.codepoints import character_table, code_points

UNKNOWN = "und"
ORDER = 5
DISCOUNT = 0.75
#: Characters of texts scored together.
BLOCK_CHARS = 1_000_000
#: Every so many training texts, one is held back to calibrate the rejection.
HELD_BACK = 6
#: Standard deviations above the mean entropy of held back texts at which rejection begins.
REJECT_DEVIATIONS = 4.0
#: Characters that count as evidence at most: the letters of a text depend on each other.
EVIDENCE_CHARS = 50
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = 32

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """For each code point, whether it is a letter; built once per process."""
    global _letters
    if _letters is None:
        _letters = character_table(str.isalpha)
    return _letters


def symbols(text: str) -> np.ndarray:
    """The letters of a text in lower case, every run of other characters as one space, with
    as many spaces in front as an n-gram can reach back. Empty if there is no letter."""
    codes = code_points(text.lower())
    letter = letters()[codes]
    if not letter.any():
        return codes[:0]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate([np.full(ORDER - 1, SPACE, np.uint32), np.where(letter, codes, SPACE)[keep]])


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams of length 0 to ORDER that end at each position."""
    codes = codes.astype(np.uint64) + np.uint64(1)
    out = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        shorter = np.concatenate([np.zeros(1, np.uint64), out[-1][:-1]])
        mixed = (shorter ^ (shorter >> np.uint64(29))) * MULTIPLIER
        out.append((mixed + codes) * MULTIPLIER)
    return out


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """``grams[n]``/``shares[n]``: hashes of the n-grams and their discounted probabilities;
    ``contexts[n]``/``rests[n]``: hashes of what precedes, and the weight left for shorter
    n-grams. Columns are languages."""

    languages: list[str]
    grams: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    rests: list[np.ndarray]
    floor: float
    limits: np.ndarray
    longest: np.ndarray | None = None

    @classmethod
    def fit(cls, texts: dict[str, list[str]]) -> "LanguageModels":
        """Learn one model for each key of ``texts`` that has a text with letters."""
        codes = {k: [c for c in map(symbols, v) if len(c)] for k, v in sorted(texts.items())}
        codes = {k: v for k, v in codes.items() if v}
        held = {k: v[::HELD_BACK] if len(v) >= 2 * HELD_BACK else [] for k, v in codes.items()}
        train = {k: [c for i, c in enumerate(v) if not held[k] or i % HELD_BACK] for k, v in codes.items()}
        parts = [cls._count(v) for v in train.values()]
        model = cls(list(codes), [], [], [], [], 0.0, np.full(len(codes), np.inf))
        if not parts:
            return model
        alphabet = len(np.unique(np.concatenate([p[0][0] for p in parts])))
        model.floor = 1.0 / (alphabet + 1)
        for n in range(ORDER):
            for hashes, values, column in ((model.grams, model.shares, 0), (model.contexts, model.rests, 2)):
                keys = np.unique(np.concatenate([p[n][column] for p in parts]))
                table = np.full((len(keys), len(parts)), 0.0 if column == 0 else 1.0, np.float32)
                for k, p in enumerate(parts):
                    table[np.searchsorted(keys, p[n][column]), k] = p[n][column + 1]
                hashes.append(keys)
                values.append(table)
        first = np.concatenate([np.concatenate(v) for v in train.values()])
        hashes = gram_hashes(first)
        _, one = np.unique(hashes[ORDER], return_index=True)
        found = np.isin(hashes[ORDER][one], model.grams[-1])
        model.longest = np.log2(model._probabilities(hashes, one[found])).astype(np.float32)
        model.grams[-1] = hashes[ORDER][one[found]]
        model.shares[-1] = model.shares[-1][np.isin(np.unique(np.concatenate([p[-1][0] for p in parts])), model.grams[-1])]
        for k, v in enumerate(held.values()):
            if v:
                entropies = np.array([model.entropies([c])[0][k] for c in v])
                model.limits[k] = entropies.mean() + REJECT_DEVIATIONS * entropies.std() + 0.05
        return model

    @staticmethod
    def _count(texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each n: n-gram hashes, their discounted shares, context hashes, their rests.
        Below the longest n-grams, what counts is how many characters precede an n-gram."""
        counted = np.concatenate([np.arange(len(c)) >= ORDER - 1 for c in texts])
        hashes = [h[counted] for h in gram_hashes(np.concatenate(texts))]
        before = gram_hashes(np.concatenate(texts))
        out = []
        for n in range(1, ORDER + 1):
            context = np.concatenate([np.zeros(1, np.uint64), before[n - 1][:-1]])[counted]
            if n < ORDER:
                _, kept = np.unique(hashes[n + 1], return_index=True)
            else:
                kept = np.arange(len(context))
            grams, first, counts = np.unique(hashes[n][kept], return_index=True, return_counts=True)
            contexts, of = np.unique(context[kept][first], return_inverse=True)
            total = np.bincount(of, counts)
            kinds = np.bincount(of)
            out.append((grams, (counts - DISCOUNT) / total[of], contexts, DISCOUNT * kinds / total))
        return out

    def _probabilities(self, hashes: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        """Probability of the character at each place ``at``, in each language."""
        p = np.full((len(at), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            context = np.where(at > 0, hashes[n - 1][at - 1], np.uint64(0))
            place, known = find(self.contexts[n - 1], context)
            p[known] *= self.rests[n - 1][place[known]]
            place, known = find(self.grams[n - 1], hashes[n][at])
            p[known] += self.shares[n - 1][place[known]]
        return p

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits per character of each (non-empty) text in each language."""
        hashes = gram_hashes(np.concatenate(texts))
        place, known = find(self.grams[-1], hashes[ORDER])
        logs = self.longest[place]
        missing = np.flatnonzero(~known)
        logs[missing] = np.log2(self._probabilities(hashes, missing))
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        within = np.arange(len(logs)) - np.repeat(starts, lengths)
        logs[within < ORDER - 1] = 0
        return -np.add.reduceat(logs, starts, axis=0, dtype=np.float64) / (lengths - ORDER + 1)[:, None]

    def identify(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, bool]]:
        """Language, confidence and acceptance of each text."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(symbols(text or ""))
            chars += len(waiting[-1])
            if chars >= BLOCK_CHARS:
                yield from self._identify(waiting)
                waiting, chars = [], 0
        yield from self._identify(waiting)

    def _identify(self, texts: list[np.ndarray]) -> Iterator[tuple[str, float, bool]]:
        full = [t for t in texts if len(t)] if self.languages else []
        bits = iter(self.entropies(full) if full else ())
        for text in texts:
            if not len(text) or not self.languages:
                yield UNKNOWN, 0.0, False
                continue
            own = next(bits)
            best = int(own.argmin())
            weight = min(len(text) - ORDER + 1, EVIDENCE_CHARS)
            yield self.languages[best], float(1 / np.exp2((own[best] - own) * weight).sum()), bool(own[best] <= self.limits[best])


def language_column(text: Column, models: LanguageModels) -> Column:
    """``struct<lang, score, accepted>`` for each text: the likeliest learned language, its
    confidence from 0 to 1, and whether the text looks like that language at all. Texts
    that are null or have no letter get ``und``, 0 and false."""

    @arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        found = list(models.identify(t.as_py() for t in texts))
        columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "accepted"])

    return identify.asNondeterministic()(text)  # else Spark may run it once per use
