"""Byte-level BPE: texts to token ids and back.

Encoding splits a text into words with the tokenizer's pattern and merges the words a
worker has not met before together: the symbols of all those words lie in one flat array,
each step looks every neighbouring pair up by binary search in the sorted pair keys, and
each word merges its lowest-ranked pair wherever it occurs. Words already merged come from
a dictionary, so common words cost one look-up.

Null and empty texts give no ids; null ids give an empty text.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words that a worker remembers before it starts afresh; about 100 bytes each.
REMEMBERED_WORDS = 200_000
#: Characters whose new words are merged together.
MERGE_CHARS = 500_000
#: Texts that are encoded and decoded before their results are handed on.
ROUND_TRIP_TEXTS = 500
UNRANKED = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the rest are numbered from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass
class ByteBpe:
    """A vocabulary as arrays. Pair keys are ``left * size + right``, sorted."""

    size: int
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_merged: np.ndarray
    token_bytes: list[bytes]
    specials: dict[str, int]
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Read a tokenizer file (JSON with ``model.vocab``, ``model.merges`` and
        ``added_tokens``) of the byte-level kind without a normaliser."""
        with open(path, encoding="utf-8") as fh:
            stored = json.load(fh)
        vocab = stored["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        size = max([*vocab.values(), *specials.values()]) + 1
        characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(characters)}
        token_bytes = [b""] * size
        for token, number in vocab.items():
            if token not in specials:
                token_bytes[number] = bytes(to_byte[c] for c in token)
        for token, number in specials.items():
            token_bytes[number] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        return cls(size, np.array([vocab[c] for c in characters], np.int64), keys[order], order, merged[order],
                   token_bytes, specials)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of every (non-empty) word as the bytes of 32-bit numbers, merged together."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            ranks = np.full(len(symbols), UNRANKED)
            found = (self.pair_keys[at] == keys) & (word[1:] == word[:-1])
            ranks[:-1][found] = self.pair_ranks[at[found]]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            open_ = lowest != UNRANKED
            chosen = np.flatnonzero(open_ & (ranks == lowest))
            # In a run such as "aaa" the same pair overlaps itself: take every other one.
            if len(chosen):
                first = np.r_[True, np.diff(chosen) > 1]
                run_start = np.maximum.accumulate(np.where(first, chosen, 0))
                chosen = chosen[(chosen - run_start) % 2 == 0]
                symbols[chosen] = self.pair_merged[at[chosen]]
            keep = open_.copy()
            keep[chosen + 1] = False
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word = symbols[keep], word[keep]
        words_of = np.concatenate(done_words)
        order = np.argsort(words_of, kind="stable")
        ids = np.concatenate(done_symbols)[order].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(words_of, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def split(self, text: str) -> list[str]:
        """Words of a text; a special token in it is a word of its own."""
        if not self.specials or not any(s in text for s in self.specials):
            return WORD.findall(text)
        pieces = regex.split("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")", text)
        return [w for k, p in enumerate(pieces) for w in ([p] if k % 2 else WORD.findall(p))]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(self.split(text or ""))
            chars += len(text or "")
            if chars >= MERGE_CHARS:
                yield from self._ids(waiting)
                waiting, chars = [], 0
        yield from self._ids(waiting)

    def _ids(self, split: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.known.update({t: np.int32(i).tobytes() for t, i in self.specials.items()})
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge([w.encode() for w in new])))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become
        replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        ids = list(self.encode(t.as_py() for t in texts))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    def decode_batch(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array((self.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)), pa.string())


def encode_column(text: Column, path: str) -> Column:
    """``array<int>`` with the token ids of ``text``. ``path`` names a tokenizer file on the
    machine that plans the job; its vocabulary (a few MB) travels with the tasks."""
    tokenizer = ByteBpe.load(path)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode_batch(texts)

    return encode.asNondeterministic()(text)  # else Spark may run it once per use


def decode_column(ids: Column, path: str) -> Column:
    """The text of an ``array<int>`` column of token ids."""
    tokenizer = ByteBpe.load(path)

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode_batch(batch)

    return decode.asNondeterministic()(ids)


def round_trip_column(text: Column, path: str) -> Column:
    """``struct<ids:array<int>,decoded:string>``: the token ids of ``text`` and the text they stand
    for. One Python worker does both, some texts at a time, to take less memory than two columns."""
    tokenizer = ByteBpe.load(path)

    @arrow_udf("struct<ids:array<int>,decoded:string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, len(texts), ROUND_TRIP_TEXTS):
                ids = tokenizer.encode_batch(texts.slice(at, ROUND_TRIP_TEXTS))
                yield pa.StructArray.from_arrays([ids, tokenizer.decode_batch(ids)], ["ids", "decoded"])

    return round_trip.asNondeterministic()(text)
