"""Licence notices in texts, found by conditional compression.

Blocks of a text that mention a licence or a permission are compressed twice: alone, and
with a notice as the dictionary. The notices that shrink a block are compared with it word by
word, and a place in it counts if it holds the notice's wording up to a few words, none of
which may be a number or a term that tells one licence from another. A statement that the
text denies ("not released under ...") doesn't count.
"""

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kestrel.llm.license_notices import NAMES, NOTICES

#: A block without one of these words can't hold a notice.
CUE = re.compile(r"licen[sc]e|permission|permitted|free\W+software|public\W+domain|redistribut|source\W+code\W+form"
                 r"|\bcc0?\b|\bunder\W+(?:the\W+)?(?:apache|bsd|[2-3]-clause|[al]?gpl|[em]pl)", re.I)
WORD = re.compile(r"\w+(?:[-.]\w+)*")
#: An empty line that ends a paragraph: neither after a colon nor before an item of a list.
EMPTY_LINE = re.compile(r"(?<![:\s])(?=[^\S\n]*\n[^\S\n]*\n)\s++(?!(?:\d+[.)]|[*-])\s)")
LEVEL = 3
#: Other words for which it is worth to reach one more word of a notice.
GAP = 20
#: Share of a notice's words that a block must hold in order.
MIN_WORDING = 0.85
#: Words that name a licence: all of a notice's must be there, and no others between them.
NAMING = {"mit", "expat", "apache", "bsd", "isc", "lesser", "affero", "mozilla", "eclipse", "boost", "zlib", "gpl", "lgpl", "agpl", "mpl", "epl",
          "cc0", "unlicense", "simplified", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd", "attribution-sharealike",
          "attribution-noncommercial", "attribution-noderivatives", "attribution-noncommercial-sharealike",
          "attribution-noncommercial-noderivatives"}
#: Words that tell licences apart, but also occur between the words of other notices.
TELLING = NAMING | {"gnu", "general", "cc", "by", "attribution", "new", "modified", "zero"}
#: Words that may stand anywhere in a notice.
FILLING = {"the", "a", "an", "terms", "and", "conditions", "of", "version", "v", "international", "unported"}
DENYING = {"not", "never", "no", "neither", "nor", "isn", "wasn", "aren", "weren", "cannot"}
#: A denial stands at most this many words before what it denies.
DENIAL_REACH = 4
SENTENCE_END = re.compile(r"[.!?:;](\s|$)|\n\s*\n")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    wording: float
    differences: list[str]


def tells(word: str) -> bool:
    """Whether a word tells one licence from another."""
    return word in TELLING or any(c.isdigit() for c in word)


def normal(word: str) -> str:
    """A word in lower case and American spelling; versions without "v" and final zeros."""
    word = word.lower().replace("licence", "license")
    version = VERSION.fullmatch(word)
    return version[1] if version else word


def words(text: str) -> list[str]:
    return [normal(w) for w in WORD.findall(text)]


class Wording(NamedTuple):
    words: list[str]
    counts: Counter[str]
    telling: set[str]


class Template(NamedTuple):
    license: str
    wordings: list[Wording]
    compressor: zstandard.ZstdCompressor


def load_templates() -> list[Template]:
    """The wordings of each licence, and a compressor that has them all as its dictionary."""
    templates = []
    for name in NOTICES | NAMES:
        texts = NOTICES.get(name, []) + [f"under {short}" for short in NAMES.get(name, [])]
        if name != "BSD":
            texts += [f"SPDX-License-Identifier: {name}{suffix}" for suffix in (("", "-only", "-or-later") if "GPL" in name else ("",))]
        usual = [f"licensed under the {short} license. released under the terms of the {short}. " for short in NAMES.get(name, [])]
        known = zstandard.ZstdCompressionDict("\n".join(usual + texts).lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        wordings = [Wording(w, Counter(w), set(filter(tells, w))) for w in map(words, texts)]
        templates.append(Template(name, wordings, zstandard.ZstdCompressor(level=LEVEL, dict_data=known)))
    return templates


def blocks(text: str, reach: int) -> Iterator[list[tuple[int, int]]]:
    """Spans of the words around the cues of each paragraph. Every run of up to ``reach`` words
    of a paragraph that holds a cue lies in one block as a whole."""
    start = 0
    for gap in [*EMPTY_LINE.finditer(text), None] if CUE.search(text) else []:
        end = gap.start() if gap else len(text)
        at = start
        while cue := CUE.search(text, at, end):
            back, first, at_cue = 8 * reach, -1, 0
            while at_cue <= reach and first != start:  # until enough words lie before the cue
                first = max(start, cue.start() - back)
                spans: list[tuple[int, int]] = []
                at_cue = -1
                for word in WORD.finditer(text, first, end):
                    if at_cue < 0 and word.end() > cue.start():
                        at_cue = len(spans)
                    if 0 <= at_cue <= len(spans) - 2 * reach:
                        break
                    spans.append(word.span())
                back *= 2
            yield spans[max(0, at_cue - reach):]
            at = spans[at_cue:at_cue + reach][-1][1]
        start = gap.end() if gap else end


def closest(block: list[str], notice: list[str]) -> tuple[int, int]:
    """Where the block comes closest to a notice: the run of its words that holds most of the
    notice's in order, with few others between them; the last and shortest, if several do."""
    best = [(0, 0)] * (len(block) + 1)  # for runs that end before each word: their value and start
    for wanted in notice:
        before, best = best, [(0, 0)]
        for k, word in enumerate(block):
            value, start = best[k]
            run = max(before[k + 1], (value - 1, start))
            if word == wanted:
                value, start = before[k]
                run = max(run, (value + GAP, start if value > 0 else k))
            best.append(run if run[0] > 0 else (0, 0))
    end = best.index(max(best))
    return best[end][1], end


def compare(block: list[str], notice: list[str]) -> tuple[float, list[str]]:
    """Share of the notice's words that the block holds in order, and the missing ones."""
    matched = [m for m in SequenceMatcher(None, notice, block, autojunk=False).get_matching_blocks() if m.size]
    held = {k for m in matched for k in range(m.a, m.a + m.size)}
    return len(held) / len(notice), [w for k, w in enumerate(notice) if k not in held]


def places(block: list[str], notice: Wording) -> Iterator[tuple[int, int, float, list[str]]]:
    """Where a block holds a notice: first word, end, share of the notice's words held, and the
    missing ones."""
    waiting = [(0, len(block))]
    while waiting:
        start, end = waiting.pop()
        # Words in any order: if too few are there, or a telling one isn't, no place can hold the notice.
        there = Counter(block[start:end])
        if (sum(min(n, there[w]) for w, n in notice.counts.items()) < MIN_WORDING * len(notice.words)
                or not notice.telling <= there.keys()):
            continue
        first, last = (start + k for k in closest(block[start:end], notice.words))
        held, missing = compare(block[first:last], notice.words)
        others = Counter(block[first:last]) - notice.counts
        between = sum(n for w, n in others.items() if w not in FILLING)
        if (held >= MIN_WORDING and not any(map(tells, missing)) and between <= len(notice.words) // 2
                and not others.keys() & (NAMING | DENYING)):
            yield first, last, held, missing
        waiting += [(start, first), (last, end)]


def denied(text: str, spans: list[tuple[int, int]], first: int) -> bool:
    """Whether the sentence denies what it says from its word ``first`` on."""
    for k in range(first - 1, max(-1, first - 1 - DENIAL_REACH), -1):
        if SENTENCE_END.search(text, spans[k][1], spans[k + 1][0]):
            return False
        if text[slice(*spans[k])].lower() in DENYING:
            return True
    return False


def find_notices(text: str | None, templates: list[Template]) -> list[Notice]:
    """The notices of a text, from left to right; of two that overlap, the one of which the
    text holds more words (the larger share, if equal). Null and empty texts have none."""
    text = text or ""
    plain = zstandard.ZstdCompressor(level=LEVEL)
    found = []
    # A notice may have half as many other words in it.
    for spans in blocks(text, max(len(w.words) for t in templates for w in t.wordings) * 3 // 2):
        block = [normal(text[start:end]) for start, end in spans]
        there = set(block)
        raw = text[spans[0][0]:spans[-1][1]].lower().encode()
        alone = len(plain.compress(raw))
        gains = [(alone - len(t.compressor.compress(raw)), t) for t in templates]
        for gain, template in sorted(gains, key=lambda g: -g[0]):
            if gain <= 0:
                break
            for wording in template.wordings:
                for first, last, held, missing in places(block, wording) if wording.telling <= there else ():
                    if not denied(text, spans, first):
                        found.append((round(held * len(wording.words)), held, Notice(
                            template.license, spans[first][0], spans[last - 1][1], round(held, 4), missing)))
    kept: list[Notice] = []
    for _, _, notice in sorted(found, key=lambda f: (-f[0], -f[1], f[2].end - f[2].start, f[2].start)):
        if all(notice.end <= k.start or notice.start >= k.end for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: n.start)


def notices_column(text: Column) -> Column:
    """``array<struct<license, start, end, wording, differences>>`` with the notices of each
    text; ``wording`` is the share of the notice's words held, ``differences`` the others."""
    fields = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("wording", pa.float64()),
                        ("differences", pa.list_(pa.string()))])

    @arrow_udf("array<struct<license:string,start:int,end:int,wording:double,differences:array<string>>>")
    def notices(texts: pa.Array) -> pa.Array:
        templates = load_templates()
        return pa.array(([n._asdict() for n in find_notices(t.as_py(), templates)] for t in texts), pa.list_(fields))

    return notices.asNondeterministic()(text)  # else Spark may run it once per use
