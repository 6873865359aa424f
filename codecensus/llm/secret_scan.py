"""Finding credentials: fixed patterns, and values that would be hard to guess."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from pydoc_data.topics import topics

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import text_columns

#: Pattern, the group whose length counts, and the least length, by kind.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: A value named as a credential, quoted or not.
CONTEXT = re.compile(
    r"""(?ai)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private|client)[_-]?key)"""
    r"""["']?\x20{0,8}[:=]\x20{0,8}(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"',;]+))"""
)
#: Words common in weak passwords, most common first.
WORDS = (
    "password pass admin welcome login user test guest root qwerty letmein monkey dragon master hello secret love "
    "sunshine princess football baseball shadow superman batman hunter summer winter spring autumn michael daniel "
    "jordan thomas robert george charlie andrew jessica ashley amanda nicole money freedom flower computer internet "
    "server system change default temp demo example sample token value string null none true false key your here "
    "the and for you are not with this that have from they will one all would there their what out about who get "
    "which when make can like time just him know take people into year good some could them see other than then"
).split()
#: Words common where code names a value instead of holding it.
WORDS += (
    "env get url app api process request response header headers config settings session client options params args "
    "self environ string object function return require required invalid missing undefined identifier localhost "
    "username database access refresh bearer basic encode decode credentials properties context private public "
    "process window document element input output form field variable constant global local static final class import"
).split()
#: The words of Python's own language reference, most common first.
WORDS += [w for w, _ in Counter(re.findall(r"\b[a-z]{3,}\b", " ".join(topics.values()).lower())).most_common()]
#: Signs that join words.
JOINTS = frozenset("_-./:()[]{}$<>'")
#: Keys side by side, and letters and digits in order.
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
#: Letters that digits and signs commonly stand for.
STANDS_FOR = str.maketrans("4@301!5$7", "aaeoiisst")
RANK = {word: rank for rank, word in enumerate(dict.fromkeys(WORDS), 1)}
LONGEST = max(map(len, WORDS))
#: Characters to try for each kind that a value holds.
ALPHABETS = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[^A-Za-z0-9]"), 33))
STEPS = {(a, b) for row in ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}


def guess_cost(value: str) -> float:
    """How many guesses a value withstands, as a power of ten.

    The value is cut into known words, dates, repeats, keyboard walks and
    characters tried one by one so that the total is least.  A known piece
    costs its place among pieces of its kind; an unknown character costs as many
    guesses as there are characters of the kinds that the value holds, and a sign
    that joins words ten.
    """
    low, best = value.lower(), [0.0]
    plain = low.translate(STANDS_FOR)
    dates = {m.end(): m.start() for m in DATE.finditer(low)}
    walk, repeats = 1, [0] * 5
    unknown = math.log10(max(10, sum(size for kind, size in ALPHABETS if kind.search(value))))
    for end in range(1, len(low) + 1):
        at = end - 1
        cost = best[at] + (1 if low[at] in JOINTS else unknown)
        if end in dates:
            cost = min(cost, best[dates[end]] + math.log10(120 * (365 if end - dates[end] > 4 else 1)))
        walk = walk + 1 if at and (low[at - 1], low[at]) in STEPS else 1
        for unit in range(1, 5):
            repeats[unit] = repeats[unit] + 1 if at >= unit and low[at] == low[at - unit] else 0
        # Beyond the longest word, a walk or repeat is taken as a whole.
        for size in {*range(3, min(LONGEST, end) + 1), walk, *(r + unit for unit, r in enumerate(repeats))}:
            if size < 3 or size > end:
                continue
            start = end - size
            rank = RANK.get(low[start:end]) or 2 * RANK.get(plain[start:end], 0)
            if rank:
                cost = min(cost, best[start] + math.log10(2 * rank * (1 + (value[start:end] != low[start:end]))))
            if size <= walk:
                cost = min(cost, best[start] + math.log10(60 * size))
            for unit in range(1, min(4, size // 2) + 1):
                if size <= repeats[unit] + unit:
                    cost = min(cost, best[start] + unit * unknown + math.log10(size / unit))
        best.append(cost)
    return best[-1]


def find_secrets(text: str, hard: float = 9.0) -> tuple[dict[str, list], list]:
    """Spans by kind of pattern, and those of further values that are hard to guess."""
    base = {}
    for kind, (pattern, group, least) in PATTERNS.items():
        base[kind] = [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    taken = sorted(s for spans in base.values() for s in spans)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    more = []
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        # The spans that begin before the value ends reach as far as this.
        covered = reach[bisect_left(starts, end)] > start
        if not covered and end - start >= 8 and guess_cost(text[start:end]) >= hard:
            more.append((start, end))
    return base, more


def secret_spans(docs: DataFrame, hard: float = 9.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find credentials in every text, one row per row of ``docs``.

    Columns: ``doc_id``, the numbers ``n_assign``, ``n_access`` and ``n_hex`` of
    pattern matches, ``base_sha256`` over their spans, and ``spans``, all spans
    as ``kind:start:end`` in order of start, joined by commas.  Kind ``guess``
    marks values named as a credential that no pattern covers and that
    withstand 10 ** ``hard`` guesses.  Missing and empty texts have no spans.
    """

    def make(texts: list) -> dict[str, object]:
        made = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
        for text in texts:
            base, more = find_secrets(text or "", hard)
            spans = [(start, i, f"{kind}:{start}:{end}") for i, kind in enumerate(base) for start, end in base[kind]]
            for kind in base:
                made[f"n_{kind}"].append(len(base[kind]))
            made["base_sha256"].append(hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest())
            spans += [(start, len(base), f"guess:{start}:{end}") for start, end in more]
            made["spans"].append(",".join(s for *_, s in sorted(spans)))
        return made | {name: np.array(made[name], dtype=np.int64) for name in ("n_assign", "n_access", "n_hex")}

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return text_columns(rows, ["doc_id"], "text", make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
