"""Exact token counts by merging the pairs of many words at once."""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import text_columns

#: Characters that Python counts as white space and tokenizers do not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WORD = re.compile(r"[\S\x1c-\x1f]+")
#: Symbols from which a word is merged by itself.
LONG = 1000


def merged_sizes(symbols: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, results: np.ndarray, base: int) -> np.ndarray:
    """How many symbols are left of each sequence once no pair can be merged.

    ``symbols`` holds the sequences one after another and ``sizes`` their
    lengths.  ``pairs`` holds the merges as ``left * base + right``, sorted,
    and ``results`` the rank and the merged symbol of each.  In every round
    each sequence merges its pair of lowest rank wherever it occurs, from left
    to right; sequences without a pair are done and leave the arrays.
    """
    left, sequence = sizes.copy(), np.repeat(np.arange(len(sizes)), sizes)
    none = np.int64(1 << 40)
    while len(symbols) > 1:
        key = symbols[:-1] * base + symbols[1:]
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        rank = np.where((pairs[at] == key) & (sequence[:-1] == sequence[1:]), results[at, 0], none)
        starts = np.flatnonzero(np.diff(sequence, prepend=-1))
        lowest = np.minimum.reduceat(np.append(rank, none), starts)
        length = np.diff(np.append(starts, len(sequence)))
        best = np.repeat(lowest, length)
        hits = np.flatnonzero((rank == best[:-1]) & (rank < none))
        if not len(hits):
            break
        # In a run of overlapping hits every second one merges, from the left.
        run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
        hits = hits[place % 2 == 0]
        left -= np.bincount(sequence[hits], minlength=len(sizes))
        symbols[hits] = results[at[hits], 1]
        keep = best < none
        keep[hits + 1] = False
        symbols, sequence = symbols[keep], sequence[keep]
    return left


def merged_size(symbols: np.ndarray, pairs: np.ndarray, results: np.ndarray, base: int) -> int:
    """The same for one long sequence, looking up only the pairs next to a merge again.

    Symbols are linked to their neighbours, and places are kept by the rank of
    the pair that begins there.
    """
    size, none = len(symbols), np.int64(1 << 40)
    symbols = np.append(symbols, -1)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    after[-1] = before[0] = size
    ranks, merged = np.full(size + 1, none), np.zeros(size + 1, dtype=np.int64)
    waiting, order = {}, []

    def look_up(places: np.ndarray) -> None:
        right = symbols[after[places]]
        key = symbols[places] * base + right
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        known = (pairs[at] == key) & (right >= 0)
        ranks[places], merged[places] = np.where(known, results[at, 0], none), results[at, 1]
        places = places[known]
        places = places[np.argsort(ranks[places], kind="stable")]
        cuts = np.flatnonzero(np.diff(ranks[places])) + 1
        for group in np.split(places, cuts) if len(places) else ():
            rank = int(ranks[group[0]])
            if rank not in waiting:
                waiting[rank] = []
                heapq.heappush(order, rank)
            waiting[rank].append(group)

    look_up(np.arange(size))
    left = size
    while order:
        rank = heapq.heappop(order)
        hits = np.unique(np.concatenate(waiting.pop(rank)))
        hits = hits[ranks[hits] == rank]
        if not len(hits):
            continue
        run = np.flatnonzero(np.append(True, after[hits[:-1]] != hits[1:]))
        place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
        hits = hits[place % 2 == 0]
        gone = after[hits]
        symbols[hits], ranks[gone], left = merged[hits], none, left - len(hits)
        after[hits] = after[gone]
        before[after[hits]] = hits
        touched = np.unique(np.concatenate([hits, before[hits]]))
        look_up(touched[touched < size])
    return left


class WordCounter:
    """Counts the tokens of texts for a tokenizers BPE file that ignores white space.

    Words between white space are independent, so each distinct word is
    counted once and remembered; at most ``memo`` words are, and the memo
    starts anew beyond that.  The file's own normaliser and splitter prepare
    new words; merging is done here, for all new words of a batch at once.
    """

    def __init__(self, path: str, memo: int = 400_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.memo, self.known = spec["model"], memo, {}
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.base = np.int64(len(vocab))
        rows = np.array([[vocab[a] * len(vocab) + vocab[b], i, vocab[a + b]] for i, (a, b) in enumerate(merges)], dtype=np.int64)
        rows = rows[np.argsort(rows[:, 0])]
        self.pairs, self.results = np.ascontiguousarray(rows[:, 0]), rows[:, 1:]
        letters = [chr(i) for i in range(512)]
        self.inner = np.array([vocab.get(c, 0) for c in letters], dtype=np.int64)
        self.final = np.array([vocab.get(c + suffix, 0) for c in letters], dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Count the tokens of new words, none of which holds white space."""
        if len(self.known) + len(words) > self.memo:
            self.known = {}
        text = self.tokenizer.normalizer.normalize_str(" ".join(words))
        starts = np.cumsum([0, *[len(w) + 1 for w in text.split(" ")[:-1]]])
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        sizes = np.array([len(p) for p, _ in pieces], dtype=np.int64)
        counts = np.zeros(len(words), dtype=np.int64)
        if len(pieces):
            letters = np.frombuffer("".join(p for p, _ in pieces).encode("utf-32-le"), dtype="<u4")
            symbols = self.inner[letters]
            ends = np.cumsum(sizes) - 1
            symbols[ends] = self.final[letters[ends]]
            left, long = np.zeros(len(sizes), dtype=np.int64), sizes > LONG
            for i in np.flatnonzero(long):
                left[i] = merged_size(symbols[ends[i] + 1 - sizes[i] : ends[i] + 1], self.pairs, self.results, self.base)
            left[~long] = merged_sizes(symbols[np.repeat(~long, sizes)], sizes[~long], self.pairs, self.results, self.base)
            np.add.at(counts, np.searchsorted(starts, [at for _, (at, _) in pieces], "right") - 1, left)
        self.known.update(zip(words, counts.tolist()))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens per text; special strings inside a text are one token each."""
        counts, words = np.zeros(len(texts), dtype=np.int64), []
        for i, text in enumerate(texts):
            text = text or ""
            if self.special.search(text):
                text, counts[i] = self.special.subn(" ", text)
            words.append(WORD.findall(text) if SEPARATORS.search(text) else text.split())
        new = set().union(*words).difference(self.known)
        if new:
            before = self.known
            self.learn(list(new))
            if self.known is not before:
                self.learn(list(set().union(*words).difference(self.known)))
        return counts + [sum(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def counter(path: str) -> WordCounter:
    """The counter of a Python worker, kept between the tasks it runs."""
    return WordCounter(path)


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Size of every text: ``doc_id, n_bytes, n_tokens, over_limit``, one row per row of ``docs``.

    ``tokenizer`` is a tokenizers file; no begin or end tokens are counted.
    Missing and empty texts have no bytes and no tokens.
    """

    def make(texts: list) -> dict[str, object]:
        return {
            "n_bytes": np.array([len((t or "").encode("utf-8", "surrogatepass")) for t in texts], dtype=np.int64),
            "n_tokens": counter(tokenizer).count(texts),
        }

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return text_columns(rows, ["doc_id"], "text", make, "n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
