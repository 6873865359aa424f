"""A convolutional classifier for toxic texts."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from codecensus.llm.tables import stored, text_columns

#: Hash buckets of words and word beginnings, and numbers per embedding.
BUCKETS, SIZE = 1 << 16, 8
#: Words that a filter spans, and filters of each width.
SPANS, FILTERS = (1, 2, 3), 8
#: Beginnings of a word, in letters, that add to its embedding.
BEGINNINGS = (4, 5, 6)
#: Words that are scored at once; longer texts are scored in overlapping parts.
PART = 1 << 15
#: Steps of the score at which a threshold may lie.
STEPS = 1 << 10
WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    forms = [f"={word}", *[word[:n] for n in BEGINNINGS if len(word) >= n]]
    return [1 + zlib.crc32(form.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) for form in forms]


class Vocabulary(dict):
    """Numbers words as they are met; ``rows`` holds the buckets of each, 0 for none."""

    def __init__(self):
        super().__init__()
        self.rows = [[0] * (1 + len(BEGINNINGS))]

    def __missing__(self, word: str) -> int:
        found = features(word)
        self[word] = len(self.rows)
        self.rows.append(found + [0] * (1 + len(BEGINNINGS) - len(found)))
        return self[word]

    def read(self, text: str | None) -> np.ndarray:
        """Word numbers of a text, with empty places after the last word."""
        return np.array([*map(self.__getitem__, WORD.findall((text or "").lower())), *[0] * max(SPANS)])


class Classifier:
    """Hashed word embeddings, filters of several widths, the highest response of each, and a logistic score."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.embedding = np.zeros((BUCKETS, SIZE), dtype=np.float32)
        self.filters = [draw.normal(0, SIZE**-0.5, (span, SIZE, FILTERS)).astype(np.float32) for span in SPANS]
        for filters in self.filters:  # the first number of an embedding starts as evidence, so filters begin by looking for it
            filters[:, 0] = np.abs(filters[:, 0])
        self.weights = np.full(len(SPANS) * FILTERS, 0.3, dtype=np.float32)
        self.bias = np.float32(-1)

    def responses(self, words: np.ndarray) -> list[np.ndarray]:
        """What every filter answers at every place, given the embeddings of words in a row."""
        places = len(words) - max(SPANS) + 1
        return [np.maximum(sum(words[k : k + places] @ f[k] for k in range(len(f))), 0) for f in self.filters]

    def fit(self, texts: list[str], toxic: np.ndarray, epochs: int = 3, rate: float = 0.02, seed: int = 5) -> None:
        """Train on labelled texts by Adagrad, with both classes weighing the same."""
        vocabulary = Vocabulary()
        documents = [vocabulary.read(t) for t in texts]
        rows = np.array(vocabulary.rows)
        seen = np.zeros((2, BUCKETS))
        for words, label in zip(documents, toxic):
            seen[label, np.unique(rows[words])] += 1
        classes = np.maximum(np.bincount(toxic, minlength=2), 1)
        share = (seen + 0.5) / (classes[:, None] + 1)
        trust = seen.sum(axis=0) / (seen.sum(axis=0) + 3)
        draw = np.random.default_rng(seed)
        self.embedding[:] = draw.normal(0, 0.05, self.embedding.shape) * (seen.sum(axis=0) > 0)[:, None]
        self.embedding[:, 0] = np.log(share[1] / share[0]) * trust
        self.embedding[0] = 0
        weight = len(toxic) / (2 * classes)
        parameters = [self.embedding, *self.filters, self.weights]
        squares, bias_square = [np.full_like(p, 1e-2) for p in parameters], 1e-2
        for _ in range(epochs):
            for i in draw.permutation(len(documents)):
                buckets = rows[documents[i]]
                words = self.embedding[buckets].sum(axis=1)
                answers = self.responses(words)
                peaks = [a.argmax(axis=0) for a in answers]
                pooled = np.concatenate([a.max(axis=0) for a in answers])
                error = np.float32((_logistic(pooled @ self.weights + self.bias) - toxic[i]) * weight[toxic[i]])
                back = error * self.weights * (pooled > 0)
                for n, (filters, peak) in enumerate(zip(self.filters, peaks)):
                    own = back[n * FILTERS : (n + 1) * FILTERS]
                    spots = peak[None, :] + np.arange(len(filters))[:, None]
                    slope = words[spots].transpose(0, 2, 1) * own
                    touched = buckets[spots]
                    change = np.repeat((filters.transpose(0, 2, 1) * own[None, :, None])[:, :, None], touched.shape[2], axis=2)
                    touched, change = touched.reshape(-1), change.reshape(-1, SIZE)
                    np.add.at(squares[0], touched, change**2)
                    np.subtract.at(self.embedding, touched, rate * change / np.sqrt(squares[0][touched]))
                    squares[1 + n] += slope**2
                    filters -= rate * slope / np.sqrt(squares[1 + n])
                self.embedding[0] = 0
                slope = error * pooled
                squares[-1] += slope**2
                self.weights -= rate * slope / np.sqrt(squares[-1])
                bias_square += error**2
                self.bias -= np.float32(rate * error / bias_square**0.5)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each text to be toxic, from all its words."""
        vocabulary = Vocabulary()
        documents = [vocabulary.read(t) for t in texts]
        embedded = self.embedding[np.array(vocabulary.rows)].sum(axis=1)
        scores = []
        for words in documents:
            parts = range(0, max(1, len(words) - max(SPANS) + 1), PART)
            pooled = [np.concatenate([a.max(axis=0) for a in self.responses(embedded[words[at : at + PART + max(SPANS) - 1]])]) for at in parts]
            scores.append(np.max(pooled, axis=0) @ self.weights + self.bias)
        return _logistic(np.array(scores, dtype=np.float64))


def _logistic(value):
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def thresholds(counts: list[Row], least: int = 20) -> dict[str, float]:
    """For each language, the score from which a text counts as toxic with the fewest errors.

    ``counts`` holds, by ``lang``, ``toxic`` and ``step`` of the score, the
    number ``seen`` of texts that were not trained on, and ``trained`` of those
    that were.  Seen texts stand for all of their class, so errors weigh as
    they are in the corpus.  A language with fewer than ``least`` seen texts of
    either class keeps 0.5, and among equally good thresholds the one nearest
    0.5 is taken.
    """
    seen, every = defaultdict(lambda: np.zeros((2, STEPS))), defaultdict(lambda: np.zeros(2))
    for row in counts:
        seen[row.lang][row.toxic, row.step] += row.seen
        every[row.lang][row.toxic] += row.seen + row.trained
    found, limits = {}, np.arange(STEPS + 1) / STEPS
    for lang, own in seen.items():
        sums = own.sum(axis=1)
        if sums.min() < least:
            continue
        below = np.concatenate([np.zeros((2, 1)), np.cumsum(own, axis=1)], axis=1) * (every[lang] / sums)[:, None]
        errors = np.round(below[1] + every[lang][0] - below[0], 6)
        found[lang] = float(min(zip(errors, np.abs(limits - 0.5), limits))[2])
    return found


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def marked(labels: DataFrame, most: int = 3000) -> DataFrame:
    """Labelled documents outside the held-out fifth: ``doc_id, toxic, chosen``.

    About ``most`` of each class at most are drawn by a hash of the id, and
    four fifths of those are ``chosen`` for training.
    """
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = stored(marks.where(~held_out()), "toxic_marks")
    share = F.lit(0.0)
    for row in marks.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == row.toxic, most / row["count"]).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30) < share
    kept = F.crc32(F.concat(F.lit("check "), F.col("doc_id").cast("string")).cast("binary")) % 5 == 0
    return marks.select("doc_id", "toxic", (drawn & ~kept).alias("chosen"))


def short(text: str = "text", characters: int = 12_000) -> Column:
    """Whether a text may be trained on: not empty, and of up to ``characters``."""
    return F.coalesce(F.char_length(text).between(1, characters), F.lit(False))


def train(docs: DataFrame, marks: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Classifier:
    """Fit the classifier on the short ones of the documents that ``marks`` has chosen.

    They fit in one process whatever the corpus.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(short())
    # The chosen ids are few whatever the corpus, so they go to every task and no text is shuffled.
    rows = rows.join(F.broadcast(marks.where("chosen")), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = sorted(rows.collect(), key=lambda r: (r.toxic, zlib.crc32(f"{r.doc_id}".encode()), r.doc_id))
    model = Classifier()
    if len({r.toxic for r in sample}) == 2:
        model.fit([r.text for r in sample], np.array([r.toxic for r in sample]))
    return model


def language_limits(scored: DataFrame, marks: DataFrame) -> dict[str, float]:
    """The thresholds of languages, from all labelled documents that were not trained on.

    ``scored`` has ``doc_id, lang, score`` and ``short``, whether a text was
    short enough for training.
    """
    trained = F.col("chosen") & F.col("short")
    counts = scored.select("doc_id", "lang", "score", "short").join(marks, "doc_id").groupBy(
        F.coalesce("lang", F.lit("")).alias("lang"), "toxic", F.least(F.floor(F.col("score") * STEPS), F.lit(STEPS - 1)).cast("int").alias("step")
    )
    return thresholds(counts.agg(F.count_if(~trained).alias("seen"), F.count_if(trained).alias("trained")).collect())


def _scored(docs: DataFrame, labels: DataFrame, row: Column, doc_id: str, text: str, lang: str) -> tuple[DataFrame, Column]:
    """``doc_id, lang, score`` and ``row`` of all rows of ``docs``, and the threshold of a row's language."""
    marks = marked(labels)
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, marks, doc_id, text))
    rows = docs.select(row.alias("row"), F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), short(text).alias("short"), F.col(text).alias("text"))
    scored = text_columns(rows, ["row", "doc_id", "lang", "short"], "text", lambda texts: {"score": shared.value.score(texts)}, "score double")
    scored = stored(scored, "toxicity")
    return scored, _limit(language_limits(scored, marks))


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Score every text: ``doc_id, held_out, score, predicted, rejected``, one row per row of ``docs``.

    ``score`` is the probability that a text is toxic, ``predicted`` whether it
    reaches 0.5, and ``rejected`` whether it reaches its language's threshold.
    Scores depend on texts alone.  Missing and empty texts score as texts
    without words.  Without labels of both classes every text scores the same,
    below one half.
    """
    scored, limit = _scored(docs, labels, F.lit(0), doc_id, text, lang)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= limit).alias("rejected")
    )


def _limit(limits: dict[str, float]) -> Column:
    """The threshold of a row's language."""
    limit = F.lit(0.5)
    for name, value in limits.items():
        limit = F.when(F.coalesce("lang", F.lit("")) == name, value).otherwise(limit)
    return limit


def drop_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` below their language's threshold, with all their columns."""
    scored, limit = _scored(docs, labels, F.struct("*"), doc_id, text, lang)
    return scored.where(F.col("score") < limit).select("row.*")
