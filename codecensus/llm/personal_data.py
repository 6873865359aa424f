"""Finding personal data: fixed patterns, and identifiers learnt from their context."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.llm.tables import slices, spread_join, stored, text_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Digits are matched from the start of their run only, which finds the same
#: addresses and keeps long runs cheap.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"[0-9]\S*")
#: Digits and length of a string that may be an identifier.
LEAST_DIGITS, LENGTHS = 4, (5, 40)
#: Years, dates, times and amounts, which identify nobody.
ORDINARY = re.compile(
    r"(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:19|20)[0-9]{2}"
    r"|[0-2]?[0-9](?::[0-5][0-9]){1,2}|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]{1,2})?|[0-9]+\.[0-9]{1,2}"
)
#: Buckets of contexts whose places are counted; contexts that share one are told apart later.
BUCKETS = 1 << 22


def emails(text: str) -> list[tuple[int, int]]:
    """Mail addresses, found from each @ outwards."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append((start, last))
        at = text.find("@", last)
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of mail addresses, IP addresses, card numbers and phone numbers."""
    found = {kind: [] for kind in KINDS}
    found["email"] = emails(text)
    found["ip"] = [m.span() for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(m.span())
    found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns of a value: the word before it, the two before it, and the two after it (``_ is my``)."""
    before = WORD.findall(text[max(0, start - 60) : start].lower())[-2:]
    after = WORD.findall(text[end : end + 60].lower())[:2]
    found = [before[-1]] if before else []
    found += [" ".join(before)] if len(before) == 2 else []
    return found + (["_ " + " ".join(after)] if len(after) == 2 else [])


def candidates(text: str, known: list[tuple[int, int]]) -> list[dict]:
    """Strings that are or may be identifiers and numbers that are none, once for each of their patterns.

    ``known`` spans score 1.  Others hold digits, stand between white space and
    touch no known span: few digits by themselves, years, dates, times and
    amounts score 0, and what may be an identifier has no score.  Strings of
    under 5 or over 40 characters are never taken for one.
    """
    known = sorted(known)
    found = [(start, end, 1.0) for start, end in known]
    last, k = 0, 0
    for m in DIGITS.finditer(text):
        start = 1 + max(text.rfind(c, last, m.start()) for c in " \n\t\r")
        start, last = start or last, m.end()
        end = m.end()
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not text[start].isalnum():
            start += 1
        while k < len(known) and known[k][1] <= start:
            k += 1
        if k < len(known) and known[k][0] < end:
            continue
        digits = sum("0" <= c <= "9" for c in text[start:end])
        # Digits in groups may be one identifier, so a short group says nothing.
        grouped = text[max(0, start - 2) : max(0, start - 1)].isdigit() or text[end + 1 : end + 2].isdigit()
        if ORDINARY.fullmatch(text, start, end) or digits < LEAST_DIGITS:
            if not grouped:
                found.append((start, end, 0.0))
        elif LENGTHS[0] <= end - start <= LENGTHS[1]:
            found.append((start, end, None))
    return [{"pattern": p, "value": text[a:b], "start": a, "end": b, "score": s} for a, b, s in found for p in contexts(text, a, b)]


def context_places(docs: DataFrame, patterns: DataFrame, text: str = "text") -> DataFrame:
    """How often the words of each pattern occur side by side in all texts: ``pattern, places``."""
    patterns = patterns.select("pattern", F.regexp_replace("pattern", "^_ ", "").alias("words"))
    bucket = F.crc32(F.col("words").cast("binary")) % BUCKETS
    wanted = np.zeros(BUCKETS, dtype=bool)
    wanted[patterns.select(bucket.alias("bucket")).distinct().toArrow()["bucket"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pairs, single = Counter(), Counter()
                for one in part.column("text").to_pylist():
                    words = WORD.findall((one or "").lower())
                    single.update(words)
                    pairs.update(zip(words, words[1:]))
                named = chain(single.items(), ((f"{a} {b}", n) for (a, b), n in pairs.items()))
                rows = [(p, n) for p, n in named if shared.value[zlib.crc32(p.encode()) % BUCKETS]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["words", "n"]
                )

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "words string, n long")
    return counts.groupBy("words").agg(F.sum("n").alias("places")).join(patterns, "words").select("pattern", "places")


def trusted_patterns(
    links: DataFrame, docs: DataFrame, sure: float = 0.9, rounds: int = 3, least: int = 3, often: float = 0.05, text: str = "text"
) -> DataFrame:
    """Contexts that announce identifiers: column ``pattern``.

    ``links`` holds distinct ``(pattern, value)`` with the ``score`` of the
    value and its number ``n`` of places.  A context is trusted if it precedes
    ``least`` known identifiers, if they are a share ``sure`` of its scored
    values, and if it precedes one in a share ``often`` of its places in
    ``docs``, which common words do not.  Values without a score count neither
    for nor against a context.  Those of a trusted one then score as it does,
    so that values found by one context support another.
    """
    open_value = F.col("score").isNull()
    # Other contexts can't be trusted or have nothing to find.
    useful = links.groupBy("pattern").agg(F.count_if(open_value).alias("open"), F.count_if(open_value | (F.col("score") > 0)).alias("values"))
    useful = stored(useful.where((F.col("open") > 0) & (F.col("values") >= least)).select("pattern"), "useful_contexts")
    places = stored(context_places(docs, useful, text), "context_places")
    links = stored(spread_join(links, useful, "pattern", "inner"), "useful_links")

    def trusted(scored: DataFrame) -> DataFrame:
        known = F.col("score") > 0
        sums = scored.groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.count_if(known).alias("known"),
            F.sum(F.when(known, F.col("n"))).alias("announced"), F.sum(F.when(open_value, F.col("n")).otherwise(0)).alias("open"),
        )
        enough = (F.col("trust") >= sure) & (F.col("known") >= least)
        return sums.join(places, "pattern").where(enough & (F.col("announced") >= often * (F.col("places") - F.col("open")))).select("pattern", "trust")

    scored = links
    for _ in range(rounds):
        values = spread_join(links.where(open_value), trusted(scored), "pattern", "inner").groupBy("value").agg(F.max("trust").alias("best"))
        scored = spread_join(links, values, "value").select("pattern", "value", "n", F.coalesce("score", "best").alias("score"))
        scored = stored(scored, "scores")
    return trusted(scored).select("pattern")


def personal_spans(docs: DataFrame, sure: float = 0.9, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal data in every text, one row per row of ``docs``.

    Columns: ``doc_id``, the numbers ``n_email, n_ip, n_card, n_phone`` of
    pattern matches, ``base_sha256`` over their spans, and ``spans``, all spans
    as ``kind:start:end`` by kind and start, joined by commas.  Kind ``other``
    marks identifiers that no pattern knows but that stand next to words which
    go with known ones in the whole corpus.  Missing and empty texts have no
    spans.
    """
    one = pa.struct([("pattern", pa.string()), ("value", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def make(texts: list) -> dict[str, object]:
        counts = {f"n_{kind}": np.zeros(len(texts), dtype=np.int64) for kind in KINDS}
        hashes, joined, maybe = [], [], []
        for i, text in enumerate(texts):
            found = base_spans(text or "")
            for kind in KINDS:
                counts[f"n_{kind}"][i] = len(found[kind])
            joined.append(",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in found[kind]))
            hashes.append(hashlib.sha256(joined[-1].encode()).hexdigest())
            maybe.append(candidates(text or "", [s for kind in KINDS for s in found[kind]]))
        return counts | {"base_sha256": hashes, "spans": joined, "maybe": pa.array(maybe, pa.list_(one))}

    columns = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    found = text_columns(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), ["doc_id"], "text", make,
        columns + ", maybe array<struct<pattern string, value string, start long, end long, score double>>",
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal_data")
    maybe = found.select("row", F.explode("maybe").alias("one")).select("row", "one.*")
    links = stored(maybe.groupBy("pattern", "value").agg(F.max("score").alias("score"), F.count("*").alias("n")), "contexts")
    new = spread_join(maybe.where("score is null"), trusted_patterns(links, docs, sure, text=text), "pattern", "inner").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("new")
    )
    more = F.transform("new", lambda s: F.concat_ws(":", F.lit("other"), s["start"], s["end"]))
    spans = F.concat_ws(",", F.when(F.col("spans") != "", F.col("spans")), more)
    return found.drop("maybe").join(new, "row", "left").withColumn("spans", spans).drop("row", "new")
