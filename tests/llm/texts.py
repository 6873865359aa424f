"""Small tables of made-up documents, with odd rows among them."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, source string, lang string, document string, copies long, row string, size string"
WORDS = "the river runs past old mills and quiet fields where people once traded wool for salt before winter came again".split()


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed", ","]) for _ in range(words))


def documents(seed: int = 1, many: int = 60) -> list[dict]:
    """Texts of many lengths; copies, near copies, missing values and repeated rows."""
    draw = random.Random(seed)
    texts = [prose(draw, draw.randrange(1, 90)) for _ in range(many)]
    long = prose(draw, 400)
    texts += [None, "", " \t\n", "\x0b\x0c", "Word", "two WORDS", "naïve café 東京 \x1c  🙂", prose(draw, 9000), "x" * 30_000]
    texts += [long, long.upper(), long.replace(" ", "\n\n"), long + " extra", long[:-1]] + [texts[0]] * 20
    rows = [
        {"doc_id": i * 3 % 1009, "text": t, "source": draw.choice(["b", "a", "ä", None, "c"]), "lang": draw.choice(["en", None])}
        for i, t in enumerate(texts)
    ]
    rows = [r | {"document": "d", "copies": 9, "row": "r", "size": None} for r in rows]
    return rows


def table(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.values()) for r in rows], DOCUMENTS).repartition(5)
