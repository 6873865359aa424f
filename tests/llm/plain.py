"""Plain single-process versions of the corpus operators, for comparison on small tables.

Each takes rows as dictionaries and returns ``{id: values}`` or a list of tuples.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_vectors(rows, threshold):
    unit = {}
    for r in rows:
        v = np.array([np.nan if x is None else x for x in r["embedding"] or [0.0]], dtype=np.float64)
        if r["label"] is not None and np.isfinite(v).all() and v.any():
            unit[r["vec_id"]] = (r["label"], v / np.linalg.norm(v))
    links = [
        (a, b) for a, b in combinations(unit, 2)
        if unit[a][0] == unit[b][0] and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= threshold
    ]
    count = defaultdict(int)
    for pair in links:
        for end in pair:
            count[end] += 1
    ids = [r["vec_id"] for r in rows]
    found = components(ids, links)
    return {i: (count[i], found[i], found[i] == i) for i in ids}


def exact_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256(SPACE.sub("", r["text"] or "").encode()).hexdigest()].append(r)
    found = []
    for digest, own in groups.items():
        keep = min(own, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))["doc_id"]
        found += [(r["doc_id"], keep, len(own), r["doc_id"] == keep, digest) for r in own]
    return found


def fingerprint(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64(" ".join(words[i : i + size]).encode(), seed=42).intdigest() for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts(rows, size, bits):
    prints = {r["doc_id"]: fingerprint(r["text"], size) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= bits]
    found = components(prints, links)
    return {i: (f"{p:016x}", found[i]) for i, p in prints.items()}


def targets(sizes, weights=(1, 2, 3), most=3.0):
    """Share the words of sources by weight, with no target above ``most`` times its source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        rest = [s for s in names if s not in full]
        level = left / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def crc_of(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def secrets(text):
    kinds = {
        "assign": [m.span() for m in re.finditer(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII
        ) if len(m[2]) >= 12],
        "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    order = list(kinds)
    spans = sorted((a, order.index(k), f"{k}:{a}:{b}") for k in kinds for a, b in kinds[k])
    return (*[len(kinds[k]) for k in order], digest([s for *_, s in spans]))


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (2 if i % 2 else 1)
        total += d // 10 + d % 10
    return total % 10 == 0


def personal(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15],
    }
    spans = [f"{k}:{a}:{b}" for k in kinds for a, b in kinds[k]]
    return (*map(len, kinds.values()), digest(spans))
