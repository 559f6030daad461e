"""Plain re-computations of the corpus operators' results, one document at a time."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def words(text, pattern=WORD):
    return pattern.findall((text or "").translate(UPPER))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def phrases(text):
    """n_words, n_base, first_word, last_word, base_labels."""
    w = words(text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if tuple(w[i:i + len(p)]) == p]
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def duplicates(rows):
    """doc_id -> keep_id, group_size, kept, text_sha256."""
    plain = {d: re.sub(r"[\x20\x09-\x0D]", "", t or "") for d, t in rows}
    groups: dict = {}
    for d, t in rows:
        groups.setdefault(plain[d], []).append((-len(t or ""), d))
    return {d: (min(groups[plain[d]])[1], len(groups[plain[d]]), min(groups[plain[d]])[1] == d, sha(plain[d]))
            for d, _ in rows}


def contamination(text, benchmark, width=10):
    """n_words, n_hit, n_items, items_sha256."""
    w = words(text)
    at: dict = {}
    for i, x in enumerate(w):
        at.setdefault(x, []).append(i)
    hit, items = set(), set()
    for item, passage in benchmark:
        b = words(passage)
        for s in range(max(len(b) - width, 0) + 1 if b else 0):
            window = b[s:s + width]
            for i in at.get(window[0], ()):
                if w[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add(str(item))
    return len(w), len(hit), len(items), sha(",".join(sorted(items)))


def secrets(text):
    """n_assign, n_access, n_hex, base_sha256."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    kinds = ("assign", "access", "hex")
    return (*(sum(k == n for _, k, _ in found) for n in range(3)),
            sha(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found))))


def shingle_set(text, size=3):
    w = words(text, SPACED)
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()


def similar(rows, size=3, percent=90):
    """doc_id -> set size, smallest doc_id reachable; every pair sharing a shingle is compared."""
    sets = {d: shingle_set(t, size) for d, t in rows}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    lists: dict = {}
    for d in sorted(sets):
        shared: dict = {}
        for s in sets[d]:
            for other in lists.setdefault(s, []):
                shared[other] = shared.get(other, 0) + 1
            lists[s].append(d)
        for other, same in shared.items():
            if 100 * same >= percent * (len(sets[d]) + len(sets[other]) - same):
                a, b = sorted((root(d), root(other)))
                parent[b] = a
    return {d: (len(sets[d]), root(d)) for d in sets}


def domain_scores(rows, good, prior=20.0):
    """doc_id -> n_words, score."""
    split = {d: words(t) for d, t in rows}
    single, double = (Counter(), Counter()), (Counter(), Counter())
    for d, w in split.items():
        single[d not in good].update(w)
        double[d not in good].update(zip(w, w[1:]))
    size = [sum(c.values()) for c in single]
    distinct = len(single[0] | single[1])

    def loss(side, before, word):
        scale = size[0] / size[side]
        chance = (single[side][word] * scale + 0.5) / (size[0] + 0.5 * distinct)
        if before is not None:
            chance = (double[side][before, word] * scale + prior * chance) / (single[side][before] * scale + prior)
        return -math.log(chance)

    return {d: (len(w), sum(loss(1, a, b) - loss(0, a, b) for a, b in zip([None, *w], w)) / max(len(w), 1))
            for d, w in split.items()}
