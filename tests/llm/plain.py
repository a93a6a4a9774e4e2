"""Plain Python statements of what the text operators return, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower(text: str | None) -> str:
    return (text or "").translate(UPPER)


def contamination(docs, items, window=10):
    """Per document: words, hit words and the sorted ids of items with a window in it."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item_id)
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                ids = windows.get(tuple(words[i:i + size]))
                if ids:
                    hit.update(range(i, i + size))
                    found |= ids
        out.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Target of each source: shares by weight, with what exceeds the caps shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return share | capped
        capped |= {s: most * sizes[s] for s in above}


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
                for j in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(repeated))


def shingle_set(text: str | None, n=5) -> frozenset:
    words = WORD.findall(lower(text))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def components(docs) -> dict:
    """Smallest doc_id reachable over links of similarity 0.8, by comparing all pairs."""
    sets = {doc_id: shingle_set(text) for doc_id, text in docs}
    root = {doc_id: doc_id for doc_id in sets}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {a: (len(sets[a]), find(a)) for a in ids}


def remaining(texts: list[bytes], length: int) -> list[tuple[bytes, int, int]]:
    """What is left of each text without strings of ``length`` bytes that start elsewhere too."""
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(c for c, g in zip(t, gone) if not g), sum(gone), spans))
    return out


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_values(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of personal data that fixed patterns find, by start and kind."""
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in value.split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15)

    found = [(m.start(), place, kind, m.end()) for place, (kind, pattern) in enumerate(PERSONAL.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def source_audit(rows, least=3, reported=200) -> list[tuple]:
    """Divergence of each source of a language from the others, and its typical terms."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        found = term.findall(lower(text))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))

    def shares(count, kept):
        total = sum(count[t] for t in kept) + len(kept)
        return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

    def ranked(lang, source, part, values):
        order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
        return [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)]

    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        share = {s: shares(c, kept) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()), kept)
        for s, p in share.items():
            out += ranked(lang, s, "pair", [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept))
                                            for o, q in share.items() if o != s])
            out += ranked(lang, s, "term", [
                (t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept
                if sources[s][t] and p[t] > whole[t]])[:reported]
    return out


def vector_codes(rows, parts=16, entries=64, rounds=2):
    """Per id of ``(id, vector, label)`` rows: code, error and label error; and the codebooks."""
    kept = sorted(((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v)),
                  key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    pieces = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[piece[p] for piece in pieces[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(part, entry)), k)
                     for k, entry in enumerate(book)) for part, book in zip(piece, books)]
                for piece in pieces]

    for _ in range(rounds):
        nearest = assign()
        for p, book in enumerate(books):
            for k in range(len(book)):
                members = [piece[p] for piece, near in zip(pieces, nearest) if near[p][1] == k]
                if members:
                    book[k] = [sum(x) // len(members) for x in zip(*members)]
    nearest, by_label = assign(), Counter()
    for (_, _, label), near in zip(kept, nearest):
        by_label[label] += sum(d for d, _ in near)
    return {i: (bytes(k for _, k in near), sum(d for d, _ in near), by_label[label])
            for (i, _, label), near in zip(kept, nearest)}, books
