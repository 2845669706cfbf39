"""Plain single-machine versions of what the text operators compute, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """The four always reported kinds by their defining patterns."""
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
          if all(int(p) <= 255 for p in m[0].split("."))]
    card = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 16 <= len(d := "".join(DIGIT.findall(m[0]))) <= 19 and luhn(d)]
    phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return {"email": email, "ip": ip, "card": card, "phone": phone}


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Credentials of known form by their defining patterns, by start and then kind."""
    found = [(*m.span(), 0, "assign") for m in re.finditer(
        r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.A) if len(m[1]) >= 6]
    found += [(*m.span(), 1, "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(*m.span(), 2, "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(s, e, k) for s, e, _, k in sorted(found, key=lambda f: (f[0], f[2]))]


def joined_hash(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, signs, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def source_targets(sizes: dict[str | None, int], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    """Share all sizes by weight; what a source cannot give goes to the others until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: float(most * sizes[s]) if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < n:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Per document the size of its shingle set and the smallest document it is linked with, directly or not."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for h in s:
            holders.setdefault(h, []).append(i)
    tried = set()
    for group in holders.values():
        for k, a in enumerate(group):
            for b in group[:k]:
                if (a, b) not in tried:
                    tried.add((a, b))
                    common = len(sets[a] & sets[b])
                    if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                        x, y = sorted((top(a), top(b)))
                        root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def divergence(rows: list[tuple[str | None, str | None, str | None]], least: int = 30, top: int = 50) -> set[tuple]:
    """From (text, lang, source) rows: (lang, source, part, item, value, rank) of distances and favoured terms."""
    uses: dict = {}
    documents: dict = {}
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in terms]
        uses.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (own, s), c in uses.items() if own == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        each = {s: shares(c) for s, c in groups.items()}
        for s, own in each.items():
            pairs = [(sum(abs(own[t] - p[t]) for t in kept), o) for o, p in each.items() if o != s]
            terms = [(own[t] - whole[t], t) for t in kept if groups[s][t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return out
