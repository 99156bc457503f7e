"""Plain versions of what the text operators compute, for small rows."""

import re
from collections import Counter

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(texts: dict, percent: int) -> dict:
    """Smallest id reachable over links of five-word shingle sets, with the size of each set."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return {k: (len(sets[k]), root[k]) for k in texts}


def contamination(texts: dict, items: list, window: int) -> dict:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if size and item is not None else ():
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    out = {}
    for key, text in texts.items():
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        out[key] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    return out


def without_repeats(texts: list, length: int) -> list:
    """Kept bytes and number of removed runs of every text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        out.append((bytes(b for i, b in enumerate(t) if i not in gone), runs))
    return out
