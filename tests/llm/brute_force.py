"""Plain versions of the text operators, written for clearness and without any index."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SECRETS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def alnum(text):
    return ALNUM.findall((text or "").translate(LOWER))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secrets(text):
    spans = []
    for place, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
        spans += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    counts = Counter(s[2] for s in spans)
    return (*[counts[k] for k in SECRETS], sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))))


def licenses(text):
    words = alnum(text)
    found = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def benchmark_hits(text, items, window=13):
    words = alnum(text)
    hit, names = set(), set()
    places = defaultdict(list)
    for item, item_text in items:
        own = alnum(item_text)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            places[tuple(own[k : k + window])].append(item)
    for length in {len(w) for w in places}:
        for i in range(len(words) - length + 1):
            if owners := places.get(tuple(words[i : i + length])):
                hit.update(range(i, i + length))
                names.update(str(o) for o in owners if o is not None)
    return len(words), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit) and 20 * len(hit) >= len(words)


def shingles(text):
    words = BLANK.findall((text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def near_components(docs, percent):
    """{key: (set size, smallest key reachable)} by comparing all sets that share a member."""
    sets = {key: shingles(text) for key, text in docs}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    holders = defaultdict(list)
    for key, members in sets.items():
        for m in members:
            holders[m].append(key)
    for a, members in sets.items():
        shared = Counter(b for m in members for b in holders[m] if b > a)
        for b, both in shared.items():
            if 100 * both >= percent * (len(members) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def crc32(text):
    return zlib.crc32((text or "").encode())
