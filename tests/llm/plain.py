"""The text operators' rules restated in plain Python, row by row."""

import hashlib
import re
import zlib
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def sharding_errors(rows, texts, n_shards):
    """rows: (doc_id, size, text_crc32, shard, slot)."""
    errors = []
    slots = {}
    for _, _, _, shard, slot in rows:
        slots.setdefault(shard, []).append(slot)
    counts = [len(slots.get(k, [])) for k in range(n_shards)]
    if max(counts) - min(counts) > 1 or set(slots) - set(range(n_shards)):
        errors.append(counts)
    errors += [k for k, s in slots.items() if sorted(s) != list(range(len(s)))]
    exp = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    if Counter((r[0], r[1], r[2]) for r in rows) != exp:
        errors.append("rows differ")
    return errors


def text_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), n < 10 or 100 * len(inside) > 20 * n)


def contamination(text, items):
    """n_words, n_hit, sorted item ids as strings; items: (item_id, text)."""
    words = ALNUM.findall((text or "").translate(UPPER))
    index = {}
    for i, w in enumerate(words):
        index.setdefault(w, []).append(i)
    hit, found = set(), set()
    for item, body in items:
        own = ALNUM.findall((body or "").translate(UPPER))
        for s in range(max(len(own) - 9, 1) if own else 0):
            window = own[s:s + 10]
            for i in index.get(window[0], []):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def fingerprint(text):
    """SimHash of 3-word shingles, 64 bits, as an unsigned integer."""
    words = [w.translate(UPPER) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints, bits):
    """fingerprints: (doc_id, fingerprint). Smallest id reachable, by id."""
    root = {f: f for _, f in fingerprints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    distinct = list(root)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    least = {}
    for d, f in fingerprints:
        if d is not None:
            least[find(f)] = min(d, least.get(find(f), d))
    return [(d, f, least.get(find(f))) for d, f in fingerprints]


def repeats_removed(texts, length):
    """Per text: removed bytes, maximal removed runs, what is left."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(c for c, g in zip(b, gone) if not g)
        out.append((sum(gone), len(re.findall(rb"\x01+", bytes(gone))), left))
    return out


def sha256(data):
    return hashlib.sha256(data).hexdigest()
