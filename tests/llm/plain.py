"""Plain Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

GAP = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def copies(docs):
    """(id, text) rows to {(id, keep_id, group_size, kept, sha256)} with counts."""
    groups = {}
    for i, text in docs:
        groups.setdefault(GAP.sub(" ", text or ""), []).append(i)
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        for n, i in enumerate(sorted(ids, key=lambda i: (i is None, i or 0))):
            out[(i, keep, len(ids), n == 0, sha(text))] += 1
    return out


def without_repeats(docs, window=20):
    """Rows sorted by id to [(id, n_words, n_removed, sha256)]."""
    seen, out = set(), []
    for i, text in docs:
        own = words(text)
        gone = set()
        for s in range(len(own) - window + 1):
            key = tuple(own[s:s + window])
            if key in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        out.append((i, len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone))))
    return out


def measure(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    own = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
    hit = {j for i in range(len(own) - 4) if windows[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(hit), len(own) < 10 or 100 * len(hit) > 20 * len(own))


def shingles(text, size=4):
    own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    return {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def similar_groups(docs, size=4, similar=85):
    """(id, text) rows to {id: (n_shingles, smallest id reachable)}."""
    sets = {i: shingles(text, size) for i, text in docs}
    where = {}
    for i, own in sets.items():
        for token in own:
            where.setdefault(token, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        common = Counter(j for token in own for j in where[token] if j < i)
        for j, both in common.items():
            if 100 * both >= similar * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(own), find(i)) for i, own in sets.items()}


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """{source: size} to {source: target}, by cutting off one excess at a time."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        left = total - sum(fixed.values())
        rest = [s for s in order if s not in fixed]
        level = left / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if weight[s] * level > most * sizes[s] + 1e-9]
        if not over:
            return fixed | {s: weight[s] * level for s in rest}
        fixed |= {s: most * sizes[s] for s in over}


def url_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def url_rule(host, path, rules):
    found = [(len(r), r, v) for v, r in rules
             if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return max(found)[1:] if found else (None, None)


def url_scores(urls, known):
    """Mean log-likelihood ratio of each address's characters after the longest context seen 8 times."""
    grams = lambda url: [("\x02\x02\x02" + url)[i:i + 4] for i in range(len(url))]
    counts, contexts = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for url, good in known:
        for gram in grams(url):
            for k in range(4):
                counts[gram[k:]][good] += 1
                contexts[len(gram[k:]), gram[k:-1]][good] += 1

    def ratio(gram):
        for own in (gram[k:] for k in range(4)):
            seen = contexts.get((len(own), own[:-1]), (0, 0))
            if own in counts and sum(seen) >= 8:
                bad, good = (math.log((n + 0.1) / (all_ + 6.4)) for n, all_ in zip(counts[own], seen))
                return good - bad
        return 0.0

    return [sum(map(ratio, grams(url))) / len(url) for url in urls]
