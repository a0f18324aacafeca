"""Plain Python versions of the corpus jobs, for small inputs."""

import re
from collections import Counter, defaultdict


def texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def similar(sets, percent):
    holders = defaultdict(list)
    for doc, own in sets.items():
        for s in own:
            holders[s].append(doc)
    both = Counter()
    for docs in holders.values():
        both.update((a, b) for i, a in enumerate(docs) for b in docs[:i])
    return [(a, b) for (a, b), n in both.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]


def repeated_bytes(rows, length):
    """Per row (id, text): what stays when every string of ``length`` bytes that starts twice is cut."""
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[i : i + length] for _, d in data for i in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for at in range(len(d) - length + 1):
            if seen[d[at : at + length]] > 1:
                gone[at : at + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return out


def repeated_lines(docs, least):
    """(document, line) of every line that an earlier one equals, from ``least`` words on but for one word at most."""
    first, short, changed, gone = set(), set(), set(), set()
    for doc in sorted(docs):
        for i, line in enumerate(docs[doc].split("\n")):
            w = tuple(line.lower().split())
            if not w:
                continue
            if len(w) < least:
                if w in short:
                    gone.add((doc, i))
                short.add(w)
                continue
            cut = [w[:k] + w[k + 1 :] for k in range(len(w))]
            if w in first or w in changed or any(c in first or (k, c) in changed for k, c in enumerate(cut)):
                gone.add((doc, i))
            first.add(w)
            changed.update(cut)
            changed.update(enumerate(cut))
    return gone


def aligned(texts, encode_a, encode_b):
    """Per text, tokens and links of two tokenizers and the sums over its links; ``encode`` gives (id, bytes) of each token."""
    found, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a, b = (encode(text) if text else [] for encode in (encode_a, encode_b))
        if not all(b"".join(part for _, part in own) == whole for own in (a, b)):
            a = b = []
        spans = []
        for own in (a, b):
            ends = [sum(len(part) for _, part in own[: i + 1]) for i in range(len(own))]
            spans.append([(i, end - len(part), end) for (i, part), end in zip(own, ends, strict=True)])
        links = [(i, j) for i, a0, a1 in spans[0] for j, b0, b1 in spans[1] if a0 < b1 and b0 < a1]
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups, before = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, _, end in own if before < end <= cut) for own in spans))
            before = cut
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), text)
            for a, b, g, links, text in found]


def repetition(text):
    """Words, their characters, symbols, repeated lines and words in repeated eight-word passages."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(again)
