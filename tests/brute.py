"""Plain-Python versions of the analyses, for checking the Spark plans."""

import math
import re
from collections import Counter

from feedlens.functions.stopwords import base_stop_words, word_cloud_stop_words

VOWELS = set("aeiou")


def pattern(word: str) -> str:
    out = []
    for ch in word:
        if ch in VOWELS or (ch == "y" and out and out[-1] == "c"):
            out.append("v")
        else:
            out.append("c")
    return "".join(out)


def measure(stem: str) -> int:
    return len(re.findall("v+c+", pattern(stem)))


def has_vowel(stem: str) -> bool:
    return "v" in pattern(stem)


def porter_step1(w: str) -> str:
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    removed = False
    if w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and has_vowel(w[:-2]):
        w, removed = w[:-2], True
    elif w.endswith("ing") and has_vowel(w[:-3]):
        w, removed = w[:-3], True
    if removed:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif len(w) >= 2 and w[-1] == w[-2] and pattern(w)[-2:] == "cc" and w[-1] not in "lsz":
            w = w[:-1]
        elif measure(w) == 1 and len(w) >= 3 and pattern(w)[-3:] == "cvc" and w[-1] not in "wxy":
            w += "e"
    if w.endswith("y") and has_vowel(w[:-1]):
        w = w[:-1] + "i"
    return w


STOP = set(base_stop_words())


def analyse(text: str) -> list[str]:
    return [porter_step1(t) for t in re.findall("[a-z0-9]+", text.lower()) if t not in STOP]


def postings(docs: dict) -> set:
    out = set()
    for doc_id, text in docs.items():
        terms = analyse(text or "")
        for term, tf in Counter(terms).items():
            out.add((term, doc_id, tf, len(terms)))
    return out


def bm25(docs: dict, query: str, limit: int, k1=1.2, b=0.75) -> list:
    analysed = {d: analyse(t or "") for d, t in docs.items()}
    n = len(analysed)
    avgdl = sum(len(t) for t in analysed.values()) / n
    q = set(analyse(query))
    df = Counter(t for terms in analysed.values() for t in set(terms) if t in q)
    scores = {}
    for d, terms in analysed.items():
        tf = Counter(terms)
        s = 0.0
        for t in q:
            if tf[t]:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf[t] * (k1 + 1) / (tf[t] + k1 * (1 - b + b * len(terms) / avgdl))
        if any(tf[t] for t in q):
            scores[d] = s
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:limit]


CLOUD_STOP = set(word_cloud_stop_words())


def kept(token: str) -> bool:
    return token != "" and not token.isdigit() and token not in CLOUD_STOP


def word_frequencies(texts: list, top: int = 150) -> list:
    counts = Counter(t for text in texts for t in text.split(" ") if kept(t))
    folded = Counter()
    for term, n in counts.items():
        single = term[:-1] if term.endswith("s") and not term.endswith("ss") else None
        folded[single if single in counts else term] += n
    best = sorted(folded.items(), key=lambda x: (-x[1], x[0]))[:top]
    largest = best[0][1]
    return [(t, n, n / largest) for t, n in best]


def _log_l(k, n, x):
    first = 0.0 if k == 0 else k * math.log(x)
    second = 0.0 if n - k == 0 else (n - k) * math.log(1 - x)
    return first + second


def collocations(texts: list, threshold: float = 30.0) -> dict:
    unigrams = Counter(t for text in texts for t in text.split(" ") if kept(t))
    total = sum(unigrams.values())
    pairs = Counter()
    for text in texts:
        words = text.split(" ")
        for a, b in zip(words, words[1:]):
            if kept(a) and kept(b):
                pairs[(a, b)] += 1
    out = {}
    for (a, b), c12 in pairs.items():
        c1, c2 = unigrams[a], unigrams[b]
        p, p1 = c2 / total, c12 / c1
        p2 = (c2 - c12) / (total - c1) if total - c1 > 0 else 0.0
        score = 2 * (_log_l(c12, c1, p1) + _log_l(c2 - c12, total - c1, p2)
                     - _log_l(c12, c1, p) - _log_l(c2 - c12, total - c1, p))
        if score > threshold:
            out[f"{a} {b}"] = (c12, score)
    return out


def shingle_set(text: str) -> frozenset:
    words = text.split(" ")
    if len(words) < 3:
        return frozenset([text])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)
