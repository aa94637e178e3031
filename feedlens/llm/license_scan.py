"""License notices in texts, with what part of the notice they hold and where.

Notices and texts are reduced to fingerprints by winnowing (Schleimer,
Wilkerson, Aiken 2003): of every ``WINDOW`` neighbouring runs of ``RUN`` words
the one with the smallest hash is chosen, so two texts that share ``RUN +
WINDOW - 1`` words in a row share a fingerprint.  An inverted index of the
notices' fingerprints names candidates and where they would begin.  There the
notice's words are aligned with the text's, within a band that allows for words
put in or left out, which gives the matched words and their span.  Words that
tell licenses and their versions apart must all agree, however much else does.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import Words, by_bytes, mixed, split_words

RUN = 3
WINDOW = 2
#: Words by which an alignment may drift, and the share of a notice, and of its span, that must match.
BAND = 8
MIN_COVERAGE = 0.8

#: Usual short notices of public licenses.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
}


def _more_notices() -> Iterator[tuple[str, str]]:
    """Short notices that differ by the license's name and version only."""
    for short, name, versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                  ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))):
        for version in versions:
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield license, f"licensed under the GNU {name} Public License, version {version}."
            yield license, f"licensed under the GNU {name} Public License v{version}."
            yield license, (f"it under the terms of the GNU {name} Public License as published by the Free Software "
                            f"Foundation, either version {version} of the License, or (at your option) any later version.")
            yield license, (f"it under the terms of the GNU {name} Public License as published by the Free Software "
                            f"Foundation, version {version}.")
    for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version, area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."
            yield f"CC-{short}-{version}", f"licensed under a Creative Commons {name} {version} {area} License"
    yield "CC0-1.0", "Licensed under CC0 1.0."
    yield "CC0-1.0", "dedicated to the public domain under CC0 1.0 Universal"
    for version in ("1.1", "2.0"):
        yield f"MPL-{version}", f"Licensed under the Mozilla Public License, version {version}."
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    for version in ("1.0", "2.0"):
        yield f"EPL-{version}", f"Licensed under the Eclipse Public License, version {version}."
    yield "BSL-1.0", "Distributed under the Boost Software License, Version 1.0."
    yield "BSD", "Licensed under the BSD License."
    yield "ISC", "Licensed under the ISC License."
    yield "Unlicense", "This is free and unencumbered software released into the public domain."


def default_templates() -> dict[str, list[str]]:
    """Short notices and full texts of common licenses, by license."""
    templates = {name: list(texts) for name, texts in NOTICES.items()}
    for name, text in _more_notices():
        if text not in templates.setdefault(name, []):
            templates[name].append(text)
    for file in sorted(files("feedlens.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        templates.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8").strip())
    return templates


#: Words that name a license, and those before a number that make it a version.
_NAME = re.compile(r"(?:mit|isc|bsd|apache|mozilla|eclipse|boost|artistic|general|lesser|library|affero|documentation|cc0?"
                   r"|by-.*|attribution.*|sharealike|noncommercial|noderivatives|noderivs|[al]?gpl.*)$")
_BEFORE_VERSION = {"version", "v", "license", "by"}
_VERSION = re.compile(r"v?[0-9]+(?:\.[0-9]+)*$")
#: Longer templates are full texts, named by their first words.
NOTICE_WORDS = 60
TITLE_WORDS = 20

_MARKS = ".,;:!?()[]{}<>\"'*#/|"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(word: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word).strip(_MARKS)


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen hashes, the text each is of, and the word each begins at."""
    trimmed = Words(words.codes, words.starts, pc.utf8_trim(
        pa.array(words.vocabulary, pa.string()), _MARKS).to_numpy(zero_copy_only=False))
    own = trimmed.hashes()[words.codes]
    sizes = np.diff(words.starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(own)) - np.repeat(words.starts[:-1], sizes)
    if len(own) < RUN:
        return own[:0], text[:0], at[:0]
    runs = np.zeros(len(own) - RUN + 1, np.uint64)
    for i in range(RUN):
        runs = mixed(runs + own[i:len(own) - RUN + 1 + i])
    whole = text[RUN - 1:] == text[:len(runs)]
    runs, text, at = runs[whole], text[:len(whole)][whole], at[:len(whole)][whole]
    # the smaller of each two neighbours, and the only run of a text of RUN words
    follows = np.append(text[1:] == text[:-1], False)
    smaller = np.append(runs[:-1] <= runs[1:], False)
    chosen = follows & smaller
    chosen[1:] |= (follows & ~smaller)[:-1]
    chosen |= ~follows & ~np.insert(follows[:-1], 0, False)[:len(follows)]
    return runs[chosen], text[chosen], at[chosen]


def align(notice: list[str], words: list[str]) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order in ``words``; the first and last place they match.

    Only words whose places differ by ``2 * BAND`` at most are compared.
    """
    none = (0, 0, 0)  # matched words, the first place, minus the last: more words, then a shorter span
    before: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(notice):
        row = {}
        for j in range(max(0, i - 2 * BAND), min(len(words), i + 2 * BAND + 1)):
            row[j] = max(row.get(j - 1, none), before.get(j, none))
            if words[j] == word:
                matched, first, _ = before.get(j - 1, none)
                row[j] = max(row[j], (matched + 1, first if matched else j, -j))
        before = row
    matched, first, last = max(before.values(), default=none)
    return matched, first, -last


def telling_words(words: Sequence[str]) -> list[str]:
    """The words that name a license or its version."""
    told = []
    for before, word in zip(["", *words], words, strict=False):
        if _NAME.match(word):
            told.append(word)
        elif _VERSION.match(word) and (word[0] == "v" or before in _BEFORE_VERSION or _NAME.match(before)):
            told.append(word.removeprefix("v"))
    return told


def _same_license(template: list[str], found: list[str]) -> bool:
    if len(template) <= NOTICE_WORDS:
        return telling_words(template) == telling_words(found)
    title = telling_words(template[:TITLE_WORDS])
    return title == telling_words(found[:TITLE_WORDS + BAND])[:len(title)]


def _index(templates: Mapping[str, Sequence[str]]) -> tuple[list[tuple[str, list[str]]], dict[int, list[tuple[int, int]]]]:
    notices = [(name, [_plain(w) for w in _WORD.findall(text)]) for name, texts in templates.items() for text in texts]
    index = defaultdict(list)
    texts = pa.array([text for texts in templates.values() for text in texts], pa.string())
    for value, notice, at in zip(*fingerprints(split_words(texts)), strict=True):
        index[int(value)].append((int(notice), int(at)))
    return notices, index


def find_notices(text: str, hits: list[tuple[int, int]], notices) -> list[tuple]:
    """``(license, coverage, matched, start, end)`` of the notices near ``hits``, best first.

    A hit is a notice and the word of the text at which it would begin.
    """
    spans = [(m.start(), m.end(), _plain(m[0])) for m in _WORD.finditer(text)]
    found = []
    near = Counter(hits)
    aligned = defaultdict(list)
    for notice, begin in sorted(near, key=lambda hit: (-near[hit], hit)):
        name, words = notices[notice]
        first = max(0, begin - BAND)
        if min(len(spans), begin + len(words) + BAND) - first < MIN_COVERAGE * len(words):
            continue
        if len(words) > NOTICE_WORDS:
            # a text with enough of the words in order shares at least a twentieth as many fingerprints
            shared = sum(near.get((notice, begin + i), 0) for i in range(-2 * BAND, 2 * BAND + 1))
            if 20 * shared < len(words) or any(abs(begin - other) <= BAND for other in aligned[notice]):
                continue
            aligned[notice].append(begin)
        part = spans[first:max(0, begin + len(words) + BAND)]
        matched, start, end = align(words, [w for _, _, w in part])
        if (matched >= MIN_COVERAGE * max(len(words), end - start + 1)
                and _same_license(words, [w for _, _, w in part[start:end + 1]])):
            found.append((matched, matched / len(words), name, part[start][0], part[end][1]))
    kept = []
    for matched, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], *f[2:])):
        if all(end <= k[3] or start >= k[4] for k in kept):
            kept.append((name, coverage, matched, start, end))
    return sorted(kept, key=lambda k: k[3])


def _scan(templates: Mapping[str, Sequence[str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices, index = _index(templates)
        known = np.array(sorted(index), np.uint64)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                values, text, at = fingerprints(split_words(part.column("text")))
                hit = known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
                hits = defaultdict(list)
                for value, row, word in zip(values[hit].tolist(), text[hit].tolist(), at[hit].tolist(), strict=True):
                    hits[row] += [(notice, word - place) for notice, place in index[value]]
                rows, found = [], []
                for row, near in hits.items():
                    for one in find_notices(part.column("text")[row].as_py(), near, notices):
                        rows.append(row)
                        found.append(one)
                columns = zip(*found, strict=True) if found else [[]] * 5
                types = pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())),
                     *(pa.array(x, t) for x, t in zip(columns, types, strict=True))],
                    names=["id", "license", "coverage", "matched_words", "start", "end"])
    return run


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``(id_col, license, coverage, matched_words, start, end)``, a row for each notice found.

    ``templates`` maps each license to its notices and full texts, by default
    those of :func:`default_templates`.  ``coverage`` is the share of the notice's words that the text holds in
    order; ``start`` and ``end`` (exclusive) are characters.  Of overlapping
    notices the one with most matched words is reported.  Null and empty texts
    hold none; repeated rows and null ids are scanned like any other row; other
    columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan(default_templates() if templates is None else templates), f"id {id_type}, license string, coverage double, matched_words long, "
                               "start long, end long").withColumnRenamed("id", id_col))
