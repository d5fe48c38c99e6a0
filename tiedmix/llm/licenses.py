"""Find license texts and notices in documents, with the share of the template that is there and its place.

Templates are fingerprinted: of the hashes of every three neighbouring words, the smallest of each two in a
row is kept, and an inverted index lists the templates and places of each fingerprint. Looked up there, a
document's runs of three words name candidate templates and places in them. Notices are aligned as a whole, word by word
within a band around the place where they would begin; words added inside count against the match. Of whole license
texts any passage is found: places that follow each other in template and document are chained, what lies between them is
aligned, and a passage ends where changed, missing and added words outweigh the matching ones. Its coverage is its share of the license.

Words are runs of ASCII letters and digits in any case; other characters separate them. Null and empty texts
match nothing. Every input row is scanned, repeated ones too. Templates of under three words are ignored.
"""

from __future__ import annotations

import pkgutil
import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiedmix.llm.common import batches, table

GRAM = 3
WINDOW = 2
BAND = 8
MIN_COVERAGE = 0.8

#: Templates of more words are license texts, of which passages count too.
NOTICE_WORDS = 40
#: Fewest matching words of a passage, and most words between two of its places.
PASSAGE_WORDS = 20
GAP = 60

LICENSE_TEXTS = (
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2", "GPL-3", "ISC", "LGPL-2.1", "LGPL-3", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense",
)


def _notices() -> dict[str, str]:
    """Notices by name. Each version and variant has its own, so that none is taken for its neighbour."""
    out = {
        "MIT notice": "Released under the MIT License.",
        "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
        "Apache-1.1 notice": "Licensed under the Apache License, Version 1.1",
        "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "CC0-1.0 notice": "Licensed under CC0 1.0",
        "Unlicense notice": "Released under the Unlicense",
    }
    for version in ("1.1", "2.0"):
        out[f"MPL-{version} notice"] = f"subject to the terms of the Mozilla Public License, version {version}"
        out[f"MPL-{version} short notice"] = f"licensed under the Mozilla Public License, version {version}"
    for short, name, versions in (("GPL", "", ("1", "2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        out[f"{short} header"] = f"you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as published by the Free Software Foundation"
        for version in versions:
            out[f"{short}-{version if '.' in version else version + '.0'} notice"] = f"licensed under the GNU {name}General Public License, version {version}"
    terms = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for variant in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            out[f"CC-{variant}-{version} notice"] = f"Licensed under CC {variant} {version}"
            name = "-".join(terms[t] for t in variant.split("-"))
            out[f"CC-{variant}-{version} long notice"] = f"licensed under a Creative Commons {name} {version} {scope} License"
    return out


#: Public notices and whole license texts.
TEMPLATES: dict[str, str] = _notices() | {name: (pkgutil.get_data(__package__, f"license_texts/{name}.txt") or b"").decode() for name in LICENSE_TEXTS}

_LOWER = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i > 127 else 32 for i in range(256))
_FOUND = pa.schema([
    ("doc", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("matched_words", pa.int64()), ("first_char", pa.int64()), ("end_char", pa.int64()),
])


def _fingerprints(words: list[int]) -> Iterator[tuple[tuple[int, ...], int]]:
    """Winnowed runs of three known words and their places; -1 stands for a word no template has."""
    grams = [tuple(words[i : i + GRAM]) for i in range(len(words) - GRAM + 1)]
    ranks = [hash(g) if -1 not in g else None for g in grams]
    last = -1
    for i in range(max(1, len(grams) - WINDOW + 1)):
        near = [j for j in range(i, min(i + WINDOW, len(grams))) if ranks[j] is not None]
        if near and (best := min(near, key=lambda j: (ranks[j], -j))) != last:
            last = best
            yield grams[best], best


def align(template: list[int], words: list[int], begin: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of the template found in order near ``begin``, and the first and last place of that match."""
    nothing = (0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, begin + i - band), min(len(words), begin + i + band + 1)):
            best = max(above.get(j, nothing), row.get(j - 1, nothing), key=lambda x: (x[0], x[1] - x[2]))
            if words[j] == word:
                count, first, _ = above.get(j - 1, nothing)
                best = max(best, (count + 1, first if count else j, j), key=lambda x: (x[0], x[1] - x[2]))
            row[j] = best
        above = row
    return max(above.values(), key=lambda x: (x[0], x[1] - x[2]), default=nothing)


def _chains(anchors: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Lists of places (in the document, in the template) that follow each other closely in both."""
    at: dict[int, list[int]] = defaultdict(list)
    for i, place in anchors:
        at[i].append(place)
    done: list[list[tuple[int, int]]] = []
    live: list[list[tuple[int, int]]] = []
    for i in sorted(at):
        done += [c for c in live if i - c[-1][0] > GAP]
        live = [c for c in live if i - c[-1][0] <= GAP]
        steps = [(abs(i - c[-1][0] - p + c[-1][1]), -len(c), k, p) for k, c in enumerate(live) for p in at[i] if 0 < p - c[-1][1] <= GAP]
        grown, placed = set(), set()
        for _, _, k, p in sorted(steps):
            if k not in grown and p not in placed:
                live[k].append((i, p))
                grown.add(k)
                placed.add(p)
        live += [[(i, p)] for p in at[i] if p not in placed]
    return done + live


def _pieces(template: list[int], words: list[int], anchors: list[tuple[int, int]], min_coverage: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Matching words, and first and last place in the document and in the template, of each chain's passages."""
    cost = min_coverage / max(1 - min_coverage, 1e-9)
    for chain in _chains(anchors):
        if chain[-1][0] + GRAM - chain[0][0] < PASSAGE_WORDS - 2 * GRAM:
            continue
        (i, p), (end, last) = chain[0], (chain[-1][0] + GRAM, chain[-1][1] + GRAM)
        while i and p and words[i - 1] == template[p - 1]:
            i, p = i - 1, p - 1
        while end < len(words) and last < len(template) and words[end] == template[last]:
            end, last = end + 1, last + 1
        score, count, best = 0.0, 0, (0.0, 0, 0, 0, 0, 0)
        start, own_start = i, p
        for to, place in [*chain[1:], (end, last)]:
            doc, own = words[i:to], template[p:place]
            same = len(doc) if doc == own else sum(b.size for b in SequenceMatcher(None, own, doc, autojunk=False).get_matching_blocks())
            score += same - cost * (max(len(doc), len(own)) - same)
            count += same
            i, p = to, place
            if score > best[0]:
                best = (score, count, start, to - 1, own_start, place - 1)
            if score <= 0:
                if best[1] >= PASSAGE_WORDS:
                    yield best[1:]
                score, count, best, start, own_start = 0.0, 0, (0.0, 0, 0, 0, 0, 0), to, place
        if best[1] >= PASSAGE_WORDS:
            yield best[1:]


def passages(template: list[int], words: list[int], anchors: list[tuple[int, int]], min_coverage: float) -> list[tuple[int, int, int]]:
    """Matching words, and first and last place in the document, of each passage; pieces that follow each other closely are one."""
    joined: list[tuple[int, int, int, int, int]] = []
    for piece in sorted(_pieces(template, words, anchors, min_coverage), key=lambda x: (x[1], -x[0])):
        for k, before in enumerate(joined):
            if 0 < piece[1] - before[2] <= GAP and 0 < piece[3] - before[4] <= GAP:
                joined[k] = (before[0] + piece[0], before[1], piece[2], before[3], piece[4])
                break
        else:
            joined.append(piece)
    return [x[:3] for x in joined]


class Index:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, templates: dict[str, str]) -> None:
        self.known: dict[bytes, int] = {}
        self.templates = {
            name: [self.known.setdefault(w, len(self.known)) for w in text.encode().translate(_LOWER).split()] for name, text in templates.items()
        }
        self.places: dict[tuple[int, ...], list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.templates.items():
            for gram, place in _fingerprints(words):
                self.places[gram].append((name, place))

    def matches(self, text: bytes, min_coverage: float) -> Iterator[tuple[str, float, int, int, int]]:
        """License, coverage, matched words, and first and end byte of each match."""
        plain = text.translate(_LOWER)
        words = [self.known.get(w, -1) for w in plain.split()]
        begins: dict[str, set[int]] = defaultdict(set)
        anchors: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i in (i for i in range(len(words) - GRAM + 1) if words[i] >= 0 and words[i + 1] >= 0 and words[i + 2] >= 0):
            for name, place in self.places.get(tuple(words[i : i + GRAM]), ()):
                if len(self.templates[name]) > NOTICE_WORDS:
                    anchors[name].append((i, place))
                else:
                    begins[name].add(i - place)
        spans = [m.span() for m in re.finditer(rb"\S+", plain)] if begins or anchors else []
        found = []
        for name, places in anchors.items():
            for count, first, last in passages(self.templates[name], words, places, min_coverage):
                found.append((name, min(1.0, count / len(self.templates[name])), count, spans[first][0], spans[last][1]))
        for name, starts in begins.items():
            end = -1
            for begin in sorted(starts):
                if begin + BAND <= end:
                    continue  # a match that has been reported already
                count, first, last = align(self.templates[name], words, begin)
                coverage = count / max(len(self.templates[name]), last - first + 1)
                if coverage >= min_coverage and first > end:
                    end = last
                    found.append((name, coverage, count, spans[first][0], spans[last][1]))
        taken: list[tuple[int, int]] = []
        for match in sorted(found, key=lambda m: (-m[2], -m[1], m[0])):  # words belong to the longest match that has them
            if all(match[4] <= first or end <= match[3] for first, end in taken):
                taken.append(match[3:])
                yield match


def _scan(templates: dict[str, str], min_coverage: float):
    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)

        def rows() -> Iterator[tuple]:
            for batch in parts:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                    for name, coverage, count, first, end in index.matches(text or b"", min_coverage):
                        begin = len(text[:first].decode())
                        yield doc, name, coverage, count, begin, begin + len(text[first:end].decode())

        yield from batches(rows(), _FOUND)

    return scan


def license_matches(df: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per license found in a text: coverage of the template and the span of characters it takes."""
    texts = df.selectExpr(f"cast(`{id_col}` as long) doc", f"`{text_col}` text")
    return texts.mapInArrow(
        _scan(templates or TEMPLATES, min_coverage), "doc long, license string, coverage double, matched_words long, first_char long, end_char long"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses and notices in every document."""
    return license_matches(table(spark, sf_dir, "documents")).withColumnRenamed("doc", "doc_id")
