"""Licence notices found by a trained classifier and confirmed by comparison.

Places to look at are licence names ("GPLv2", "CC BY-NC-SA") and passages that
hold most of a known grant. A multinomial logistic regression over sparse word
n-grams then tells notices from mere mentions: it is trained here on notices and
mentions written from templates amid ordinary paragraphs, and its probabilities,
those of the unknown class included, are calibrated on held-out examples. A family
is given only where its own name stands or most of its grant, so that a licence
which is not listed stays unknown. Notices may be wrapped over several lines; blank
lines separate paragraphs, and no notice crosses them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.common import hashed_share

#: Full names by family. They name a licence wherever they stand.
NAMES = {
    "MIT": ["MIT license", "Expat license", "MIT X11 license"],
    "Apache": ["Apache license", "Apache software license", "Apache 2.0", "Apache 2.0 license", "Apache license version 2.0", "Apache license 2.0"],
    "BSD": ["BSD license", "BSD 2 clause", "BSD 3 clause", "BSD 2 clause license", "BSD 3 clause license", "2 clause BSD license", "3 clause BSD license", "new BSD license", "modified BSD license", "simplified BSD license", "BSD style license"],
    "ISC": ["ISC license"],
    "GPL": ["GNU general public license", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "LGPL": ["GNU lesser general public license", "GNU library general public license", "GNU LGPL", "LGPL", "LGPLv2", "LGPLv2.1", "LGPLv3"],
    "AGPL": ["GNU affero general public license", "affero general public license", "GNU AGPL", "AGPL", "AGPLv3"],
    "MPL": ["Mozilla public license", "MPL 2.0", "MPL 1.1"],
    "EPL": ["Eclipse public license", "EPL 2.0", "EPL 1.0"],
    "Boost": ["Boost software license", "BSL 1.0"],
    "Zlib": ["zlib license"],
    "Unlicense": ["Unlicense"],
    "CC0": ["CC0", "CC0 1.0", "CC zero", "Creative Commons zero"],
}
#: Names that are also ordinary words: they count only next to a word of licensing.
SHORT_NAMES = {"MIT": "MIT", "Apache": "Apache", "BSD": "BSD", "ISC": "ISC", "MPL": "MPL", "EPL": "EPL", "Zlib": "zlib"}
SHORT_FORMS = ["license {}", "license identifier {}", "{} licensed", "licensed under {}", "licensed under the {}", "released under {}", "released under the {}"]
#: Elements of Creative Commons licences with their spellings.
ELEMENTS = {
    "BY": ["by", "attribution"], "NC": ["nc", "noncommercial", "non commercial"], "SA": ["sa", "sharealike", "share alike"],
    "ND": ["nd", "noderivatives", "noderivs", "no derivatives"],
}
for _kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    NAMES[f"CC-{_kind}"] = [" ".join(x) for x in product(["CC", "Creative Commons"], *(ELEMENTS[e] for e in _kind.split("-")))]
#: Grants that seldom name their licence.
GRANTS = {
    "MIT": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "Apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "BSD": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "ISC": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    "Zlib": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
}
#: Ways in which texts declare their licence.
NOTICES = [
    "{}", "{}", "license {}", "license {}", "spdx license identifier {}", "spdx license identifier {}", "licensed under the {}", "licensed under {}", "released under the {}", "released under {}",
    "distributed under the terms of the {}", "available under the {}", "this work is licensed under a {} international license", "under the terms of the {} as published by",
    "subject to the terms of the {}", "made available under {}", "published under the {}", "dedicated to the public domain under {}", "covered by the {}", "provided under the {}",
    "is licensed under the {}", "is licensed under {}", "are licensed under the {}", "is released under the {}", "is distributed under the {}", "may be used under the {}", "is offered under the {}",
    "this project uses the {}", "is free software under the {}", "see the {} for details", "you can redistribute it under the {}", "use of this source code is governed by the {}",
]
#: Ways in which texts speak of a licence without declaring one.
MENTIONS = [
    "the difference between {} and other licenses", "{} is more popular than", "a history of the {}", "he wrote an article about the {}", "not licensed under the {}", "never released under the {}",
    "compared with the {}", "the authors of the {} met", "{} was written in", "we do not accept code under the {}", "incompatible with the {}", "what is the {}", "critics of the {} say",
    "the {} requires that", "companies avoid the {}", "a lecture on the {}", "no longer under the {}", "unlike the {}", "questions about the {}", "if it were under the {}",
]
#: How a version may follow a name, in notices and mentions alike.
VERSIONS = ["", "", "1.0", "1.1", "2.0", "2.1", "3.0", "4.0", "version 2", "version 3", "v 2.0", "2.0 only", "3.0 or later", "version 3 or later"]
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_NAME = "<name>"


def _words(text: str) -> list[str]:
    return [w.replace("licence", "license") for w in _WORD.findall(text.lower())]


def _by_first_word(names: dict[tuple[str, ...], str]) -> dict[str, list[tuple[tuple[str, ...], str]]]:
    """Names by their first word, longest first."""
    table: dict[str, list[tuple[tuple[str, ...], str]]] = {}
    for name in sorted(names, key=lambda n: (-len(n), n)):
        table.setdefault(name[0], []).append((name, names[name]))
    return table


_FULL = _by_first_word({tuple(_words(n)): family for family, names in NAMES.items() for n in names})
_SHORT = _by_first_word({tuple(_words(form.format(n))): family for family, n in SHORT_NAMES.items() for form in SHORT_FORMS})
_GRANT_PAIRS = {family: set(zip(g.split(), g.split()[1:])) for family, g in GRANTS.items()}
_ANY_GRANT = set().union(*_GRANT_PAIRS.values())
#: Share of a grant's word pairs that must be found.
OVERLAP = 0.6


def _markers(pairs: set[tuple[str, str]]) -> set[str]:
    """Long words of a grant of which any passage that holds enough of its pairs has one."""
    left, markers = set(pairs), set()
    for word in sorted({w for p in pairs for w in p}, key=lambda w: (-len(w), w)):
        if len(left) >= OVERLAP * len(pairs):
            markers.add(word)
            left = {p for p in left if word not in p}
    return markers


#: Texts without any of these words have no notice.
_SIGNS = set(_FULL).union(_SHORT, *map(_markers, _GRANT_PAIRS.values()))
#: Word pairs by which a notice goes on before or after its name.
_FRAME_PAIRS = {p for n in [*NOTICES, *("{} " + v for v in VERSIONS)] for w in [n.format(_NAME).split()] for p in zip(w, w[1:])} | {
    (_NAME, "license"), (_NAME, "version"), (_NAME, "4.0"), (_NAME, "3.0"), ("4.0", "international"), ("3.0", "unported"), ("4.0", "license")}


def features(words: list[str], start: int, end: int, opens: bool, closes: bool, reach: int = 8) -> set[str]:
    """Words and word pairs around the name at ``start`` to ``end``, and those of the name itself.

    ``opens`` and ``closes`` say whether the name begins or ends a line.
    """
    around = [*words[max(0, start - reach) : start], _NAME, *words[end : end + reach]]
    name = words[start:end]
    found = {*around, *name, *(f"{a} {b}" for w in (around, name) for a, b in zip(w, w[1:]))}
    return found | ({"<opens>"} if opens else set()) | ({"<closes>"} if closes else set()) | ({"<alone>"} if opens and closes else set())


def _names(words: list[str]) -> list[tuple[int, int, str]]:
    """Start, end and family of every licence name; of names that start together the longest counts."""
    out, taken = [], set()
    for table in (_FULL, _SHORT):
        for i, word in enumerate(words):
            for name, family in table.get(word, ()):
                if tuple(words[i : i + len(name)]) == name:
                    short = SHORT_NAMES[family].lower() if table is _SHORT else None
                    start, end = (i + name.index(short), i + name.index(short) + 1) if short else (i, i + len(name))
                    if taken.isdisjoint(range(start, end)):
                        taken |= set(range(start, end))
                        out.append((start, end, family))
                    break
    return sorted(out)


def _grants(words: list[str], overlap: float = OVERLAP) -> list[tuple[int, int, str, float]]:
    """Start, end, family and share of every passage that holds most word pairs of a grant."""
    hits = [i for i, pair in enumerate(zip(words, words[1:])) if pair in _ANY_GRANT]
    out = []
    for family, pairs in _GRANT_PAIRS.items():
        own = [i for i in hits if (words[i], words[i + 1]) in pairs]
        at = 0
        while at + overlap * len(pairs) <= len(own):
            best = (0.0, 0, 0, at + 1)
            # The fullest stretch among those that begin within one grant's length from here.
            for first in range(at, len(own)):
                if own[first] > own[at] + 2 * len(pairs):
                    break
                seen, last = set(), first
                for k in range(first, len(own)):
                    if own[k] > own[first] + 2 * len(pairs):
                        break
                    pair = (words[own[k]], words[own[k] + 1])
                    if pair not in seen:
                        seen.add(pair)
                        last = k
                best = max(best, (len(seen) / len(pairs), own[first], own[last] + 2, last + 1))
            if best[0] >= overlap:
                out.append((best[1], best[2], family, best[0]))
                at = best[3]
            else:
                at += 1
    return out


@dataclass
class LicenseModel:
    """Weights by n-gram and class; class 0 is unknown."""

    families: list[str]
    index: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probability(self, found: set[str], family: str) -> float:
        """How likely ``family`` is rather than unknown."""
        known = sorted(self.index[g] for g in found if g in self.index)
        z = (self.weights[known].sum(axis=0) + self.bias) / self.temperature
        return float(1 / (1 + np.exp(np.clip(z[0] - z[self.families.index(family)], -500, 500))))

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """(family, probability, share confirmed) of the likeliest notice, or None for unknown."""
        return max((hit for _, _, hit in self.notices(paragraph)), key=lambda hit: hit[1], default=None)

    def notices(self, text: str, least: float = 0.5) -> list[tuple[int, int, tuple[str, float, float]]]:
        """Start and end of the lines of every notice with its family, probability and the share of name or grant found."""
        out, at = [], 0
        if _SIGNS.isdisjoint(_words(text)):
            return out
        for part in re.split(r"(\n[^\S\n]*(?=\n))", text):
            if not _SIGNS.isdisjoint(_words(part)):
                out += [(at + a, at + b, hit) for a, b, hit in self._in_paragraph(part, least)]
            at += len(part)
        return out

    def _in_paragraph(self, text: str, least: float) -> list[tuple[int, int, tuple[str, float, float]]]:
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower().replace("licence", "license") for a, b in places]
        ends_line = ["\n" in text[b:a] for (_, b), (a, _) in zip(places, places[1:])] + [True]
        found = []
        for start, end, family in _names(words):
            p = self.probability(features(words, start, end, start == 0 or ends_line[start - 1], ends_line[end - 1]), family)
            if p >= least:
                first, last = start, end
                while first and (words[first - 1], _NAME if first == start else words[first]) in _FRAME_PAIRS:
                    first -= 1
                while last < len(words) and (_NAME if last == end else words[last - 1], words[last]) in _FRAME_PAIRS:
                    last += 1
                found.append((first, last, family, p, 1.0))
        for start, end, family, share in _grants(words):
            found.append((start, end, family, share, share))
        merged: list[tuple[int, int, tuple[str, float, float]]] = []
        for start, end, family, p, share in sorted(found):
            a = text.rfind("\n", 0, places[start][0]) + 1
            b = text.find("\n", places[end - 1][1])
            b = len(text) if b < 0 else b
            same = next((i for i, m in enumerate(merged) if m[2][0] == family and a <= m[1] + 1), None)
            if same is None:
                merged.append((a, b, (family, p, share)))
            else:
                m = merged[same]
                merged[same] = (m[0], max(b, m[1]), max(m[2], (family, p, share)))
        return merged


def _examples(background: list[str], rng: np.random.Generator, each: int) -> Iterator[tuple[set[str], int]]:
    """Features and class of notices (by family) and of mentions and stray names (unknown)."""
    filler = [w for w in (_words(x) for x in background) if w] or [["the", "text"]]

    def written(frame: str, name: str, bare: bool) -> set[str]:
        before, after = ([], []) if bare else (filler[rng.integers(len(filler))][: rng.integers(9)] for _ in range(2))
        left, right = (_words(x) for x in frame.split("{}"))
        right = _words(VERSIONS[rng.integers(len(VERSIONS))]) + right
        words = [*before, *left, *_words(name), *right, *after]
        start = len(before) + len(left)
        opens, closes = (not before and not left) or rng.random() < 0.1, (not after and not right) or rng.random() < 0.2
        return features(words, start, start + len(_words(name)), opens, closes)

    for label, (family, names) in enumerate(NAMES.items(), 1):
        for _ in range(each):
            name = names[rng.integers(len(names))]
            notice = NOTICES[rng.integers(len(NOTICES))]
            yield written(notice, name, notice == "{}" or rng.random() < 0.3), label
            if family in SHORT_NAMES:
                yield written(SHORT_FORMS[rng.integers(len(SHORT_FORMS))], SHORT_NAMES[family], rng.random() < 0.3), label
            yield written(MENTIONS[rng.integers(len(MENTIONS))], name, rng.random() < 0.3), 0
            stray = filler[rng.integers(len(filler))]
            cut = int(rng.integers(1, len(stray))) if len(stray) > 1 else 1
            yield features([*stray[:cut], *_words(name), *stray[cut:], "the"], cut, cut + len(_words(name)), False, False), 0


def train(background: list[str], rounds: int = 200, each: int = 120, seed: int = 7) -> LicenseModel:
    """Fits the model on notices and mentions amid ``background`` paragraphs, then calibrates it.

    A quarter of all examples is held out to choose the temperature that gives
    the held-out classes the highest likelihood.
    """
    rng = np.random.default_rng(seed)
    examples = list(_examples(background, rng, each))
    counts: dict[str, int] = {}
    for found, _ in examples:
        for g in found:
            counts[g] = counts.get(g, 0) + 1
    # Words that only the background has say nothing about licences, and there may be many.
    told = {*_words(" ".join([*NOTICES, *MENTIONS, *VERSIONS, *SHORT_FORMS, *SHORT_NAMES.values(), *(n for names in NAMES.values() for n in names)])), _NAME, "<opens>", "<closes>", "<alone>"}
    index = {g: i for i, g in enumerate(sorted(g for g, n in counts.items() if n >= 8 and told.issuperset(g.split())))}
    x = np.zeros((len(examples), len(index)), dtype=np.float32)
    for row, (found, _) in enumerate(examples):
        x[row, [index[g] for g in found if g in index]] = 1
    y = np.array([label for _, label in examples])
    families = ["unknown", *NAMES]
    held = rng.random(len(y)) < 0.25
    w, b = np.zeros((len(index), len(families)), dtype=np.float32), np.zeros(len(families), dtype=np.float32)
    xt, target = x[~held], np.eye(len(families), dtype=np.float32)[y[~held]]
    step, speed_w, speed_b = 2.0 / max(1.0, float((xt**2).sum(axis=1).mean())), np.zeros_like(w), np.zeros_like(b)
    for _ in range(rounds):
        z = xt @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        error = (p - target) / len(xt)
        speed_w, speed_b = 0.9 * speed_w + xt.T @ error + 1e-4 * w, 0.9 * speed_b + error.sum(axis=0)
        w, b = w - step * speed_w, b - step * speed_b
    z, best = x[held] @ w + b, (np.inf, 1.0)
    for t in np.geomspace(0.1, 3, 25):
        s = z / t
        s = s - s.max(axis=1, keepdims=True)
        best = min(best, (float(-(s[np.arange(len(s)), y[held]] - np.log(np.exp(s).sum(axis=1))).mean()), float(t)))
    return LicenseModel(families, index, w.astype(np.float64), b.astype(np.float64), best[1])


def background_paragraphs(docs: DataFrame, text: str = "text", rows: int = 1500) -> list[str]:
    """Ordinary paragraphs for training: the first line without a licence word of up to ``rows`` documents, chosen by hash."""
    line = F.get(F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda x: ~x.rlike("(?i)licen[sc]e|copyright|public domain") & (F.length(x) > 20)), F.lit(0))
    hashed = docs.select(F.xxhash64(F.col(f"`{text}`")).alias("h"), F.col(f"`{text}`"))
    sample = hashed_share(hashed, "h", 4 * rows).select("h", F.substring(line, 1, 500).alias("p")).where("p IS NOT NULL").distinct()
    return [r["p"] for r in sample.orderBy("h", "p").limit(rows).collect()]


def find_licenses(docs: DataFrame, model: LicenseModel, keep: list[str], text: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns ``doc`` (a struct of the ``keep`` columns) and ``notices``, an array of
    family, start and end of the notice's lines (code points, end exclusive),
    probability and share of the name or grant found; empty where there is none and
    for NULL or empty texts.
    """

    @F.pandas_udf("array<struct<family:string,start:int,end:int,probability:double,overlap:double>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = [[{"family": hit[0], "start": start, "end": end, "probability": hit[1], "overlap": hit[2]} for start, end, hit in model.notices(t or "")] for t in batch]
            yield pd.Series(out, dtype=object)

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), scan(F.col(f"`{text}`")).alias("notices"))
