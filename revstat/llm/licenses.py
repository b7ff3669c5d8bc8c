"""Licence notices in documents, by a trained paragraph classifier."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices and telling sentences of each licence family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License, Version 2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "MIT License",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "BSD 3-Clause License",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GNU General Public License v3.0",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
        "ISC License",
    ],
    "Eclipse": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Creative Commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: Unlicense",
    ],
}
# What tells a family from others whose notices use the same words, in lower-case words joined by spaces.
TELLING = {
    "Apache": r"\bapache\b",
    "MIT": r"\bmit\b|permission is hereby granted free of charge",
    "BSD": r"\bbsd\b|redistribution and use in source and binary",
    "GPL": r"(?<!lesser )(?<!library )(?<!affero )general public|\bgplv?\b",
    "LGPL": r"(?:lesser|library) general public|\blgplv?\b",
    "AGPL": r"affero general public|\bagplv?\b",
    "ISC": r"\bisc\b|distribute this software for any purpose with or without fee",
    "Eclipse": r"\beclipse public\b|\bepl\b",
    "MPL": r"\bmozilla public\b|\bmpl\b",
    "Creative Commons": r"\bcreative commons\b|\bcc by\b",
    "Public domain": r"\bpublic domain\b|\bunlicense\b|\bcc 0\b",
}
_TELLING = {name: re.compile(x) for name, x in TELLING.items()}
# Each of the patterns needs one of these words.
TELLING_WORDS = frozenset(
    "agpl agplv apache bsd cc creative distribute eclipse epl gpl gplv isc lgpl lgplv mit mozilla mpl permission public redistribution unlicense".split()
)
# Names that a notice can do without only if its wording is the family's own.
_NAMES = re.compile(r"\b(?:Apache|MIT|BSD|GNU|GPL|LGPL|AGPL|ISC|EPL|MPL|Eclipse|Mozilla|Creative Commons|CC)\b")
_DENIED = re.compile(r"\b(?:not|never|nor|isn t|wasn t) (?:\w+ ){0,2}(?:released|licen[cs]ed|distributed|available|covered|governed|published)\b")
UNKNOWN = "unknown"
_WORD = re.compile(r"[a-z]+|\d+")
_PLACED = re.compile(r"[A-Za-z]+|\d+")
CONFIRM = 0.6


def ngrams(paragraph: str) -> list[str]:
    """Words and word pairs, numbers made alike."""
    words = ["0" if w.isdigit() else w for w in _WORD.findall(paragraph.lower())]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@dataclass
class ParagraphModel:
    """Softmax weights of known n-grams; paragraphs without any have fixed odds."""

    families: list[str]
    names: dict[str, int]
    weight: np.ndarray
    bias: np.ndarray
    heat: float
    templates: list[tuple[str, frozenset[str]]]

    def classify(self, paragraph: str, confirm: float = CONFIRM) -> tuple[str, float] | None:
        """The licence family and its probability, or None if it is unknown or no template confirms it.

        Only families whose telling words occur are in question.
        """
        words = _WORD.findall(paragraph.lower())
        if TELLING_WORDS.isdisjoint(words):
            return None
        words = " ".join(words)
        own = set(ngrams(paragraph))
        known = [self.names[g] for g in own if g in self.names]
        if not known:
            return None
        told = np.array([name == UNKNOWN or bool(_TELLING[name].search(words)) for name in self.families])
        if told.sum() == 1 or _DENIED.search(words):
            return None
        logits = np.where(told, self.bias + self.weight[known].sum(axis=0), -np.inf) / self.heat
        p = np.exp(logits - logits.max())
        p /= p.sum()
        k = int(p.argmax())
        family = self.families[k]
        if family == UNKNOWN or p[k] < 0.5:
            return None
        # A short template is a title, which stands alone.
        near = max(len(own & grams) / (len(grams) if len(grams) > 9 else len(own | grams)) for name, grams in self.templates if name == family)
        return (family, float(p[k])) if near >= confirm else None


def train(others: list[str], copies: int = 30, steps: int = 150, rate: float = 0.3, seed: int = 5) -> ParagraphModel:
    """Fit on damaged copies of the templates, and on paragraphs of the corpus as the unknown class.

    A copy loses some words and gains words of the corpus.  A fifth of all
    examples is held out to calibrate the temperature of the probabilities.
    """
    rng = np.random.default_rng(seed)
    families = [*TEMPLATES, UNKNOWN]
    filler = np.array([w for x in others for w in x.split()] or ["x"], object)
    examples = [(x, len(families) - 1) for x in others]
    notices = [(x, k) for k, name in enumerate(TEMPLATES) for x in TEMPLATES[name]]
    for text, k in notices:
        words = text.split()
        examples += [(text, k)] * 5
        for _ in range(copies):
            kept = [w for w in words if rng.random() > 0.1]
            extra = rng.choice(filler, rng.integers(0, 8)).tolist()
            examples.append((" ".join(extra[:4] + kept + extra[4:]), k))
        # Neither is a notice of another name a licence of this family,
        if _NAMES.search(text):
            examples += [(_NAMES.sub(lambda _: str(rng.choice(filler)), text), len(families) - 1) for _ in range(5)]
        # nor half a notice, out of order.
        examples += [(" ".join(rng.permutation(words)[: len(words) // 3]), len(families) - 1) for _ in range(5)]
    names = {g: i for i, g in enumerate(sorted({g for text, _ in notices for g in ngrams(text)}))}
    x, y = np.zeros((len(examples), len(names)), np.float32), np.array([k for _, k in examples])
    for row, (text, _) in zip(x, examples):
        row[[names[g] for g in set(ngrams(text)) if g in names]] = 1
    held = np.arange(len(y)) % 5 == 0
    weight, bias = np.zeros((len(names), len(families))), np.zeros(len(families))
    goal, fit = np.eye(len(families))[y], ~held
    size = np.maximum(1, goal[fit].sum(axis=0))
    balance = (1 / size)[y[fit]][:, None] / len(families)

    def soft(logits):
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    for _ in range(steps):
        error = (goal[fit] - soft(x[fit] @ weight + bias)) * balance
        weight += rate * len(families) * (x[fit].T @ error) - 1e-4 * weight
        bias += rate * len(families) * error.sum(axis=0)
    logits = x[held] @ weight + bias
    heats = np.geomspace(0.2, 5, 40)
    heat = min(heats, key=lambda t: -np.log(soft(logits / t)[np.arange(held.sum()), y[held]] + 1e-12).mean())
    return ParagraphModel(families, names, weight, bias, float(heat), [(families[k], frozenset(ngrams(t))) for t, k in notices])


def paragraphs(text: str) -> list[tuple[int, int]]:
    """Start and stop of all lines in a row that each hold a word, two lines at least."""
    found, start, at, n = [], 0, 0, 0
    for line in [*text.split("\n"), ""]:
        if _PLACED.search(line):
            start, n = (start, n + 1) if n else (at, 1)
        else:
            if n > 1:
                found.append((start, at - 1))
            n = 0
        at += len(line) + 1
    return found


def wrapped_notices(model: ParagraphModel, text: str) -> list[tuple[int, int, str, float]]:
    """Notices that run over line breaks: ``(start, stop, family, probability)``.

    Every stretch of a paragraph that is about as long as a template and holds
    enough of its n-grams is classified, unless one of its lines holds enough
    alone.  Of overlapping stretches the one with most of its template stays.
    """
    found = []
    for begin, end in paragraphs(text):
        paragraph = text[begin:end]
        if TELLING_WORDS.isdisjoint(_WORD.findall(paragraph.lower())):
            continue
        grams = set(ngrams(paragraph))
        likely = [(family, t) for family, t in model.templates if len(grams & t) >= CONFIRM * len(t)]
        if not likely:
            continue
        places = [(m.start(), m.end(), "0" if m[0].isdigit() else m[0].lower()) for m in _PLACED.finditer(text, begin, end)]
        lines, line, at = [], 0, begin
        for start, _, _ in places:
            line += text.count("\n", at, start)
            at = start
            lines.append(line)
        alone = [set(ngrams(x)) for x in paragraph.split("\n")]
        stretches = []
        for family, t in likely:
            whole = {i for i, own in enumerate(alone) if len(own & t) >= CONFIRM * len(t)}
            width = sum(" " not in g for g in t) * 3 // 2
            held, first, seen = [], 0, Counter()
            for i, (_, _, word) in enumerate(places):
                pair = f"{places[i - 1][2]} {word}" if i else ""
                new = [g for g in (word, pair) if g in t]
                if not new:
                    continue
                held.append((i, new))
                seen.update(new)
                # Words at the front that are too far away or come again later are left out.
                while held[first][0] <= i - width or all(seen[g] > 1 for g in held[first][1]):
                    for g in held[first][1]:
                        seen[g] -= 1
                        if not seen[g]:
                            del seen[g]
                    first += 1
                low = held[first][0]
                if len(seen) >= CONFIRM * len(t) and lines[low] < lines[i] and whole.isdisjoint(range(lines[low], lines[i] + 1)):
                    stretches.append((-len(seen), i - low, places[low][0], places[i][1], family))
        taken = []
        for _, _, start, stop, family in sorted(stretches):
            if all(stop <= a or start >= b for a, b, _, _ in taken):
                hit = model.classify(text[start:stop])
                if hit and hit[0] == family:
                    taken.append((start, stop, *hit))
        found += sorted(taken)
    return found


def _finder(model: ParagraphModel):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("family", pa.string()), ("probability", pa.float64())]))
    memory: dict[str, tuple[str, float] | None] = {}

    def find(text: str) -> list[dict]:
        found, start = [], 0
        for line in text.split("\n"):
            if line:
                if len(line) > 200:
                    hit = model.classify(line)
                else:
                    if line not in memory:
                        if len(memory) > 50_000:
                            memory.clear()
                        memory[line] = model.classify(line)
                    hit = memory[line]
                if hit:
                    found.append({"start": start, "stop": start + len(line), "family": hit[0], "probability": hit[1]})
            start += len(line) + 1
        for start, stop, family, probability in wrapped_notices(model, text):
            # A line's own notice is part of a longer one of its family, or a misreading of a line inside it.
            part = [x for x in found if x["start"] < stop and start < x["stop"] and (x["family"] == family or start <= x["start"] and x["stop"] <= stop)]
            found = [x for x in found if x not in part]
            same = [x for x in part if x["family"] == family]
            found.append({"start": min([start, *(x["start"] for x in same)]), "stop": max([stop, *(x["stop"] for x in same)]), "family": family, "probability": probability})
        return sorted(found, key=lambda x: x["start"])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([find(x or "") for x in batch.column(1).to_pylist()], kind)], ["doc_id", "notices"])

    return run


def license_notices(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Licence notices of every document: ``doc_id, notices``.

    ``docs`` needs ``doc_id, text``.  Each line of a text is judged, and so are
    stretches of lines in a row, as notices are often wrapped.  A notice is
    (start, stop, family, probability) in code points.  The unknown
    class is learnt from up to ``sample_rows`` different lines, of up to 1000
    characters, from about as many documents without the word "licen[cs]e"; the
    model then reads every line.  Null and empty texts have no notices.
    """
    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"))
    total = max(1, docs.count())
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(sample_rows * 1_000_000 / total))
    lines = chosen.where("not text rlike '(?i)licen[cs]e'").select(F.explode(F.split("text", "\n")).alias("line")).where("line <> '' and char_length(line) <= 1000")
    model = train([r.line for r in lines.distinct().orderBy(F.xxhash64("line"), "line").limit(sample_rows).collect()])
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(_finder(model), f"doc_id {kind}, notices array<struct<start: bigint, stop: bigint, family: string, probability: double>>")
