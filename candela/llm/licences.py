"""Find licence texts and notices inside documents.

Texts are normalised to lower-case words. A passage matches a template when
the Dice coefficient of their word bigrams is high enough. That bounds the
sizes: a document with too few bigrams, or too few of a template's own, can't
hold the template and is not compared with it. Versions and variants of a licence
differ in few words; a passage must have all of those that its template has, and
none that only others of the family have.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candela.llm.texts import map_texts, starts
from candela.sources.tables import read_table

LEAST = 0.8

#: Words that tell the versions and variants of a family apart.
TELLING = set(
    "0 1 2 3 4 5 v1 v2 v3 gplv2 gplv3 lgplv2 lgplv3 agplv3 by nc nd sa non noncommercial commercial noderivatives noderivs derivatives "
    "derivs derivative sharealike alike lesser library affero gpl lgpl agpl clause mit isc bsd mpl apache cc cc0 0bsd mozilla zero".split()
)
#: A passage is another licence if one of these words follows within AFTER words.
UNLESS = {"BSD-2-Clause": {"neither", "endorse"}, "0BSD": {"provided"}}
AFTER = 16


def _creative_commons() -> list[tuple[str, str]]:
    """Notices of all Creative Commons licences, in the spellings that their versions use."""
    out = [("CC0-1.0", f"{start} CC0 1.0{end}.") for start in ("Licensed under", "This work is licensed under") for end in ("", " Universal")]
    spelt = {"NC": ("NonCommercial", "Non-Commercial"), "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"), "SA": ("ShareAlike", "Share Alike")}
    for parts in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        code = "-".join(("BY", *parts))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = {"4.0": " International", "3.0": " Unported"}.get(version, "")
            out.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
            for words in itertools.product(*(spelt[part] for part in parts)):
                name = "-".join(("Attribution", *words))
                out.append((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version}{kind} License."))
    return out


def _gnu() -> list[tuple[str, str]]:
    """Notices of the GNU licences: in one sentence, by short name, and as at the top of source files."""
    out = []
    for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1 3"), ("AGPL", "Affero ", "3")):
        for version in versions.split():
            name = f"{short}-{version if '.' in version else version + '.0'}"
            full = f"GNU {kind}General Public License"
            out += [(name, f"{start} the {full}{comma} {version}.") for start in ("This work is licensed under", "Licensed under") for comma in (", version", " v")]
            out += [(name, f"Licensed under the {mark}{short}{dash}{version}.") for mark in ("", "GNU ") for dash in ("-", " v", "v", " version ")]
            out += [
                (name, f"""This {thing} is free software: you can redistribute it and/or modify it under the terms of the {full} as
                published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""")
                for thing in ("program", "library")
            ]
    return out


#: Licence name and the wording of its text or of the notice that refers to it.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License."""),
    *((f"MPL-{v}", f"Licensed under the Mozilla Public License, version {v}.") for v in ("1.0", "1.1", "2.0")),
    *((f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1")),
    *((f"BSD-{n}-Clause", f"{start} the BSD {n}-Clause License.") for n in "23" for start in ("Licensed under", "Released under")),
    ("ISC", "Licensed under the ISC License."),
    *_creative_commons(),
    *_gnu(),
)

#: ASCII letters in lower case, digits, and bytes of other scripts; the rest is blank.
_PLAIN = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class _Index:
    """Bigrams of the templates, for looking up whole arrays of word numbers."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        words = [_words(text.encode()) for _, text in templates]
        self.number = {w: i for i, w in enumerate(sorted(set().union(*words)), 1)}
        self.width = len(self.number) + 1
        self.bigrams = [np.unique(self.codes(np.array([self.number[w] for w in own]))) for own in words]
        self.has = np.zeros((len(words), self.width**2), bool)
        for i, own in enumerate(self.bigrams):
            self.has[i, own] = True
        self.any, self.sizes = self.has.any(0), np.array([len(own) for own in self.bigrams])
        # Per template: telling words it has, those only others of its family have, and those that must not follow.
        family = ["GPL" if "GPL" in name else name.split("-")[0].replace("CC0", "CC") for name, _ in templates]
        telling = [TELLING & {w.decode() for w in own} for own in words]
        others = {f: set().union(*(t for t, g in zip(telling, family) if g == f)) for f in family}
        numbers = lambda found: np.array(sorted(self.number[w.encode()] for w in found if w.encode() in self.number), np.int64)
        self.needs = [numbers(t) for t in telling]
        self.bars = [numbers(others[f] - t) for t, f in zip(telling, family)]
        self.unless = [numbers(UNLESS.get(name, ())) for name, _ in templates]

    def tells(self, i: int, numbers: np.ndarray, first: int, end: int) -> bool:
        """Whether the words from first to end name just the version and variant of template i."""
        own = numbers[first:end]
        return bool(np.isin(self.needs[i], own).all() and not np.isin(self.bars[i], own).any() and not np.isin(self.unless[i], numbers[end : end + AFTER]).any())

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        return numbers[:-1] * self.width + numbers[1:]


def _matches(numbers: np.ndarray, index: _Index, least: float) -> list[tuple[float, int, int, int]]:
    """(dice, template, first word, end word) of the best passages of a text, none overlapping."""
    codes = index.codes(numbers)
    known = codes[index.any[codes]]
    found = []
    enough = index.has[:, known].sum(1) >= least * index.sizes / (2 - least)
    for i in np.flatnonzero(enough).tolist():
        own = index.bigrams[i]
        fewest = least * len(own) / (2 - least)
        hit = index.has[i, codes]
        total, width = starts(hit), min(len(own), len(codes))
        inside = total[width:] - total[:-width]
        for first in np.flatnonzero(inside >= fewest):
            passage = np.unique(codes[first : first + width])
            dice = 2 * index.has[i, passage].sum() / (len(passage) + len(own))
            if dice >= least and index.tells(i, numbers, int(first), int(first + width + 1)):
                found.append((float(dice), i, int(first), int(first + width + 1)))
    best: list[tuple[float, int, int, int]] = []
    # Of overlapping passages the closest match stays, then the longer template, then the earlier one.
    for match in sorted(found, key=lambda m: (-m[0], m[2] - m[3], m[2])):
        if all(match[3] <= other[2] or match[2] >= other[3] for other in best):
            best.append(match)
    return sorted(best, key=lambda m: m[2])


def licence_matches(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """One row per input row: doc_id and `licences`, an array of (licence, dice, first_word, end_word).

    Words are counted from 0 in the normalised text, the end is exclusive. A
    text without a licence, an empty or a null one has an empty array.
    """
    index = _Index(templates)

    def scan(kept: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        rows = []
        for text in texts:
            numbers = np.array([index.number.get(w, 0) for w in _words(text)], np.int64)
            rows.append(
                [{"licence": templates[i][0], "dice": dice, "first_word": a, "end_word": b} for dice, i, a, b in _matches(numbers, index, least)]
            )
        kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
        return pa.RecordBatch.from_arrays([kept.column(0), pa.array(rows, kind)], names=["doc_id", "licences"])

    fields = "array<struct<licence:string,dice:double,first_word:bigint,end_word:bigint>>"
    return map_texts(docs, scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licences {fields}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document, with their places and closeness."""
    return licence_matches(read_table(spark, folder, "documents"))
