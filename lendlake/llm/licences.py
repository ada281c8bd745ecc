"""Licence recognition from known sentences.

A text is cut into pieces at line ends and after full stops, semicolons and colons.  Pieces are normalised (lower case,
letters and digits only), and as many as make up a known sentence are put together again, so a notice is found in
whatever lines and comment marks it is wrapped.  The identifiers of the sentences, in the order of the text, are then
matched against ordered rules: a licence text counts only when its sentences follow each other.  An SPDX tag names its
licences itself.

Null and empty texts have no licence; repeated rows are scanned each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_software(licence: str, version: str) -> list[str]:
    """The notice that the GNU licences ask for, in the punctuation of their older and newer texts."""
    return [f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {licence} as "
            f"published by the Free Software Foundation{pause} either version {version} of the License, or (at your option) any "
            "later version."
            for work in ("program", "library", "software") for stop, pause in ((":", ","), (";", ";"), (";", ","))]


def gnu_named(licence: str, version: str) -> list[str]:
    return [f"{start} under the GNU {licence}, version {version}." for start in ("Licensed", "This work is licensed")]


def eclipse(version: str, *places: str) -> list[str]:
    start = f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version} which"
    return [f"{start} {place}" for place in places]


#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "apache-2.0-named": ["Licensed under the Apache License, Version 2.0.",
                         "Licensed under the Apache License, Version 2.0 (the \"License\");",
                         "Licensed under the Apache License, v. 2.0.",
                         "Apache License Version 2.0, January 2004"],
    "apache-2.0-compliance": ["you may not use this file except in compliance with the License."],
    "apache-2.0-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                        "You may obtain a copy of the License at"],
    "apache-2.0-as-is": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
                         "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "mit-named": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License", "The MIT License",
                  "The MIT License (MIT)"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                  "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                  "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                   "of the Software."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met:"],
    "bsd-endorse": ["nor the names of its contributors may be used to endorse or promote products derived from this software "
                    "without specific prior written permission.",
                    "The name of the author may not be used to endorse or promote products derived from this software without "
                    "specific prior written permission."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "zlib-as-is": ["This software is provided 'as-is', without any express or implied warranty."],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                   "alter it and redistribute it freely, subject to the following restrictions:"],
    "bsl-1.0-named": ["Distributed under the Boost Software License, Version 1.0.",
                      "Boost Software License - Version 1.0 - August 17th, 2003"],
    "epl-1.0-terms": eclipse("v1.0", "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    "epl-2.0-terms": [*eclipse("2.0", "is available at https://www.eclipse.org/legal/epl-2.0/",
                               "is available at http://www.eclipse.org/legal/epl-2.0"),
                      *eclipse("v2.0", "accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html")],
    "epl-1.0-title": ["Eclipse Public License - v 1.0"],
    "epl-2.0-title": ["Eclipse Public License - v 2.0"],
    "gpl-2.0-title": ["GNU General Public License Version 2, June 1991"],
    "gpl-3.0-title": ["GNU General Public License Version 3, 29 June 2007"],
    "lgpl-2.0-title": ["GNU Library General Public License Version 2, June 1991"],
    "lgpl-2.1-title": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl-3.0-title": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "agpl-3.0-title": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "mpl-2.0-title": ["Mozilla Public License Version 2.0"],
    "gpl-2.0-named": [*gnu_named("General Public License", "2"),
                      "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License version 2 as published by the Free Software Foundation."],
    "gpl-2.0-free": free_software("General Public License", "2"),
    "gpl-3.0-named": gnu_named("General Public License", "3"),
    "gpl-free": free_software("General Public License", "3"),
    "lgpl-2.0-free": free_software("Library General Public License", "2"),
    "lgpl-2.1-named": gnu_named("Lesser General Public License", "2.1"),
    "lgpl-2.1-free": free_software("Lesser General Public License", "2.1"),
    "lgpl-3.0-named": gnu_named("Lesser General Public License", "3"),
    "lgpl-3.0-free": free_software("Lesser General Public License", "3"),
    "agpl-3.0-named": gnu_named("Affero General Public License", "3"),
    "agpl-3.0-free": free_software("Affero General Public License", "3"),
    "mpl-2.0-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-4.0-named": ["Licensed under CC BY 4.0."],
    "cc-by-sa-4.0-named": ["Licensed under CC BY-SA 4.0."],
    "cc-by-nc-4.0-named": ["Licensed under CC BY-NC 4.0."],
    "cc0-1.0-named": ["Licensed under CC0 1.0."],
    "unlicense-free": ["This is free and unencumbered software released into the public domain."],
    "all-rights-reserved": ["All rights reserved."],
}

#: Licence, and the sentence identifiers that make it, in this order and with no other known sentence between.
RULES = [
    ("Apache-2.0", ["apache-2.0-named"]),
    ("Apache-2.0", ["apache-2.0-compliance", "apache-2.0-copy", "apache-2.0-as-is"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-as-is", "zlib-grant"]),
    ("BSL-1.0", ["bsl-1.0-named"]),
    ("EPL-1.0", ["epl-1.0-terms"]),
    ("EPL-1.0", ["epl-1.0-title"]),
    ("EPL-2.0", ["epl-2.0-terms"]),
    ("EPL-2.0", ["epl-2.0-title"]),
    ("GPL-2.0", ["gpl-2.0-title"]),
    ("GPL-3.0", ["gpl-3.0-title"]),
    ("LGPL-2.0", ["lgpl-2.0-title"]),
    ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-3.0", ["lgpl-3.0-title"]),
    ("AGPL-3.0", ["agpl-3.0-title"]),
    ("MPL-2.0", ["mpl-2.0-title"]),
    ("GPL-2.0", ["gpl-2.0-named"]),
    ("GPL-2.0-or-later", ["gpl-2.0-free"]),
    ("GPL-3.0", ["gpl-3.0-named"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("LGPL-2.0-or-later", ["lgpl-2.0-free"]),
    ("LGPL-2.1", ["lgpl-2.1-named"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-free"]),
    ("LGPL-3.0", ["lgpl-3.0-named"]),
    ("LGPL-3.0-or-later", ["lgpl-3.0-free"]),
    ("AGPL-3.0", ["agpl-3.0-named"]),
    ("AGPL-3.0-or-later", ["agpl-3.0-free"]),
    ("MPL-2.0", ["mpl-2.0-terms"]),
    ("CC-BY-4.0", ["cc-by-4.0-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-named"]),
    ("CC0-1.0", ["cc0-1.0-named"]),
    ("Unlicense", ["unlicense-free"]),
    ("All-Rights-Reserved", ["all-rights-reserved"]),
]
#: Where a text is cut.  What stands before "nor" in a licence names the holder, and any name will do.
BORDER = re.compile(r"[.;:](?=\s)|\n|\s(?=nor\s)")
BESIDE_WORDS = re.compile(r"(?:(?!\n)[\W_])+")
#: The licence expression of an SPDX tag, and what stands in it besides licences.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)")
IN_TAG = re.compile(r"\bWITH\s+\S+|\b(?:AND|OR)\b|([A-Za-z0-9][\w.+-]*)")


def pieces(text: str) -> list[str]:
    """The text cut at its borders: lower-case words with one blank between."""
    cut = BESIDE_WORDS.sub(" ", BORDER.sub("\n", text).lower()).split("\n")
    return [piece for piece in map(str.strip, cut) if piece]


#: Identifier by normalised sentence, and all that such a sentence can begin with.
KNOWN = {" ".join(pieces(text)): name for name, texts in SENTENCES.items() for text in texts}
BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, KNOWN) for n in range(1, len(words) + 1)}


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order; of two that begin alike the longer counts."""
    found, cut, at = [], pieces(text), 0
    while at < len(cut):
        sentence, upto, end, name = cut[at], at + 1, at + 1, None
        while sentence in BEGINNINGS:
            if sentence in KNOWN:
                name, end = KNOWN[sentence], upto
            if upto == len(cut):
                break
            sentence, upto = f"{sentence} {cut[upto]}", upto + 1
        if name:
            found.append(name)
        at = end
    return found


def tagged_licences(text: str) -> list[str]:
    """Licences that SPDX tags name, with or without later versions, written as the rules write them."""
    named = [name for tag in TAG.findall(text) for name in IN_TAG.findall(tag) if name]
    return [re.sub(r"\+$", "-or-later", name.removesuffix("-only")) for name in named]


def licences_of(sentences: list[str], tagged: list[str]) -> list[str]:
    """The licences whose rules the sentences meet, and the tagged ones, each once.

    A BSD text with the third clause isn't one without it, and rights reserved beside a licence take nothing from it.
    """
    order = f"|{'|'.join(sentences)}|"
    found = dict.fromkeys([licence for licence, ids in RULES if f"|{'|'.join(ids)}|" in order] + tagged)
    if "BSD-3-Clause" in found:
        found.pop("BSD-2-Clause", None)
    if len(found) > 1:
        found.pop("All-Rights-Reserved", None)
    return list(found)


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, the known sentences in order, and the licences that they and SPDX tags make."""
    source = docs.select(F.col(id_column), F.col(text_column))
    kind = source.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            sentences = [known_sentences(text) for text in texts]
            licences = [licences_of(ids, tagged_licences(text)) for ids, text in zip(sentences, texts)]
            lists = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sentences, lists), pa.array(licences, lists)],
                                             [id_column, "sentence_ids", "licences"])

    return source.mapInArrow(run, f"`{id_column}` {kind}, sentence_ids array<string>, licences array<string>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence sentences and licences of every row of `documents`."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
