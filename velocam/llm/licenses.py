"""Licence texts and notices in a corpus, by canonical digest.

A text and its copies in the wild differ in case, punctuation, line breaks,
copyright statements and a few spellings. All of these are normalised away. Where
a line begins like a known text, as many letters as that text has are hashed, so
one equality join with the digests of known licences finds every copy, however
its lines are broken. Only SQL functions are used.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Known notices and short licences, by SPDX identifier.
LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
        ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    ),
    (
        "GPL-2.0-or-later",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-2.1-or-later",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later
        version.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    (
        "GPL-3.0-or-later",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
]

# Titles that may stand above a licence.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"),
    "Zlib": ("zlib License", "The zlib License"),
}
# Many copies leave out what follows these words.
TERMS_END = "END OF TERMS AND CONDITIONS"
# Letters by which the beginning of a known text is recognised, at most.
OPENING = 40

_MARK = "\x01"
_VERSION = r"\bv(?:er)?\.? ?(?=\d)"
_HOLDERLESS = (
    "and|as|by|disclaimers?|doctrines?|for|holders?|in|interests?|is|laws?|licen[cs]es?|notices?|of|on|or|owners?|ownership|permissions?|protection"
    r"|rights?|statements?|the\s+(?:library|program|software|work)|to|treaty|treaties|under"
)
# The word or sign with a year or another sign after it, or with a holder in a line of their own.
_COPYRIGHT = (
    r"copyright[\s:]*(?:\(c\)|©|(?=\d{4}|[<\[{]y))|\(c\)\s*(?:copyright\s*)?(?=\d{4})|©\s*copyright"
    rf"|(?m:^)[^\p{{L}}\p{{N}}\n]*copyright[ \t]+(?:by[ \t]+)?(?!(?:{_HOLDERLESS})\b)(?=\p{{L}})"
)


def _broken(letters: str) -> str:
    """Pattern of these letters with line breaks anywhere between them."""
    return f"(?:\n{_MARK}?)?".join(letters)


_NEXT = "|".join(
    _broken(x)
    for x in (
        "allrightsreserved permissionishereby permissiontouse redistributionanduse licensedunder releasedunder thisprogram thislibrary thissoftware "
        "thissourcecode thiswork spdxlicense"
    ).split()
)
# A statement ends with its line or where a licence begins. Those of the licence
# texts themselves have lines of their own, up to the words that always follow.
_BLANKS = "|".join(map(_broken, ("yearnameofauthor", "yearyourname", "19yynameofauthor", "19xxnameofauthor")))
_STATEMENT = (
    rf"©(?:{_BLANKS}|[^©]{{0,300}}?(?={_broken('everyoneispermittedtocopy')})|[^\n©]{{0,200}}?(?=\n|\z|{_NEXT}))"
    rf"|{_broken('allrightsreserved')}"
)


def letters_by_line(text: Column) -> Column:
    """Letters and digits in one case and spelling, without copyright statements;
    single line breaks stay."""
    text = F.lower(text)
    marked = F.contains(text, F.lit("copyright")) | F.contains(text, F.lit("(c)")) | F.contains(text, F.lit("©"))
    text = F.regexp_replace(F.when(marked, F.regexp_replace(text, _COPYRIGHT, "©")).otherwise(text), _VERSION, "version")
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}©\n]+", ""), r"\n{2,}", "\n")
    for spelling, same in (("licence", "license"), ("https", "http")):
        text = F.replace(text, F.lit(spelling), F.lit(same))
    stated = F.regexp_replace(F.replace(F.regexp_replace(text, _STATEMENT, "\n"), F.lit("©"), F.lit("")), r"\n{2,}", "\n")
    return F.btrim(F.when(marked, stated).otherwise(text), F.lit("\n"))


def known_texts() -> list[tuple[str, str]]:
    """All notices and licences, with and without titles, list numbers and what
    follows the terms."""
    found = list(LICENSES)
    for file in sorted(resources.files("velocam.llm").joinpath("license_texts").iterdir(), key=lambda x: x.name):
        found.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    found += [(name, body[: body.index(TERMS_END) + len(TERMS_END)]) for name, body in found if TERMS_END in body]
    found += [(name, re.sub(r"(?m)^\s*\d\. ", "", body)) for name, body in found if name.startswith("BSD-")]
    return found + [(name, f"{title}\n{body}") for name, body in found for title in TITLES.get(name, ()) if len(body) > 400]


def license_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """`license_id`, `digest`, `size` in letters and `opening` of every known text."""
    table = spark.createDataFrame(known_texts() if known is None else known, "license_id string, body string")
    letters = table.select("license_id", F.explode(F.array(F.replace(letters_by_line(F.col("body")), F.lit("\n"), F.lit("")))).alias("body"))
    return letters.where("body <> ''").select("license_id", F.md5("body").alias("digest"), F.length("body").alias("size"), F.left("body", F.lit(OPENING)).alias("opening")).distinct()


def scan_licenses(docs: DataFrame, digests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are a known licence text or hold one in lines of its own.

    Returns `doc_id`, `license_id`, `scope` (`text` for the entire text, `line`
    for one or more of its lines) and `places`, how often it stands there. A
    notice inside a longer known text is part of that text. Null and blank texts
    hold none; rows that repeat an id are counted together; other columns are
    ignored.
    """
    sizes: dict[str, int] = {}
    known = digests.collect()
    for row in known:
        sizes[row["opening"]] = max(row["size"], sizes.get(row["opening"], 0))
    openings = sorted(sizes, key=lambda x: (-len(x), x))
    begins = "|".join(map(_broken, openings)) or "(?!)"
    # As many letters as the longest text with this opening has, each with a line break and a mark at most.
    reaches = "|".join(rf"{_broken(x)}[\s\S]{{0,{3 * (sizes[x] - len(x)) + 1}}}" for x in openings) or "(?!)"
    short = min(map(len, openings), default=0)
    # Exploding a one-element array keeps later filters from being moved below
    # the normalisation, where they would run it a second time.
    letters = docs.select(
        F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.explode(F.array(letters_by_line(F.col(text_col).cast("string")))).alias("letters")
    )
    marked = letters.select("doc_id", "row", F.explode(F.array(F.regexp_replace("letters", f"(?m)^(?={begins})", _MARK))).alias("letters")).where(F.contains("letters", F.lit(_MARK)))
    plain = F.length(F.translate("letters", f"\n{_MARK}", ""))
    parts = marked.select("doc_id", "row", plain.alias("total"), F.posexplode(F.regexp_extract_all("letters", F.lit(f"{_MARK}(?=({reaches}))"), F.lit(1))).alias("at", "part"))
    parts = parts.select("*", F.explode(F.array(F.translate("part", f"\n{_MARK}", ""))).alias("body")).withColumn("begin", F.left("body", F.lit(short)))
    texts = digests.select("license_id", "digest", "size", F.left("opening", F.lit(short)).alias("begin"))
    same = parts.join(F.broadcast(texts), "begin").where((F.length("body") >= F.col("size")) & (F.md5(F.substring("body", F.lit(1), F.col("size"))) == F.col("digest")))

    def further(so_far: Column, line: Column) -> Column:
        """Letters and marks up to the end of the line in which the text ends."""
        marks = F.startswith(line, F.lit(_MARK)).cast("int")
        longer = F.struct((so_far["letters"] + F.length(line) - marks).alias("letters"), (so_far["marks"] + marks).alias("marks"))
        return F.when(so_far["letters"] >= F.col("size"), so_far).otherwise(longer)

    nothing = F.struct(F.lit(0).alias("letters"), F.lit(0).alias("marks"))
    ends = same.withColumn("end", F.aggregate(F.split("part", "\n"), nothing, further)).where("end.letters = size")
    before = Window.partitionBy("row").orderBy("at", F.desc("size"), "license_id").rowsBetween(Window.unboundedPreceding, -1)
    outer = ends.withColumn("covered", F.max(F.col("at") + F.col("end.marks")).over(before)).where("covered is null or covered < at")
    scope = F.when(F.col("total") == F.col("size"), "text").otherwise("line")
    return outer.groupBy("doc_id", "license_id", scope.alias("scope")).agg(F.count("*").alias("places"))
