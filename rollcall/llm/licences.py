"""Licence notices in documents.

Texts and templates are compared as bigrams of normalised words. Dice's coefficient of a passage and a
template can only reach the threshold if they share enough of the template's bigrams, so a document
that does not hold that many is dropped for the template before any passage is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DICE = 0.8

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
)
_MIT = _PERMISSION + (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CONDITIONS = _REDISTRIBUTION + (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_THIRD = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: SPDX identifiers that files may bear in a tag.
TAGGED = (
    "MIT MIT-0 Apache-2.0 Apache-1.1 BSD-2-Clause BSD-3-Clause BSD-4-Clause ISC Zlib Unlicense 0BSD BSL-1.0 MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 "
    "GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only "
    "LGPL-3.0-or-later AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-NC-ND-4.0"
).split()

_GNU_HEADER = " is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"

#: Usual notices, and the full texts of short licences: SPDX identifier, text, and the words that tell
#: it from similar notices, which a passage must hold as they are.
TEMPLATES = [
    ("MIT", _MIT, ""),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER, ""),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD + _BSD_DISCLAIMER, ""),
    ("GPL", "This program" + _GNU_HEADER.format(":", ""), "GNU General Public"),
    ("LGPL", "This program" + _GNU_HEADER.format(":", "Lesser "), "Lesser General Public"),
    ("LGPL", "This library" + _GNU_HEADER.format(";", "Lesser "), "Lesser General Public"),
    ("AGPL", "This program" + _GNU_HEADER.format(":", "Affero "), "Affero General Public"),
    ("MIT", "Released under the MIT License.", "the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license.", "the MIT license"),
    ("MIT", _PERMISSION, ""),
    ("BSD", "Released under the BSD License.", "the BSD License"),
    ("BSD", "This project is licensed under the terms of the BSD license.", "the BSD license"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1.", "Apache License, Version 1.1"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "LICENSE-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License.", "GNU General Public"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "GNU General Public License, version 2"),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License.", "Lesser General Public"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "v. 2.0"),
    ("BSD", _REDISTRIBUTION, ""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ""),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.", f"CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-NC-SA", "BY-ND", "BY-NC-ND")),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Attribution 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", ""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", ""),
    *((tag, f"SPDX-License-Identifier: {tag}", f"Identifier: {tag}") for tag in TAGGED),
]


def bigrams(text: Column) -> Column:
    """Each two neighbouring words, in lower case and without punctuation."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_extract_all(words, F.lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), F.lit(1))


def find_licences(documents: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """``doc_id``, ``licence``, ``dice``, ``first_word`` (from 0) and ``words`` of the notices in the
    ``text`` of ``documents``.

    A passage starts with a bigram of the template, spans at most as many as the template has, and
    ends with the last that they share. It must hold the words that tell the template from others. Of passages that overlap only the best is returned: the one with
    the most shared bigrams, less those that only it or only the template has, then the greatest ``dice``, then the first licence by
    name. A notice that stands in several places is returned for each. Null texts, and texts
    of under two words, have none. Rows without ``doc_id`` are left out; rows that share one must be
    copies, and count once.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, notice string, telling string")
    telling = known.select("template", bigrams(F.col("telling")).alias("telling"))
    known = known.withColumn("notice", bigrams(F.col("notice"))).withColumn("most", F.size("notice"))
    known = known.withColumn("notice", F.array_distinct("notice")).withColumn("length", F.size("notice"))
    known = known.select("template", "licence", "length", "most", F.explode("notice").alias("bigram"))
    found = documents.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(bigrams(F.col("text"))).alias("place", "bigram"))
    # the templates' bigrams are a few hundred rows
    found = found.join(F.broadcast(known), "bigram").dropDuplicates(["doc_id", "template", "place"])

    whole = Window.partitionBy("doc_id", "template")
    # places in millionths of a template's length, so that one frame fits all templates
    passage = whole.orderBy((F.col("place").cast("long") * 1_000_000 / F.col("most")).cast("long")).rangeBetween(0, 999_999)
    fewest = F.lit(least) / (2 - F.lit(least)) * F.col("length")
    found = found.where(F.length("bigram") > 0).withColumn("in_text", F.size(F.collect_set("bigram").over(whole))).where(F.col("in_text") >= fewest)
    found = found.withColumns({"met": F.collect_set("bigram").over(passage), "spanned": F.max("place").over(passage) - F.col("place") + 1})
    found = found.withColumn("shared", F.size("met")).withColumn("dice", 2 * F.col("shared") / (F.col("length") + F.col("spanned"))).where(F.col("dice") >= least)
    found = found.join(F.broadcast(telling), "template").where(F.size(F.array_except("telling", "met")) == 0)
    # best first; each is taken unless it overlaps one that was taken before
    passages = F.array_sort(F.collect_list(F.struct((F.col("spanned") + F.col("length") - 3 * F.col("shared")).alias("cost"), (-F.col("dice")).alias("unlike"), "licence", "place", "spanned")))
    found = found.groupBy("doc_id").agg(passages.alias("passages"))
    none = F.filter("passages", lambda _: F.lit(False))
    taken = F.aggregate("passages", none, lambda best, one: F.when(
        F.exists(best, lambda other: (one["place"] <= other["place"] + other["spanned"]) & (other["place"] <= one["place"] + one["spanned"])), best).otherwise(F.concat(best, F.array(one))))
    return found.select("doc_id", F.explode(taken).alias("one")).select(
        "doc_id", "one.licence", (-F.col("one.unlike")).alias("dice"), F.col("one.place").alias("first_word"), (F.col("one.spanned") + 1).alias("words"))
