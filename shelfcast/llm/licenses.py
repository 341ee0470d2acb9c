"""License scan: texts and lines that are, as a whole, a known license or license notice.

Texts are brought to one canonical form, in which case, marks, white space,
copyright lines, holders' names and equivalent spellings make no difference, and joined with
known licenses by the digest of that form.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known notices: identifier and text.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("all-rights-reserved", "All rights reserved."),
)
#: Full texts without their headings, each in a file named by its identifier; other wordings have a number behind it.
TEXTS = Path(__file__).with_name("license_texts")
#: What the short licenses are headed by, apart from copyright lines.
HEADINGS = {
    "MIT": ("MIT", "MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "This software is released under the MIT license:"),
    "ISC": ("ISC", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "0BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD License", "The BSD License", "BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD License", "The BSD License", "BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "Zlib": ("zlib License", "The zlib License"),
    "Unlicense": ("The Unlicense",),
}
RESERVED = "All rights reserved."
#: Long licenses end here; an appendix on how to apply them may follow.
END = "END OF TERMS AND CONDITIONS"
COPYRIGHT = r"copyright\b|\(c\)|©"
#: Words behind "copyright" where a line goes on with a sentence of the license instead of naming a holder.
SENTENCE = "notice|holder|owner|law|licen[sc]e|statement|permission|disclaimer|interest|right|treaty|treatie|protection|line|and|or|on|in|is|to|of|as|for|the (?:software|library|program|work)"
#: A line that states a copyright: with a holder or a year, or with a sign that is not the letter of a list.
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\n]*(?:copyright\b(?=[^\n]*[\p{{L}}\p{{N}}])(?! *(?:{SENTENCE})s?\b)|©|\(c\)(?! *(?:you|under|if|the|a|an|any|to|in|for|it)\b(?![^\n]*[0-9]{{4}})))[^\n]*$"
#: Where a license begins to speak, so no part of a notice above it.
OPENING = "permission|redistribution|licen[sc]ed|this|everyone|you|the above|the following"
#: The next line of a notice: the one before ends in the middle of a list of years or holders, or this one reserves the rights.
NEXT_LINE = rf"(?:\n(?=[^\n]*\p{{L}})(?![^\p{{L}}\n]*(?:{OPENING})\b)(?:(?<=(?:[,&0-9-]|\band|\bby|\bof|\bthe)[ \t]{{0,4}}\n)|(?=[^\n]*all rights reserved))[^\n]*)*"
#: The clause of BSD licenses that names the holder.
NAMED = r"\bneither the names? .{1,200}? nor the names of "
#: Spellings that count as the same, after case and marks are gone.
EQUIVALENT = (("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("noncommercial", "non commercial"), ("merchantibility", "merchantability"), ("v 2 0", "version 2 0"), ("v2 0", "version 2 0"), ("v3", "version 3"), ("https", "http"))


def canonical(text: Column) -> Column:
    """The text in lower case, without copyright notices and holders' names, with single spaces for marks and white space, in one spelling."""
    plain = F.lower(text)
    plain = F.when(plain.rlike(COPYRIGHT), F.regexp_replace(plain, COPYRIGHT_LINE + NEXT_LINE, " ")).otherwise(plain)
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(f" {other} "), F.lit(f" {usual} "))
    plain = F.when(F.contains(plain, F.lit(" neither the name")), F.regexp_replace(plain, NAMED, "neither the name of the holder nor the names of ")).otherwise(plain)
    return F.trim(F.regexp_replace(plain, "  +", " "))


def known_licenses() -> list[tuple[str, str]]:
    """Identifier and text of all notices and licenses, each with and without its usual headings and its appendix."""
    known = list(NOTICES)
    for file in sorted(TEXTS.glob("*.txt")):
        name, text = file.stem.split("_")[0], file.read_text(encoding="utf-8")
        if name in HEADINGS:
            for heading in ("", *HEADINGS[name]):
                known += [(name, f"{top}\n{text}") for top in (heading, f"{heading}\n{RESERVED}", f"{RESERVED}\n{heading}")]
        else:
            terms, end, _ = text.partition(END)
            known += [(name, t) for t in {text, terms, terms + end}]
    return known


def _digest(text: Column) -> Column:
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))  # never null, so that a join computes it once


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, license_id, part, found): the licenses that a document's whole text or one of its lines consists of.

    ``part`` is ``text`` or ``line``, and ``found`` counts the places. ``known``
    has columns license_id and text; by default it is ``known_licenses()``. Texts that are
    null, empty or without letters and digits match nothing. Repeated rows are
    counted together; other columns are ignored.
    """
    texts = known if known is not None else docs.sparkSession.createDataFrame(known_licenses(), "license_id string, text string")
    digests = texts.where(canonical(F.col("text")) != "").select("license_id", _digest(F.col("text")).alias("digest")).distinct()
    if known is None:  # of a fixed size; a table of the caller's own may be large
        digests = F.broadcast(digests)
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit("line").alias("part"), line.alias("content")))
    whole = F.array(F.struct(F.lit("text").alias("part"), F.col("text").alias("content")))
    parts = docs.where("text is not null").select("doc_id", F.explode(F.when(F.contains("text", F.lit("\n")), F.concat(whole, lines)).otherwise(whole)).alias("at"))
    marked = parts.select("doc_id", "at.part", _digest(F.col("at.content")).alias("digest"))
    return marked.join(digests, "digest").groupBy("doc_id", "license_id", "part").agg(F.count(F.lit(1)).alias("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that are or hold a known license notice."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
