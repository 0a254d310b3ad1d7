"""Finding documents and lines that are known licence texts, by digest.

A text is first brought to a canonical form: lower case, equivalent spellings written one way, copyright
statements, names of holders, punctuation and line breaks dropped. What then equals the canonical form of a known licence has the same digest.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
SPELLINGS = (("licence", "license"), ("sub-licens", "sublicens"), ("acknowledgement", "acknowledgment"),
             ("favour", "favor"), ("organisation", "organization"), ("merchantibility", "merchantability"), ("non-commercial", "noncommercial"),
             ("https://", "http://"))

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated \
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, \
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software \
is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF \
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE \
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION \
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
USE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL \
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR \
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, \
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: A line that states a copyright: with a sign, a year or a place for one, or a name. Licences wrapped before "copyright holders" have none there.
STATEMENT = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright\b[^\p{L}\p{N}\n]*(?:c\)|©|\d|yyyy|year)|(?:c\)|©)[^\p{L}\p{N}\n]*(?:copyright|\d{4}|yyyy|year)"
             r"|all rights reserved)|Copyright (?:by )?(?!Holder|Owner|Notice|Licen|Law|Act|Statement|Interest)\p{Lu})[^\n]*$")
#: What differs between copies of one licence, in canonical form, and what stands for it.
VARYING = ((r"(neither the name of|provided by|in no event shall) .{1,120}? (nor the names of|as is|be liable)", "$1 $2"),
           (r"\b[1-4] (?=redistributions |neither the name )", ""),
           (r"\b(?:(?:51 franklin|59 temple|675 mass) [a-z0-9 ]{1,60}? usa|http fsf org)\b", ""))


def standard_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of the licences kept as files, whole and without what follows their terms."""
    out = []
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text, end = file.name.removesuffix(".txt"), file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.split(end)[0]
        out += [(name, text), (name, terms), (name, terms + end)] if end in text else [(name, text)]
        if name == "BSD-3-Clause":
            third = text.index("3. Neither")
            two = text[:third] + text[text.index("THIS SOFTWARE", third):]
            out += [(name, "BSD 3-Clause License\n" + text), ("BSD-2-Clause", two), ("BSD-2-Clause", "BSD 2-Clause License\n" + two)]
    return out


#: Further known texts by SPDX identifier: short licences, without their titles, and the notices that refer to one.
KNOWN = (
    ("MIT", PERMISSION),
    ("MIT", "MIT License\n" + PERMISSION),
    ("MIT", "The MIT License (MIT)\n" + PERMISSION),
    ("0BSD", f"{USE}.\n{DISCLAIMER}"),
    ("ISC", f"{USE}, provided that the above copyright notice and this permission notice appear in all copies.\n{DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def canonical_lines(text: Column) -> Column:
    """The text in canonical form, line by line: words of letters and digits with one space between."""
    out = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), STATEMENT, ""))
    for written, meant in SPELLINGS:
        out = F.regexp_replace(out, written, meant)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _whole(lines: Column) -> Column:
    out = F.regexp_replace(lines, r"\s+", " ")
    for written, meant in VARYING:
        out = F.regexp_replace(out, written, meant)
    return F.trim(F.regexp_replace(out, " +", " "))


def known_licences(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """(digest, licence) of the canonical form of each known text; by default the standard texts and ``KNOWN``."""
    rows = spark.createDataFrame([*standard_texts(), *KNOWN] if texts is None else list(texts), "licence string, text string")
    return rows.select(F.sha2(_whole(canonical_lines(F.col("text"))), 256).alias("digest"), "licence").groupBy("digest").agg(
        F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, text_hash, licence, notices) for every row of ``docs``.

    ``licence`` is the known text that the whole document is, else null. ``notices`` has the licences that
    single lines name, sorted. Null and empty texts have neither. Equal rows appear once each.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), canonical_lines(F.col("text")).alias("lines"))
    rows = rows.select("doc_id", "text_hash", _whole(F.col("lines")).alias("whole"), F.split("lines", "\n").alias("lines"))
    units = rows.select("doc_id", "text_hash", F.posexplode(F.concat(F.array("whole"), F.transform("lines", lambda x: F.trim(x)))).alias("line", "unit"))
    units = units.where("line = 0 OR unit != ''").withColumn("digest", F.sha2("unit", 256)).drop("unit")
    found = units.join(F.broadcast(known), "digest", "left").where("line = 0 OR licence IS NOT NULL")
    # A document is its row 0; rows that repeat it add up there.
    found = found.groupBy("doc_id", "text_hash").agg(
        F.min(F.when(F.col("line") == 0, F.col("licence"))).alias("licence"), F.sum((F.col("line") == 0).cast("int")).alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("licence")))).alias("notices"))
    return found.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def licence_texts(spark, data_dir: str) -> DataFrame:
    """Known licences that documents are or name."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licences(spark)).drop("text_hash")
