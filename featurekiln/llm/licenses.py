"""Licences named in texts, found by the digest of the whole text or of one of its lines.

A text is brought to a canonical form: lower case, without punctuation, white
space runs, copyright lines and words that carry no meaning, and with one spelling
for equivalent ones.  Its digest is then looked up among those of known licence
texts and notices.  Notices follow a few phrases, which are combined with the names
and versions of each licence.  A line counts as a text of its own, as most documents
hold no more than a notice.

Full licence texts are compared by their letters alone, without copyright notices and
the holder's name, so that line breaks, numbering and comment signs don't matter;
"licence" and "license" are the same in them too.

Defined results: NULL and empty texts have no licence.  Every row is judged for
itself, so repeated rows have repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm.columns import SPACE, ascii_lower, let
from featurekiln.llm.license_texts import FULL_TEXTS
from featurekiln.sources.tables import read_table

#: SPDX identifier: names by which notices call the licence.
LICENSES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    **{
        f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {name} {version}"]
        for kind, name in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
        for version in ("3.0", "4.0")
    },
}
NOTICES = [
    "{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Published under {}",
    "Licensed under the terms of {}", "Distributed under the terms of {}",
    "This work is licensed under {}", "This software is licensed under {}", "This project is licensed under {}",
    "This file is licensed under {}", "SPDX-License-Identifier: {}",
]
RESERVED = "All rights reserved."

#: Spellings that mean the same, and words without meaning here; both in canonical form.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "v2": "2", "v3": "3", "version": "",
    "the": "", "a": "", "an": "", "international": "", "unported": "", "noncommercial": "non commercial", "sharealike": "share alike",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©).*$"

#: What differs between copies of a full text.  Its own sentences may have "copyright" or "(c)" at the start of a line.
COPYRIGHT_NOTICE = (
    r"(?m)^[^a-zA-Z\n]*(?:Copyright(?! (?:License|and|Holder|Notice)\b)|\([cC]\) *(?:Copyright|[0-9\[<{])|©).*$"
    r"|(?is:all\s+rights\s+reserved|neither\s+the\s+names?\s+of\s.{1,200}?\snor\s)"
)
#: Every full text holds one of these words.
FULL_TEXT_WORD = "(?i)warrant|gnu"


def letters(text: Column) -> Column:
    """The form in which full licence texts are compared."""
    return F.regexp_replace(ascii_lower(F.regexp_replace(text, COPYRIGHT_NOTICE, "")), "[^a-z]+", "")


def canonical(text: Column) -> Column:
    """The text in the form whose digest is compared."""
    text = F.regexp_replace(ascii_lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}.]+|\.(?![0-9])", " ")
    for spelling, meant in SPELLINGS.items():
        text = F.regexp_replace(text, rf"(?<![^ ]){spelling}(?![^ ])", meant)
    return F.trim(F.regexp_replace(text, " +", " "))


def license_digests(spark: SparkSession) -> DataFrame:
    """(digest, license) of all known notices and full texts."""
    notices = [(notice.format(name), spdx) for spdx, names in LICENSES.items() for name in [spdx, *names] for notice in NOTICES]
    known = spark.createDataFrame([*notices, (RESERVED, "all-rights-reserved")], "text string, license string")
    full = spark.createDataFrame([(digest, spdx) for spdx, digests in FULL_TEXTS.items() for digest in digests], "digest string, license string")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").union(full).distinct()


def license_scan(documents: DataFrame) -> DataFrame:
    """Each document's licences, and the one that its whole text consists of."""
    text = F.coalesce("text", F.lit(""))
    named = r"(?i)licen[cs]e|licensed|\bunder\b|\brights\b|spdx|\b(?:cc0?|gpl|lgpl|agpl|mpl|mit|isc|bsd|apache|expat|creative)\b|gplv"
    # Only short lines can equal a notice, and all notices hold one of these words; full texts of any length are looked up too.
    longest = 2 * max(len(notice) for notice in NOTICES) + 2 * max(len(name) for names in LICENSES.values() for name in names)
    lines = F.filter(F.split(text, "\n"), lambda line: (F.length(line) <= longest) & line.rlike(named))
    whole = F.when(text.rlike(named), F.trim(F.regexp_replace(text, COPYRIGHT_LINE, ""), F.lit(SPACE)))
    full_lines = F.filter(F.split(text, "\n"), lambda line: (F.length(line) > longest) & line.rlike(FULL_TEXT_WORD))

    def unit(form: Column, whole: bool) -> Column:
        return F.struct(F.sha2(form, 256).alias("digest"), F.lit(whole).alias("whole"))

    def spelled(text: Column, whole: bool) -> Column:
        """Units for a full text as it stands, and with either spelling throughout; known texts keep to one."""
        return let(letters(text), lambda form: F.array(
            unit(form, whole), *(unit(F.replace(form, F.lit(a), F.lit(b)), whole) for a, b in (("licence", "license"), ("license", "licence")))
        ))

    units = F.concat(
        F.transform(lines, lambda line: unit(canonical(line), False)),
        F.flatten(F.transform(full_lines, lambda line: spelled(line, False))),
        F.array(unit(canonical(F.when(F.length(whole) <= longest, whole)), True)),
        spelled(F.when(text.rlike(FULL_TEXT_WORD), text), True),
    )
    units = documents.select("doc_id", F.xxhash64("text").alias("of"), F.explode(units).alias("unit")).select("doc_id", "of", "unit.*")
    found = units.join(license_digests(documents.sparkSession), "digest").groupBy("doc_id", "of").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"), F.max(F.when(F.col("whole"), F.col("license"))).alias("whole_text")
    )
    rows = documents.select("doc_id", F.xxhash64("text").alias("of")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.of") == F.col("f.of"))
    none = F.array().cast("array<string>")
    return rows.join(found.alias("f"), same, "left").select(
        "d.doc_id", F.coalesce("licenses", none).alias("licenses"), "whole_text"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan(read_table(spark, tables_dir, "documents"))
