"""Known licences found by the digest of their normalised text, in SQL functions only.

Case, punctuation, line breaks, copyright lines and equivalent spellings do not
matter; anything else does. A whole text can be a licence, and a line or a
paragraph of any text can be a licence notice.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A table of known licences of at most so many rows is broadcast.
BROADCAST_LICENSES = 100_000

# Lines that name the holder of the rights: they differ in every copy.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}(\n]*(copyright|\(c\)|©)[ \t]*(\(c\)|©|<?\[?(\d{4}|year|yyyy)\b)[^\n]*$|^\W*all rights reserved\W*$"

# Spellings that mean the same in a licence: (found, written as).
SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("merchantibility", "merchantability"),
    ("per cent", "percent"),
    ("http ", "https "),
)

# What licences are called in notices.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "CC0 1.0"),
}
# Titles above the text of a licence, beside its names.
TITLES = {
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004"),
    "MIT": ("MIT License (MIT)", "MIT License (Expat)", "Expat License"),
    "ISC": ("ISC License (ISC)", "ISC License (ISCL)"),
    "BSD-2-Clause": ('BSD 2-Clause "Simplified" License', "BSD License"),
    "BSD-3-Clause": ('BSD 3-Clause "New" or "Revised" License', "BSD License"),
    "GPL-1.0": ("GNU General Public License Version 1, February 1989",),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007",),
    "LGPL-2.0": ("GNU Library General Public License Version 2, June 1991",),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal",),
}
_GNU = (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices of one line: what is licensed, how, and the name of the licence.
_SUBJECTS = ("", *(f"This {x} is " for x in ("work", "project", "program", "software", "library", "file", "code", "document")))
_VERBS = ("licensed", "released", "distributed", "made available")
_TERMS = ("under", "under the", "under the terms of the")

# Notices that licences give for the head of a file; they fill a paragraph.
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
_APACHE_URL = " http://www.apache.org/licenses/LICENSE-2.0"
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
_GNU_NOTICE = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation; {version} of the License{later}."
)

# Where the terms of a licence end and advice on its use begins; copies often stop here.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def notices() -> list[tuple[str, str]]:
    """(license_id, text) of the usual notices of licences whose full text stands elsewhere."""
    names = {k: list(v) for k, v in NAMES.items()}
    found = [("Apache-2.0", _APACHE_NOTICE), ("Apache-2.0", _APACHE_NOTICE + _APACHE_URL), ("MPL-2.0", _MPL_NOTICE)]
    for short, name, versions in _GNU:
        for version in versions:
            license_id, number = f"{short}-{version}", version.removesuffix(".0")
            numbers = {number, version}
            names[license_id] = [f"{gnu}{name}{by}{n}" for gnu in ("GNU ", "") for by in (", version ", " v", " ") for n in numbers]
            names[license_id] += [f"{gnu}{short}{by}{n}" for gnu in ("GNU ", "") for by in (" version ", "v", " v", " ") for n in numbers]
            found += [
                (license_id, _GNU_NOTICE.format(what=what, name=name, version=f"{how}version {number}", later=later))
                for what in ("program", "library", "software", "file")
                for how, later in (("either ", ", or (at your option) any later version"), ("", ""))
            ]
            found += [(license_id, f"SPDX-License-Identifier: {license_id}{end}") for end in ("-only", "-or-later", "+")]
    for short, name in _CREATIVE_COMMONS.items():
        for version, kind in (("4.0", "International"), ("3.0", "Unported")):
            long = f"Creative Commons {name} {version}"
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", long, f"{long} {kind}", f"{long} {kind} License", f"{long} License"]
    for license_id, called in names.items():
        found.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        found += [
            (license_id, f"{subject}{verb} {terms} {name}{end}")
            for subject in _SUBJECTS
            for verb in _VERBS
            for terms in _TERMS
            for name in called
            for end in ("", *(() if "licen" in name.lower() else (" license",)))
        ]
    return found


def normalised(text: Column) -> Column:
    """Lower-case words with single spaces, line breaks kept, copyright lines emptied."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for found, written in SPELLINGS:
        plain = F.replace(plain, F.lit(found), F.lit(written))
    return plain


def _joined(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def digest(text: Column) -> Column:
    """SHA-256 of a normalised text in lowercase hex; NULL if no word is left."""
    words = _joined(normalised(text))
    return F.when(words != "", F.sha2(words, 256))


def full_texts() -> list[tuple[str, str]]:
    """(license_id, text) of whole licences without a title, with and without the advice after their terms."""
    found = []
    for file in sorted(resources.files("ledgerlens.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            # An underscore parts the id from the name of a variant.
            license_id, text = file.name.removesuffix(".txt").split("_")[0], file.read_text()
            terms, end, _ = text.partition(END_OF_TERMS)
            found += [(license_id, x) for x in dict.fromkeys((text, terms + end, terms))]
    return found


def titled(license_id: str, text: str) -> list[tuple[str, str]]:
    """The text of a licence without a title and under each of its usual ones."""
    titles = (*NAMES.get(license_id, ()), *TITLES.get(license_id, ()))
    return [(license_id, text), *((license_id, f"{the}{title}\n\n{text}") for title in titles for the in ("", "The "))]


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licences and notices that come with this package."""
    texts = [row for license_id, text in full_texts() for row in titled(license_id, text)]
    return spark.createDataFrame([*texts, *notices()], "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, license_id, notices) for every document id.

    ``license_id`` is the known licence that the whole text is, else NULL;
    ``notices`` lists, in order, the licences that single lines or paragraphs name. NULL and
    wordless texts have no digest and match nothing. Of several known ids with
    one text the least is given. Rows with equal ids give one row.
    """
    names = known.select("license_id", digest(F.col("text")).alias("__digest")).where("__digest is not null")
    names = names.groupBy("__digest").agg(F.min("license_id").alias("__license"))
    if known.limit(BROADCAST_LICENSES + 1).count() <= BROADCAST_LICENSES:
        names = F.broadcast(names)
    lines = F.filter(F.array_distinct(F.transform(F.split("__lines", "\n"), lambda x: F.trim(x))), lambda x: x != "")
    # Paragraphs of one line are among the lines.
    wrapped = F.filter(F.transform(F.split("__lines", r"\n\s*\n"), lambda x: F.trim(x, F.lit(" \n"))), lambda x: x.contains("\n"))
    parts = F.concat(lines, F.transform(F.array_distinct(wrapped), _joined))
    whole = _joined(F.col("__lines"))
    units = F.concat(
        F.array(F.struct(F.lit(True).alias("__whole"), F.when(whole != "", F.sha2(whole, 256)).alias("__digest"))),
        F.coalesce(
            F.transform(parts, lambda x: F.struct(F.lit(False).alias("__whole"), F.sha2(x, 256).alias("__digest"))),
            F.array(),
        ),
    )
    return (
        docs.select(F.col(id_col).alias("__id"), normalised(F.col(text_col)).alias("__lines"))
        .select("__id", F.inline(units))
        .join(names, "__digest", "left")
        .where(F.col("__whole") | F.col("__license").isNotNull())
        .groupBy("__id")
        .agg(
            F.max(F.when(F.col("__whole"), F.col("__digest"))).alias("digest"),
            F.min(F.when(F.col("__whole"), F.col("__license"))).alias("license_id"),
            F.array_sort(F.collect_set(F.when(~F.col("__whole"), F.col("__license")))).alias("notices"),
        )
        .withColumnRenamed("__id", id_col)
    )
