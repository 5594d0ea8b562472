"""Finding the licence of every file of a source tree.

Passages that speak of licensing are compared with full licence texts and usual
notices by the cosine of their TF-IDF weights: comments, paragraphs and lines of a
file, and for licence files the whole text too.  An SPDX identifier is taken as it
is.  A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from .staging import staged

# Full licence texts; each file is named by its SPDX identifier.
TEXTS = Path(__file__).parent / "license_texts"
GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version.")
GNU_WARRANTY = (
    " This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should "
    "have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>.")
GNU_LICENCES = [
    ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]
# Usual notices of common licences, by SPDX identifier.
TEMPLATES = [
    *[(spdx, notice.format(work=work, name=name, version=version)) for spdx, work, name, version in GNU_LICENCES
      for notice in (GNU_NOTICE, GNU_NOTICE + GNU_WARRANTY)],
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
LICENCE_WORDS = r"(?i)licen[cs]e|copyright|spdx|permission|permitted|public domain|\bCC[ -]?(BY|0)"
# Source files such as license.py hold code, not the licence of their directory.
LICENCE_FILE = (r"(?i)^(?!.*\.(?:py|pyi|js|mjs|jsx|ts|tsx|java|kt|scala|go|rs|rb|php|pl|c|cc|cpp|h|hpp|cs|swift|sh|json|ya?ml)$)"
                r"(?:(un)?licen[cs]e|copying|notice)")
# Notices list credits; one without a known licence says nothing about the licence of its directory.
NOTICE_FILE = r"(?i)^notice"
# Comments in the usual notations: blocks, and runs of adjoining comment lines.  An open block ends with the text.
COMMENT = (r'(?sm)/\*(?:.*?\*/|.*+)|<!--(?:.*?-->|.*+)|"""(?:.*?"""|.*+)'
           r"|(?:^[ \t]*+(?://|#|;|--|%)[^\r\n]*+(?:\R|\z))++")
# Lines without a letter or digit, such as a lone comment mark, part paragraphs.
PARAGRAPH_BREAK = r"\R(?:[^\p{L}\p{N}\r\n]*+\R)++"
SPDX_NAME = r"\(*[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?\)*"
SPDX_NOTICE = rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"
# Lowest cosine at which a passage counts as a template's licence.
LEAST_SIMILARITY = 0.7


def _terms(text: Column) -> Column:
    """Lower-case words, with version numbers whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _weighted(terms: DataFrame, rarity: DataFrame) -> DataFrame:
    """``id, term, weight``: TF-IDF weights of ``id, term`` rows, scaled so that every text has length 1."""
    counts = terms.groupBy("id", "term").agg(F.count("*").alias("n"))
    weights = counts.join(broadcast_if_small(rarity), "term").select(
        "id", "term", ((1 + F.log("n")) * F.col("rarity")).alias("weight"))
    lengths = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weights.join(lengths, "id").select("id", "term", (F.col("weight") / F.col("length")).alias("weight"))


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """``passage, license, similarity``: the most similar template of each distinct ``passage``.

    Words are weighted by their rarity among the passages and templates.  Only
    passages that reach LEAST_SIMILARITY are returned; ties go to the first name.
    """
    known = templates.select(F.col("text").alias("passage"), "license")
    every = staged(passages.select("passage", F.lit(None).cast("string").alias("license")).distinct().union(known)
                   .withColumn("id", F.monotonically_increasing_id()), "distinct-passages")
    terms = every.select("id", F.explode(_terms(F.col("passage"))).alias("term"))
    total = every.count()
    spread = terms.distinct().groupBy("term").count()
    rarity = staged(spread.select("term", (F.log((total + 1) / (F.col("count") + 1)) + 1).alias("rarity")), "term-rarity")
    weights = staged(_weighted(terms, rarity), "passage-weights")
    names = every.filter("license is not null").select("id", "license")
    wanted = weights.join(broadcast_if_small(names), "id").select(
        "license", F.col("id").alias("template"), "term", F.col("weight").alias("template_weight"))
    # A word that no template has adds nothing to a product, only to the passage's length.
    similar = (weights.join(broadcast_if_small(wanted), "term").groupBy("id", "template", "license")
               .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("similarity"))
               .filter(F.col("similarity") >= LEAST_SIMILARITY))
    best = similar.groupBy("id").agg(F.min(F.struct(
        (-F.round("similarity", 9)).alias("order"), "license")).alias("best"))
    return every.filter("license is null").join(broadcast_if_small(best), "id").select(
        "passage", F.col("best.license").alias("license"), (-F.col("best.order")).alias("similarity"))


def known_texts() -> list[tuple[str, str]]:
    """``license, text`` of all full licence texts and usual notices."""
    return TEMPLATES + [(file.stem, file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt"))]


def _passages(content: Column, is_licence_file: Column) -> Column:
    """``scope, passage`` of all parts of a text that speak of licensing.

    Scope 0 are comments and the whole text of a licence file, 1 paragraphs and 2 lines.
    """
    comments = F.regexp_extract_all(content, F.lit(COMMENT), F.lit(0))
    whole = F.when(is_licence_file, F.concat(comments, F.array(content))).otherwise(comments)
    paragraphs = F.flatten(F.transform(F.concat(comments, F.array(content)), lambda part: F.split(part, PARAGRAPH_BREAK)))
    parts = [F.transform(F.array_distinct(F.filter(found, lambda part: part.rlike(LICENCE_WORDS))),
                         lambda part, scope=scope: F.struct(F.lit(scope).alias("scope"), part.alias("passage")))
             for scope, found in enumerate([whole, paragraphs, F.split(content, r"\R")])]
    return F.when(content.rlike(LICENCE_WORDS), F.concat(*parts))


def _above(directory: Column) -> Column:
    """A directory and all those above it, the root (an empty name) last."""
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.size(parts), F.lit(0), F.lit(-1)),
                       lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan_licenses(files: DataFrame, path: str, text: str, keep: list[str],
                  templates: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` with ``license``, ``similarity``, ``found_in`` and ``license_dir`` of every file.

    ``found_in`` is ``file`` for a notice of the file's own, ``directory`` for
    an inherited licence, which ``license_dir`` holds, or null if there is
    neither.  The licence is null where the nearest licence file isn't recognised:
    it is unknown then, whatever directories further up say.  An SPDX identifier counts before all else, then a comment or whole licence file before a
    paragraph and that before a line, as a full text tells apart what its first words
    don't.  Among several notices of a kind the most similar counts, then the first name; this
    also decides between several licence files of a directory.  ``templates``
    has columns ``license`` and ``text``.  A null text has no notice and a null
    path no directory; repeated rows are all returned, and an empty table gives an empty
    result.  Kept columns with the name of a result column are replaced.
    """
    spark = files.sparkSession
    templates = templates or spark.createDataFrame(known_texts(), "license string, text string")
    names = [c for c in keep if c not in ("license", "similarity", "found_in", "license_dir")]
    where, content = F.col(f"`{path}`"), F.col(f"`{text}`")
    is_licence_file = F.coalesce(F.element_at(F.split(where, "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    settles = is_licence_file & ~F.element_at(F.split(where, "/"), -1).rlike(NOTICE_FILE)
    declared = F.regexp_extract(content, SPDX_NOTICE, 1)
    rows = staged(files.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("row"),
        F.monotonically_increasing_id().alias("number"), is_licence_file.alias("is_licence_file"),
        settles.alias("settles"),
        F.regexp_replace(F.regexp_replace(where, "[^/]*$", ""), "/$", "").alias("directory"),
        F.when(declared != "", declared).alias("declared"),
        _passages(content, is_licence_file).alias("passages")), "license-passages")

    passages = rows.filter("declared is null").select("number", F.inline("passages"))
    matched = broadcast_if_small(staged(match_templates(passages, templates), "license-matches"), 100_000)
    rank = F.struct("scope", (-F.col("similarity")).alias("order"), "license", "similarity")
    own = passages.join(matched, "passage").select("number", rank.alias("own")).union(
        rows.filter("declared is not null").select("number", F.struct(
            F.lit(-1).alias("scope"), F.lit(-1.0).alias("order"), F.col("declared").alias("license"),
            F.lit(1.0).alias("similarity")))).groupBy("number").agg(F.min("own").alias("own"))
    known = staged(rows.drop("passages", "declared").join(own, "number", "left"), "own-licenses")

    # A directory whose licence file isn't recognised keeps its place, with a null licence.
    licensed = known.filter("is_licence_file and (own is not null or settles) and directory is not null").groupBy(
        "directory").agg(F.min("own").alias("inherited"))
    # Directories are looked up once each, not once per file.
    paths = known.filter("own is null and directory is not null").select("directory").distinct().select(
        "directory", F.posexplode(_above(F.col("directory"))).alias("steps", "license_dir"))
    nearest = (paths.join(broadcast_if_small(licensed.withColumnRenamed("directory", "license_dir")), "license_dir")
               .groupBy("directory").agg(F.min(F.struct("steps", "license_dir", "inherited")).alias("nearest")))
    found = known.join(broadcast_if_small(staged(nearest, "inherited-licenses")), "directory", "left")
    inherited = F.when(F.col("own").isNull(), F.col("nearest"))
    return found.select(
        *[F.col(f"row.`{c}`").alias(c) for c in names],
        F.coalesce("own.license", inherited["inherited"]["license"]).alias("license"),
        F.coalesce("own.similarity", inherited["inherited"]["similarity"]).alias("similarity"),
        F.when(F.col("own").isNotNull(), "file").when(inherited.isNotNull(), "directory").alias("found_in"),
        inherited["license_dir"].alias("license_dir"))
