"""Licence recognition by sentences.

A text is cut into sentences, each is normalised and looked up among known licence
sentences, and the identifiers found, in order, are matched against licence rules.
Longer rules come first and use up their sentences, so a three-clause licence is not
also reported as the two-clause one.

Licence texts are often wrapped, and notices often stand on lines of their own, so a
text is read three times: with line ends as spaces, paragraph by paragraph, as titles and
copyright lines have no full stop, and line by line.  A text without any word that every
known sentence contains is not cut at all.  Null and empty texts have no licences;
repeated rows give repeated results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import documents

#: Every known sentence contains one of these.
ANCHORS = ("licen", "redistribut", "permission", "warrant", "public domain", "copyright", "released")

#: Where a sentence ends: after its punctuation, but not inside "v. 2.0" or "Inc. nor".
SENTENCE_END = r"(?<=[.;:!?])(?!(?<=\bv\.)\s+[0-9]|\s+nor\s)\s+"
#: Paragraphs end at a line that is empty or only ornament, such as the star of a comment.
EMPTY_LINE = r"\n[^\p{L}\p{N}\n]*+\n"

#: Known licence sentences by identifier, as their licences word them.  None has a sentence end inside.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice-kept": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-2-option": "either version 2 of the License, or (at your option) any later version",
    "gpl-3-option": "either version 3 of the License, or (at your option) any later version",
    "lgpl-2.1-or-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl-2.1-option": "either version 2.1 of the License, or (at your option) any later version",
    "agpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "cc0-work": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

#: Licences by the sentences that state them, in order; longer rules first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-title",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("GPL-2.0-only", ("gpl-2-notice",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("GPL-3.0-or-later", ("gpl-terms", "gpl-3-option")),
    ("GPL-2.0-or-later", ("gpl-terms", "gpl-2-option")),
    ("LGPL-2.1-or-later", ("lgpl-2.1-or-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-or-later",)),
    ("LGPL-2.1-or-later", ("lgpl-terms", "lgpl-2.1-option")),
    ("LGPL-3.0-or-later", ("lgpl-terms", "gpl-3-option")),
    ("AGPL-3.0-or-later", ("agpl-3-or-later",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-notice",)),
    ("CC0-1.0", ("cc0-work",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-work",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-work",)),
)


#: Licences that only occur in tags, and older tags of others.
ONLY_TAGGED = ("LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only", "EPL-2.0", "EUPL-1.2", "0BSD", "Artistic-2.0")
OLDER_TAGS = {f"{name}-{version}": f"{name}-{version}-only" for name, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))}

TAG = "SPDX-License-Identifier:"
#: The clause that names whoever may not be used for endorsement.
OWNER = r"^neither the names? of .+ nor the names of (?:its|their|any) contributors"
ANY_OWNER = "neither the name of the copyright holder nor the names of its contributors"


def tagged() -> dict[str, str]:
    """Each tag with the licence it stands for."""
    return {name: name for name in [*dict.fromkeys(name for name, _ in RULES), *ONLY_TAGGED]} | OLDER_TAGS


def known_sentences() -> dict[str, str]:
    """All known sentences, with the source-file tags."""
    return SENTENCES | {f"tag-{tag.lower()}": f"{TAG} {tag}" for tag in tagged()}


def licence_rules() -> list[tuple[str, tuple[str, ...]]]:
    return [*RULES, *((name, (f"tag-{tag.lower()}",)) for tag, name in tagged().items())]


def tags(text: Column) -> Column:
    """Source-file tags as sentences; one that combines licences gives a sentence for each."""
    found = F.array_join(F.regexp_extract_all(text, F.lit(rf"(?i){TAG}([^\n]*)"), 1), " OR ")
    names = F.split(F.regexp_replace(found, r"(?<=[0-9])\+", "-or-later"), r"(?i)[()\s]+(?:OR|AND|WITH)[()\s]+")
    return F.transform(names, lambda name: F.concat(F.lit(f"{TAG} "), name))


def normalised(sentence: Column) -> Column:
    """Lower case, with one space for every run of other characters than letters and digits.

    Names of owners in a known clause are left out.
    """
    plain = F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, OWNER, ANY_OWNER)


def sentence_ids(sentences: Column) -> Column:
    """The identifiers of the known ones among ``sentences``, in order."""
    known = F.create_map(*[x for k, v in known_sentences().items() for x in (normalised(F.lit(v)), F.lit(k))])
    found = F.transform(sentences, lambda s: F.try_element_at(known, normalised(s)))
    return F.filter(found, lambda i: i.isNotNull())


def matched_licences(ids: Column) -> Column:
    """The licences whose rules ``ids`` satisfy; a sentence serves one rule."""
    rules = F.array(*[
        F.struct(F.lit(name).alias("licence"), F.lit(f" {'  '.join(parts)} ").alias("ids")) for name, parts in licence_rules()
    ])
    start = F.struct(
        F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("licences")
    )

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(
            F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"),
            F.array_append(state["licences"], rule["licence"]).alias("licences"),
        )
        return F.when(F.contains(state["left"], rule["ids"]), used).otherwise(state)

    return F.aggregate(rules, start, apply, lambda state: state["licences"])


def with_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, sentences, licences``, the last without repeats."""
    text = F.when(F.lower("text").rlike("|".join(ANCHORS).replace(" ", r"\s+")), F.col("text"))
    ends = {"flowing": SENTENCE_END, "paragraphs": f"{SENTENCE_END}|{EMPTY_LINE}", "lines": rf"{SENTENCE_END}|\s*\n\s*"}
    cut = docs.select("doc_id", *[F.split(text, end).alias(reading) for reading, end in ends.items()], tags(text).alias("tags"))
    ends = [*ends, "tags"]
    ids = cut.select("doc_id", *[sentence_ids(F.col(reading)).alias(reading) for reading in ends])
    none = F.array().cast("array<string>")
    licences = reduce(F.array_union, [matched_licences(F.col(reading)) for reading in ends])
    return ids.select(
        "doc_id",
        F.coalesce(reduce(F.array_union, map(F.col, ends)), none).alias("sentences"),
        F.coalesce(F.array_sort(licences), none).alias("licences"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document of the corpus states."""
    return with_licences(documents(spark, data_dir))
