"""Licences named or quoted in documents, recognised sentence by sentence."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.staging import stage

#: Names by which notices call a licence, in lower case and without "license" at the end.
NAMES = {
    "MIT": ("mit", "mit x11", "expat"),
    "Apache-2.0": ("apache 2.0", "apache license 2.0", "apache license version 2.0", "apache license v2.0"),
    "GPL-2.0-only": ("gplv2", "gpl v2", "gnu gpl v2", "gnu gpl version 2", "gnu general public license version 2"),
    "GPL-3.0-only": ("gplv3", "gpl v3", "gnu gpl v3", "gnu gpl version 3", "gnu general public license version 3"),
    "LGPL-2.1-only": ("lgplv2.1", "gnu lgpl version 2.1", "gnu lesser general public license version 2.1"),
    "LGPL-3.0-only": ("lgplv3", "gnu lgpl version 3", "gnu lesser general public license version 3"),
    "AGPL-3.0-only": ("agplv3", "gnu agpl version 3", "gnu affero general public license version 3"),
    "MPL-2.0": ("mpl 2.0", "mozilla public license 2.0", "mozilla public license version 2.0"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"),
    "ISC": ("isc",),
    "EPL-2.0": ("epl 2.0", "eclipse public license 2.0", "eclipse public license version 2.0"),
    "BSL-1.0": ("boost software license 1.0", "boost software license version 1.0"),
    "Zlib": ("zlib",),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1.0", "cc0", "creative commons zero v1.0 universal"),
    "CC-BY-4.0": ("cc by 4.0", "creative commons attribution 4.0 international"),
    "CC-BY-SA-4.0": ("cc by sa 4.0", "creative commons attribution sharealike 4.0 international"),
    "CC-BY-NC-4.0": ("cc by nc 4.0", "creative commons attribution noncommercial 4.0 international"),
}

#: Known sentences of licence texts, by identifier.  A text of several sentences has one identifier for all.
SENTENCES = {
    "mit-title": "The MIT License (MIT)",
    "mit-title-2": "MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software."
    ),
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-obtain": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission."
    ),
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "spdx-tag": "SPDX-License-Identifier:",
}

#: Sentences that make up a licence, in order; other text may stand between them.
RULES = [
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-title-2"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl-header"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-grant"]),
]

# Short notices ("under the ..."), and tags with a licence's identifier.
for _license, _names in NAMES.items():
    for _name in _names:
        SENTENCES[f"under {_name}"] = f"under {_name}"
        RULES.append((_license, [f"under {_name}"]))
    for _tag in {_license, _license.replace("-only", "-or-later")}:
        SENTENCES[f"spdx {_tag}"] = _tag
        RULES.append((_tag, ["spdx-tag", f"spdx {_tag}"]))

# The notice of the GNU licences, whose parts are divided by a comma or a semicolon.
for _short, _kind, _versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
    for _version in _versions:
        for _mark in ",;":
            _id = f"{_short.lower()}-{_version}-notice{_mark}"
            SENTENCES[_id] = (
                f"you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License as published"
                f" by the Free Software Foundation{_mark} either version {_version} of the License, or (at your option) any later version."
            )
            RULES.append((f"{_short}-{_version if '.' in _version else _version + '.0'}-or-later", [_id]))

#: A sentence ends at punctuation before white space, or at an empty line.
END = r"(?<=[.;:!?])\s+|\n\s*\n\s*"


#: What comes before and after the name in a short notice.
NOTICE = (
    r"^(?:(?:this|the|all|our)(?: \w+){1,3} (?:is|are) )?(?:(?:dual )?(?:licensed|released|distributed|available|published|provided) )?"
    r"under (?:the )?(?:terms of )?(?:the )?(.{2,60}?)(?: licen[sc]e)?(?: see .*)?$"
)


def normalised(sentence: F.Column) -> F.Column:
    """Lower case, one space for each run of anything but letters, digits and dots inside numbers, and a short notice as "under ..."."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}.]|\.(?!\p{N}))+", " "))
    return F.when(F.contains(plain, F.lit("under ")) & (F.char_length(plain) < 160), F.regexp_replace(plain, NOTICE, "under $1")).otherwise(plain)


def _parts(sentences: dict[str, str], rules: list[tuple[str, list[str]]]) -> tuple[list[tuple[str, str]], list[tuple[str, list[str]]]]:
    """The texts cut into sentences as documents are, and the rules by the identifiers of those."""
    parts = {name: [p for p in re.split(END, text) if p] for name, text in sentences.items()}
    first: dict[str, str] = {}  # a sentence that several texts have gets one identifier
    for name, texts in parts.items():
        for i, text in enumerate(texts):
            first.setdefault(text, name if len(texts) == 1 else f"{name}/{i + 1}")
    ids = [(license, [first[text] for name in names for text in parts[name]]) for license, names in rules]
    return [(name, text) for text, name in first.items()], ids


def license_spans(
    docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES
) -> DataFrame:
    """Every licence found in ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    sentence may run over several lines, or be a line of its own in a text
    without punctuation.  A rule holds where its sentences follow each other
    among the document's known sentences; one that lies inside a longer rule's
    match doesn't count.  Returns ``doc_id``, ``license``, ``first_sentence`` and
    ``last_sentence`` (numbers from 0 in the text) and ``sentences`` (their
    identifiers); documents without a licence, such as those with a NULL text, have
    no row.  Time and memory are linear in the length of a text.
    """
    spark = docs.sparkSession
    texts, rules = _parts(sentences, rules)
    known = spark.createDataFrame(texts, "id string, known string").select("id", normalised(F.col("known")).alias("known"))
    known = F.broadcast(known.groupBy("known").agg(F.min("id").alias("id")))  # as many rows as known sentences
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.split(F.col("text").cast("string"), END).alias("found"),
    )
    found = docs.select("doc_id", "row", F.posexplode("found").alias("at", "sentence"))
    lines = "if(contains(sentence, '\n'), concat(array(sentence), split(sentence, '\n')), array(sentence))"
    found = found.select("doc_id", "row", "at", F.posexplode(F.expr(lines)).alias("line", "sentence"))
    hits = stage(
        found.select("doc_id", "row", "at", "line", normalised(F.col("sentence")).alias("known"))
        .join(known, "known")
        .select("doc_id", "row", "at", "line", "id"),
        "licence-sentences",
    )
    longest = max(len(ids) for _, ids in rules)
    in_order = Window.partitionBy("row").orderBy("at", "line", "id")
    ahead = in_order.rowsBetween(0, longest - 1)
    starts = hits.select(
        "doc_id", "row", F.row_number().over(in_order).alias("i"), F.collect_list(F.struct("at", "id")).over(ahead).alias("next")
    )
    rules = spark.createDataFrame([(name, ids, ids[0]) for name, ids in rules], "license string, ids array<string>, start_id string")
    matches = (
        starts.join(F.broadcast(rules), F.expr("next[0].id = start_id"))
        .where("slice(next.id, 1, size(ids)) = ids")
        .withColumn("stop", F.expr("i + size(ids)"))
    )
    # A match lies inside a longer one if that starts no later and stops no earlier.
    by_start = Window.partitionBy("row").orderBy("i")
    before = by_start.rangeBetween(Window.unboundedPreceding, -1)
    here = by_start.rangeBetween(0, 0)
    return (
        matches.withColumn("inside", F.coalesce(F.max("stop").over(before), F.lit(0)) >= F.col("stop"))
        .withColumn("longest", F.max("stop").over(here))
        .where("NOT inside AND stop = longest")
        .select(
            "doc_id",
            "license",
            F.expr("next[0].at").alias("first_sentence"),
            F.expr("next[size(ids) - 1].at").alias("last_sentence"),
            F.col("ids").alias("sentences"),
        )
    )
