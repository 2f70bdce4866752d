"""Finding licence notices by comparing passages with templates.

Each line and each paragraph of a text is normalised to lower-case words and
reduced to its set of word pairs.  A template matches if the Dice coefficient
of both sets, twice the shared pairs over all pairs, reaches a threshold.  Sets
that differ too much in size cannot reach it, so a passage is compared only
with templates whose size allows it.  Everything runs in Spark's own functions,
within the row: texts are neither shuffled nor exploded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8

#: Characteristic passages of licences and of the notices that refer to them, by SPDX identifier.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                         "of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template, in order."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _template_table(templates: list[tuple[str, str]], threshold: float) -> Column:
    """The templates as an array literal, each with the sizes of word-pair sets that can match it."""
    ratio = threshold / (2 - threshold)
    rows = []
    for name, text in templates:
        pairs = template_pairs(text)
        rows.append(F.struct(F.lit(name).alias("license"), F.lit(pairs).alias("pairs"), F.lit(len(pairs)).alias("size"),
                             F.lit(math.ceil(len(pairs) * ratio - 1e-9)).alias("least"),
                             F.lit(math.floor(len(pairs) / ratio + 1e-9)).alias("most")))
    return F.array(*rows)


def license_matches(text: Column, templates: list[tuple[str, str]], threshold: float) -> Column:
    """An array of (license, dice) for every passage of a text that matches a template."""
    table = _template_table(templates, threshold)
    sizes = [len(template_pairs(t)) for _, t in templates]
    ratio = threshold / (2 - threshold)
    least, most = math.ceil(min(sizes) * ratio - 1e-9), math.floor(max(sizes) / ratio + 1e-9)
    passages = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n")))
    words = F.transform(passages, lambda p: F.split(F.trim(F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", " ")), " "))
    # A passage with repeated pairs may have many more words than pairs, so only the lower bound holds here.
    words = F.filter(words, lambda w: F.size(w) > least)
    pairs = F.transform(words, lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat(a, F.lit(" "), b))))
    pairs = F.filter(pairs, lambda p: F.size(p) <= most)
    found = F.transform(pairs, lambda p: F.transform(
        F.filter(table, lambda t: F.size(p).between(t["least"], t["most"])),
        lambda t: F.struct(t["license"].alias("license"), (
            2 * F.size(F.array_intersect(p, t["pairs"])) / (F.size(p) + t["size"])).alias("dice"))))
    return F.filter(F.flatten(found), lambda m: m["dice"] >= threshold)


def find_licenses(df: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add ``licenses``: the licences a text names or grants, best match first, as (license, dice).

    Each licence appears once, with its best match; equal matches are in
    order of name.  Null and empty texts have none.  A column already called
    ``licenses`` is replaced.
    """
    matches = license_matches(F.coalesce(F.col(text_col).cast("string"), F.lit("")), templates or TEMPLATES, threshold)
    return df.withColumn("licenses", _once(_once(matches, _ranked), _best_of_each))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _ranked(matches: Column) -> Column:
    """Matches by falling coefficient, then by name."""
    keyed = F.transform(matches, lambda m: F.struct((-m["dice"]).alias("rank"), m["license"].alias("license")))
    return F.transform(F.array_sort(keyed), lambda k: F.struct(k["license"].alias("license"), (-k["rank"]).alias("dice")))


def _best_of_each(ranked: Column) -> Column:
    """The first match of each licence."""
    names = F.transform(ranked, lambda m: m["license"])
    return F.filter(ranked, lambda m, k: F.array_position(names, m["license"]) == k + 1)
