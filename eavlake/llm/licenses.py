"""Licence recognition by known sentences and ordered rules, in DataFrame functions only."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, normalised: lower case, letters and digits, single spaces. A * stands for names.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above "
    "copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation "
    "and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission": "bsd-names",
    "licensed under the apache license version 2 0": "apache2-named",
    "licensed under the apache license version 2 0 the license": "apache2-named",
    "you may not use this file except in compliance with the license": "apache2-comply",
    "released under the mit license": "mit-named",
    "licensed under the mit license": "mit-named",
    "this work is licensed under the gnu general public license version 3": "gpl3-named",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free "
    "software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free "
    "software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "licensed under cc by nc 4 0": "cc-by-nc4-named",
    "licensed under cc by 4 0": "cc-by4-named",
    "licensed under cc by sa 4 0": "cc-by-sa4-named",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-terms",
    "licensed under cc0 1 0": "cc0-named",
    "cc0 1 0 universal": "cc0-named",
    "to the extent possible under law * has waived all copyright and related or neighboring rights to *": "cc0-waiver",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public "
    "domain worldwide": "cc0-waiver",
    "all rights reserved": "reserved",
    "this is free and unencumbered software released into the public domain": "unlicense-terms",
    "distributed under the boost software license version 1 0": "boost1-named",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it "
    "freely subject to the following restrictions": "zlib-grant",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at": "epl2-terms",
    "this font software is licensed under the sil open font license version 1 1": "ofl11-named",
}
SENTENCES |= {
    f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} general public license as published by "
    f"the free software foundation either version {version} of the license or at your option any later version": name
    for work in ("program", "library")
    for kind, version, name in [("lesser", "3", "lgpl3-later"), ("lesser", "2 1", "lgpl21-later"), ("library", "2", "lgpl2-later"), ("affero", "3", "agpl3-later")]
}
# Rules in order: a licence and the sentences that show it, in their order. Sentences that a rule took are not read again.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]), ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]), ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache2-named", "apache2-comply"]), ("Apache-2.0", ["apache2-named"]), ("MIT", ["mit-named"]),
    ("GPL-3.0-or-later", ["gpl3-later"]), ("GPL-2.0-or-later", ["gpl2-later"]), ("GPL-3.0-only", ["gpl3-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-named"]), ("CC-BY-SA-4.0", ["cc-by-sa4-named"]), ("CC-BY-4.0", ["cc-by4-named"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]), ("LGPL-2.1-or-later", ["lgpl21-later"]), ("LGPL-2.0-or-later", ["lgpl2-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]), ("MPL-2.0", ["mpl2-terms"]), ("CC0-1.0", ["cc0-waiver"]), ("CC0-1.0", ["cc0-named"]),
    ("Unlicense", ["unlicense-terms"]), ("BSL-1.0", ["boost1-named"]), ("Zlib", ["zlib-grant"]), ("EPL-2.0", ["epl2-terms"]), ("OFL-1.1", ["ofl11-named"]),
    ("proprietary", ["reserved"]),
]
# Source files also name a licence by its identifier alone.
IDENTIFIERS = sorted({name for name, _ in RULES} - {"proprietary"})
SENTENCES |= {"spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()): f"spdx-{name}" for name in IDENTIFIERS}
RULES += [(name, [f"spdx-{name}"]) for name in IDENTIFIERS]


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    A known sentence counts where it fills whole lines or the space between two stops: it starts
    after a line break or after a full stop, colon or semicolon with white space, and ends before
    one. Line breaks and punctuation within it do not matter, nor does what stands around it.
    """
    stops = F.regexp_replace(F.lower(text), r"(?<=[.:;])\s+", "\n")
    plain = F.concat(F.lit("\n"), F.regexp_replace(stops, r"[^a-z0-9\n]+", " "), F.lit("\n"))
    patterns = {s.replace(" *", r"[a-z0-9\s]{1,200}?").replace(" ", r"\s+"): name for s, name in SENTENCES.items()}
    found = F.regexp_extract_all(plain, F.lit(rf"\n ?({'|'.join(sorted(patterns, key=len, reverse=True))})(?= ?\n)"), F.lit(1))
    known = F.array(*[F.struct(F.lit(f"^{p}$").alias("pattern"), F.lit(name).alias("name")) for p, name in patterns.items()])
    ids = F.transform(found, lambda s: F.get(F.filter(known, lambda k: F.rlike(s, k["pattern"])), F.lit(0))["name"])
    return F.coalesce(ids, F.array().cast("array<string>"))


def licenses(ids: Column) -> Column:
    """Licences that a sequence of sentence identifiers shows, by ``RULES``; ``unknown`` if sentences are left over.

    The sentences of a rule may lie apart; those between them are read by the rules that follow.
    Many notices of open licences also say that all rights are reserved, so ``proprietary`` counts only without another licence.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("(.*?)".join(f"<{s}>" for s in parts)).alias("pattern"),
                               F.lit("".join(f"${i}" for i in range(1, len(parts)))).alias("between")) for name, parts in RULES])
    joined = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(joined.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.rlike(state["rest"], rule["pattern"])
        return F.when(hit, F.struct(F.regexp_replace(state["rest"], rule["pattern"], rule["between"]).alias("rest"),
                                    F.array_union(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state)

    def finish(state: Column) -> Column:
        found = F.when(F.size(state["found"]) > 1, F.array_remove(state["found"], "proprietary")).otherwise(state["found"])
        return F.when(state["rest"] != "", F.array_union(found, F.array(F.lit("unknown")))).otherwise(found)

    result = F.aggregate(rules, start, apply, finish)
    return F.when(F.size(ids) > 0, result).otherwise(F.array().cast("array<string>"))
