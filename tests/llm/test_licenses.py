import random

from pyspark.sql import functions as F

from eavlake.llm.licenses import RULES, SENTENCES, licenses, sentence_ids

# Notices as their licences give them, with their punctuation and line breaks.
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""),
    ("MIT", "Released under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    ("BSL-1.0", "// Distributed under the Boost Software License, Version 1.0.\n//    (See accompanying file LICENSE_1_0.txt)"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""),
    ("EPL-2.0", """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at
 * https://www.eclipse.org/legal/epl-2.0/
"""),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Apache-2.0", """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""),
    ("GPL-2.0-or-later", """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
"""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LGPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Lesser General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""),
    ("LGPL-2.1-or-later", """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version.
"""),
    ("LGPL-2.0-or-later", """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Library General Public
    License as published by the Free Software Foundation; either
    version 2 of the License, or (at your option) any later version.
"""),
    ("AGPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""),
    ("CC0-1.0", """To the extent possible under law, A. N. Author has waived all copyright and
related or neighboring rights to Some Work. This work is published from: France.
"""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide.
"""),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("proprietary", "All rights reserved."),
]


def test_every_rule_finds_its_notice(spark):
    assert {name for name, _ in NOTICES} == {name for name, _ in RULES}
    texts = [(i, f"Title\nCopyright (c) 2020 A. Body\n{notice}\nmore") for i, (_, notice) in enumerate(NOTICES)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    got = dict(docs.select("doc_id", licenses(sentence_ids(F.col("text")))).collect())
    assert got == {i: [name] for i, (name, _) in enumerate(NOTICES)}


def test_rules_in_order(spark):
    of = {name: sentence for sentence, name in SENTENCES.items()}
    texts = {
        0: (None, []), 1: ("", []), 2: ("No licence here. Released under the MIT licence maybe.", []),
        3: ("intro without stop\nReleased under the MIT License.\nmore", ["MIT"]),
        4: (of["bsd-grant"].replace(" source", "\n source") + ":\n * " + of["bsd-source"] + ".\n * " + of["bsd-binary"] + ".", ["BSD-2-Clause"]),
        5: (". ".join(of[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")) + ".", ["BSD-3-Clause"]),
        6: ("Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        7: (of["bsd-names"].upper(), ["unknown"]),
        8: ("a line without full stop\nReleased under the MIT License.\n" + BSD, ["BSD-2-Clause", "MIT"]),
        9: ("a line without full stop\n" + BSD + "\nanother line\nReleased under the MIT License\nand one more", ["BSD-2-Clause", "MIT"]),
        10: ("Copyright (c) 2020, A. Body. All rights reserved.\n\n" + BSD, ["BSD-2-Clause"]),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id int, text string")
    got = dict(docs.withColumn("s", sentence_ids(F.col("text"))).select("doc_id", licenses(F.col("s"))).collect())
    assert got == {i: want for i, (_, want) in texts.items()}


def test_mixed_notices_give_the_licences_that_went_in(spark):
    rng = random.Random(6)
    more = [("EPL-2.0", "// SPDX-License-Identifier: EPL-2.0"), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0")]
    notices = [n for n in NOTICES if n[0] != "proprietary"] + more
    mixes = [[("BSD-2-Clause", BSD), more[1], next(n for n in notices if n[0] == "BSD-3-Clause")]]
    mixes += [rng.choices(notices, k=rng.randrange(1, 6)) for _ in range(60)]
    texts = ["\n\n".join(text for _, text in mix) for mix in mixes]
    found = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", licenses(sentence_ids(F.col("text"))).alias("found"))
    for row in found.collect():
        assert set(row.found) == {name for name, _ in mixes[row.id]}, texts[row.id]


def test_very_long_text_and_empty_table(spark):
    text = "Nothing to see here. " * 100_000 + "\nReleased under the MIT License.\n" + "More of the same. " * 100_000
    frame = spark.createDataFrame([(text,)], "text string")
    assert frame.select(licenses(sentence_ids(F.col("text"))).alias("found")).first().found == ["MIT"]
    assert frame.where("false").select(sentence_ids(F.col("text"))).count() == 0
