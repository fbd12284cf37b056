import textwrap

from pyspark.sql import functions as F

from kestrel.llm.license_notices import NOTICES
from kestrel.llm.licenses import find_notices, load_templates, notices_column


def test_notices(spark):
    grant = ("This program is free software: you can redistribute\nit and/or modify it under the terms of the GNU General Public License\n"
             "as published by the Free Software Foundation, either version 3 of\nthe License, or (at your option) any later version.")
    texts = {None: [], "": [], "A word about licenses in general.": [], "x\nLicensed under CC BY 4.0.\ny": ["CC-BY-4.0"],
             "Licensed under the Apache License, Version 1.1.": [], "Released under the MIT License.\n\n" + grant: ["MIT", "GPL-3.0"],
             "words " * 30_000 + "Released under the MIT License. " + "words " * 500: ["MIT"]}
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").orderBy("n")
    assert [r[0] for r in rows.select(notices_column(F.col("text"))["license"]).collect()] == list(texts.values())


def test_notices_that_stand_close_together():
    templates = load_templates()

    def found(text):
        return [(n.license, text[n.start:n.end]) for n in find_notices(text, templates)]

    mit, apache = "Released under the MIT License", "Licensed under the Apache License, Version 2.0"
    for between in (". ", ".\n", ".\n\n", ". " + "Other words stand here. " * 40, ". " + "Other words stand here. " * 400):
        assert found(f"{mit}{between}{apache}.") == [("MIT", mit), ("Apache-2.0", apache)]
    assert found(f"{mit}. {mit}.") == [("MIT", mit)] * 2
    every = [(name, text) for name, texts in NOTICES.items() for text in texts]
    for separator in (" ", "\n", " Some other words. "):
        assert [name for name, _ in found(separator.join(text for _, text in every))] == [name for name, _ in every]


def test_notices_wrapped_narrowly():
    templates = load_templates()
    for name, texts in NOTICES.items():
        for text in texts:
            for width in (1, 30):
                lines = "\n".join(" * " + line for line in textwrap.wrap(text, width, break_long_words=False, break_on_hyphens=False))
                assert [n.license for n in find_notices(f"x\n\n{lines}\n", templates)] == [name]


def test_wordings_that_are_no_templates():
    """Made-up statements, worded differently from the known notices."""
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions "
           "and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
           "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    third = ("3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.\n")
    one_block = bsd.replace("\n\n", "\n")
    wordings = {
        "MIT": ["Licensed under the MIT License.", "SPDX-License-Identifier: MIT", "The code is available under the terms of the MIT licence."],
        "Apache-2.0": ["Distributed under Apache 2.0.", "# SPDX-License-Identifier: Apache-2.0", "It is offered under the Apache License 2.0."],
        "BSD-2-Clause": [bsd, one_block, "Published under the 2-clause BSD license.", "SPDX-License-Identifier: BSD-2-Clause"],
        "BSD-3-Clause": [bsd + third, one_block + third, "Use is governed under the BSD-3-Clause license."],
        "GPL-3.0": ["You may share this under the GNU General Public License v3.0.", "Free under the GPLv3 license.",
                    "// SPDX-License-Identifier: GPL-3.0-or-later"],
        "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Made available under the LGPL v2.1 license."],
        "MPL-2.0": ["Covered under the terms of the Mozilla Public License 2.0."],
        "CC-BY-SA-3.0": ["Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
                         "The photo is licensed under CC BY-SA 3.0."],
        "ISC": ["Shared under the ISC licence."],
    }
    templates = load_templates()
    assert ({text: [n.license for n in find_notices(text, templates)] for texts in wordings.values() for text in texts}
            == {text: [name] for name, texts in wordings.items() for text in texts})


def test_what_is_no_notice():
    templates = load_templates()
    for text in ("This is not released under the MIT License.", "It was never published under the GPLv3 license.", "Students under MIT supervision need no license.",
                 "The license is under review. Apache has 2.0 as its version.", "Licensed under CC BY-NC-SA 4.0."):
        assert find_notices(text, templates) == [], text
    assert [n.license for n in find_notices("It is not free. Released under the MIT License.", templates)] == ["MIT"]
