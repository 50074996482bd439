from pathlib import Path

from flowsentry.llm import licences
from flowsentry.llm.licence_texts import TEXTS
from flowsentry.llm.licences import find_licences
from invented import documents

MIT = TEXTS[0][1]


def findings(spark, rows, **more):
    return sorted((str(r.doc_id), r.line, r.license) for r in find_licences(documents(spark, rows, extra=("digest", "line")), **more).collect())


def test_wording_matters_and_form_does_not(spark):
    rows = [(1, "Copyright (c) 2031 A. Nobody\nAll rights reserved.\n\n" + MIT), (2, MIT.upper().replace("\n", " ").replace(",", " ;")),
            (3, MIT.replace("sublicense", "sublicence").replace('"', "”")), (4, MIT.replace("without", "with")), (5, MIT[:-20]),
            (6, "Some text.\nLicenced under the Apache License, version 2.0\nMore text."), (7, None), (8, ""), (9, "© 2031 Nobody"), (None, "License: MIT")]
    assert findings(spark, rows) == [("1", 0, "MIT"), ("2", 0, "MIT"), ("2", 1, "MIT"), ("3", 0, "MIT"), ("6", 2, "Apache-2.0"),
                                     ("None", 0, "MIT"), ("None", 1, "MIT")]


def test_own_licences_and_empty_tables(spark):
    assert findings(spark, [(1, "USE, as you like")], extra=[("House", "Use as you like.")]) == [("1", 0, "House"), ("1", 1, "House")]
    assert findings(spark, []) == []


def test_full_texts_and_gnu_headers(spark):
    folder = Path(licences.__file__).parent / "licence_files"
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [(folder / f"{name}.txt").read_text("utf-8") for name in names]
    # The header that each GNU licence recommends stands in its own appendix.
    headers = []
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        text = texts[names.index(name)]
        a = text.index("    This library is free" if name == "LGPL-2.1" else "    This program is free")
        headers.append((name, "Copyright (C) 2031 A. Nobody\n\n" + text[a:text.index("Also add information", a)]))
    rows = list(enumerate(texts + [h for _, h in headers]))
    got = findings(spark, rows)
    assert [(d, name) for d, line, name in got if line == 0] == [(str(i), name) for i, name in enumerate(names + [n for n, _ in headers])]
