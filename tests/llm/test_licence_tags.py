"""Source-file tags, named owners and further licences; file heads are put together for the test."""

import pytest

from sylva.llm import licenses

BSD = " ".join(f"{licenses.SENTENCES[f'bsd-{part}']}." for part in ("grant", "source", "binary", "endorse"))
GNU = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
CASES = [
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0+ */\nint main;", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: GPL-2.0\nx = 1", ["GPL-2.0-only"]),
    ("# spdx-license-identifier: (MIT OR Apache-2.0)\nx = 1", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: LGPL-2.1-only AND 0BSD\nSPDX-License-Identifier: ISC", ["0BSD", "ISC", "LGPL-2.1-only"]),
    ("SPDX-License-Identifier: Unheard-Of-1.0", []),
    (BSD, ["BSD-3-Clause"]),
    (BSD.replace("the copyright holder nor", "Example University, Inc. nor").replace(": ", ":\n\n"), ["BSD-3-Clause"]),
    (BSD.replace("the copyright holder nor", "Example nor"), ["BSD-3-Clause"]),
    (GNU.format("Lesser", ";", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("Lesser", ",", "3"), ["LGPL-3.0-or-later"]),
    (GNU.format("Affero", ",", "3"), ["AGPL-3.0-or-later"]),
    ("The licence of this film is unknown.", []), (None, []), ("", []),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "doc_id long, text string")
    return {r.doc_id: r.licences for r in licenses.with_licences(rows).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_licences_of_file_heads(found, case):
    assert found[case] == CASES[case][1]
