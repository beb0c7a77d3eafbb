"""Test licence detection on public notices and licence texts. The copyright holders are fictional."""

from __future__ import annotations

import re

from obsflow.llm.licence_scan import document_licences, find_licences
from obsflow.llm.tables import read_documents
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)

BSD_HEADER = """/* Copyright (c) 2020 Nobody Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice, this list.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice, this list.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without permission. */
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_CONDITION = "# The above copyright notice and this permission notice shall be\n# included in all copies.\n"
MIT_WARRANTY = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
)
GNU_NOTICE_TEMPLATE = """; This is free software: you can redistribute it and/or modify it under the
; terms of the GNU {}General Public License as published by the Free Software
; Foundation{}."""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Released under the MIT License.": ["MIT"],
    "All rights reserved.": [ALL_RIGHTS_RESERVED],
}
LICENCE_CASES = NOTICE_CASES | {
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [ALL_RIGHTS_RESERVED],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + "Then came other things. " * 9
    + BSD_BINARY_CLAUSE: [ALL_RIGHTS_RESERVED],
    MIT_GRANT + MIT_CONDITION + MIT_WARRANTY: ["MIT"],
    MIT_GRANT + MIT_WARRANTY: ["MIT-0"],
    MIT_WARRANTY: [],
    f"{ISC_GRANT} hereby granted, provided that the above copyright notice appear.\n\n{ISC_WARRANTY}": [
        "ISC"
    ],
    f"{ISC_GRANT} hereby granted.\n\n{ISC_WARRANTY}": ["0BSD"],
    GNU_NOTICE_TEMPLATE.format(
        "", ", either version 2 of the License, or (at your option) any later version"
    ): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "; version 2.1"): ["LGPL-2.1-only"],
    GNU_NOTICE_TEMPLATE.format("Affero ", ""): ["LicenseRef-AGPL"],
    "distributed under GPLv3 or later": ["GPL-3.0-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not.": [
        "MPL-2.0"
    ],
    "LICENCED UNDER A Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Licence": [
        "CC-BY-NC-SA-3.0"
    ],
    "Published under CC0.": ["CC0-1.0"],
    "// SPDX-License-Identifier: (MIT OR GPL-2.0+ WITH Some-exception)\nint x;": [
        "MIT",
        "GPL-2.0+",
    ],
    "Copyright 2021 Me\nAvailable under 3-clause BSD\nReleased under the MIT License": [
        "BSD-3-Clause",
        "MIT",
    ],
    "Released under the MIT License. Again: released under the MIT License.": ["MIT"],
    "This file is not licensed under the MIT License.": [],
    "People often compare the MIT License with the Apache License, Version 2.0.": [],
    "This file is placed in the public domain.": ["LicenseRef-Public-Domain"],
}


def test_detects_notices_and_licence_texts(spark):
    assert {
        row.text: row.licences
        for row in find_licences(documents(spark, enumerate(LICENCE_CASES))).collect()
    } == LICENCE_CASES


def test_detected_licences_match_notices_in_sample_data(spark, sample_dir):
    texts = to_sorted_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    expected = [
        (
            d,
            ",".join(
                licences[0]
                for notice, licences in NOTICE_CASES.items()
                if notice in text
            ),
        )
        for d, text in texts
    ]
    result_df = document_licences(spark, sample_dir)
    assert to_sorted_rows(result_df.select("doc_id", "licences")) == expected and any(
        licences for _, licences in expected
    )
    assert not re.search("Exchange|Python", get_physical_plan(result_df))


def test_handles_edge_case_rows(spark):
    trailing_notice = "Some words. " * 100_000 + "Released under the MIT License"
    unknown_notice = "Licensed under the Moon License."
    rows = [
        (1, None),
        (2, ""),
        (3, trailing_notice),
        (None, unknown_notice),
        (None, unknown_notice),
    ]
    result_df = find_licences(
        with_colliding_columns(documents(spark, rows)).selectExpr("*", "0 AS licences")
    )
    actual = to_sorted_rows(result_df.select("doc_id", "licences", "licence_sentences"))
    assert actual == [
        (1, [], []),
        (2, [], []),
        (3, ["MIT"], ["mit-notice"]),
        *[(None, [], ["unknown"])] * 2,
    ]
    assert_colliding_columns_preserved(result_df)
    assert find_licences(documents(spark, [])).collect() == []
