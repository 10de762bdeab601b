"""Tests for license detection. The copyright holders in the notices are fictional."""

import pytest

from rxintake.llm.license_catalog import COMMON_LICENSES, LicenseCatalog
from rxintake.llm.licenses import scan_licenses
from rxintake.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records,
    read_sample_texts,
    with_colliding_columns,
)

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

BSD_HEADER = """/*
 * Copyright (c) 2001 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {}
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
 * EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER
 * BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL OR SPECIAL DAMAGES.
 */"""
ENDORSEMENT_CLAUSE = """3. Neither the name of Example Org nor the names of its contributors may be used to
 * endorse or promote products derived from this software without specific prior permission."""

MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND."""

GNU_HEADER = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""

ONE_LINE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_detects_licenses_by_sentence_sequence(spark):
    expected = {
        **{text: [name] for text, name in ONE_LINE_NOTICES.items()},
        BSD_HEADER.format(""): ["BSD-2-Clause"],
        BSD_HEADER.format(ENDORSEMENT_CLAUSE): ["BSD-3-Clause"],
        BSD_HEADER.format("3. No licence is granted on Sundays."): [
            ALL_RIGHTS_RESERVED
        ],
        MIT: ["MIT"],
        "\n#\n".join(reversed(MIT.split("\n#\n"))): [],
        GNU_HEADER.format("General", "2"): ["GPL-2.0-or-later"],
        GNU_HEADER.format("Lesser General", "2.1"): ["LGPL-2.1-or-later"],
        "// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "LICENCED UNDER A Creative Commons Attribution-ShareAlike 3.0 licence": [
            "CC-BY-SA-3.0"
        ],
        "This is not licensed under the MIT License.": [],
        "She studied at MIT and has a driving licence.": [],
        f"Licensed under GPLv3\n\n{MIT}\n\nLicense: MIT": ["GPL-3.0", "MIT"],
    }
    rows = records(scan_licenses(create_documents_df(spark, list(expected))))
    assert [row["licenses"] for row in rows] == list(expected.values())
    assert rows[8]["license_sentences"] == ["mit-grant", "mit-notice", "mit-as-is"]
    assert "unknown" in rows[7]["license_sentences"]


def test_detects_all_licenses_in_multi_license_notices(spark):
    expected = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause)": [
            "GPL-2.0-or-later",
            "BSD-3-Clause",
        ],
        "SPDX-License-Identifier: ISC AND LGPL-2.1-or-later": [
            "ISC",
            "LGPL-2.1-or-later",
        ],
        "SPDX-License-Identifier: GPL-2.0-only OR MIT": ["GPL-2.0", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT": [
            "Apache-2.0",
            "MIT",
        ],
        "Available under the MPL 1.1, GPLv2 or the ISC licence.": [
            "MPL-1.1",
            "GPL-2.0",
            "ISC",
        ],
        "Released under GPLv3, and used at MIT.": ["GPL-3.0"],
        "This is not licensed under MIT or Apache 2.0.": [],
        "MIT or ISC, which licence is shorter?": [],
    }
    rows = records(scan_licenses(create_documents_df(spark, list(expected))))
    assert [row["licenses"] for row in rows] == list(expected.values())


def test_version_abbreviation_does_not_split_sentence(spark):
    notice = "# This Source Code Form is subject to the terms of the Mozilla Public License,{}."
    texts = [
        notice.format(version) for version in (" v. 2.0", " v.\n# 2.0", "\n# ver. 2.0")
    ]
    rows = records(scan_licenses(create_documents_df(spark, texts)))
    assert [row["licenses"] for row in rows] == [["MPL-2.0"]] * 3


def test_full_license_text_is_identified_by_heading_not_sample_notice(spark):
    heading_template = (
        "GNU {} PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Example Org.\n"
        "Everyone is permitted to copy and distribute verbatim copies of this license document.\n"
    )
    gpl = heading_template.format("GENERAL")
    notice = GNU_HEADER.format("General", "3")
    apache = "Apache License\nVersion 2.0, January 2004\n\n"
    expected = {
        heading_template.format("LESSER GENERAL"): ["LGPL-3.0"],
        f"{gpl}\nCopyright (C) <year> <name of author>\n\n{notice}": ["GPL-3.0"],
        f"Copyright (C) 2020 Example Org\n\n{notice}\n\n{gpl}": [
            "GPL-3.0-or-later",
            "GPL-3.0",
        ],
        f"{apache}TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": [
            "Apache-2.0"
        ],
        f"{apache}was the subject of her talk.": [],
    }
    rows = records(scan_licenses(create_documents_df(spark, list(expected))))
    assert [row["licenses"] for row in rows] == list(expected.values())


def test_missing_clause_changes_detected_license(spark):
    isc = (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        'without fee is hereby granted{}.\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR '
        "DISCLAIMS ALL WARRANTIES."
    )
    expected = {
        isc.format(", provided that this notice appears in all copies"): ["ISC"],
        isc.format(""): ["0BSD"],
        isc.format(" to members"): [],
        "\n#\n".join(MIT.split("\n#\n")[::2]): ["MIT-0"],
    }
    rows = records(scan_licenses(create_documents_df(spark, list(expected))))
    assert [row["licenses"] for row in rows] == list(expected.values())


def test_query_detects_one_line_notices_without_false_positives(spark, sample_dir):
    rows = records(license_scan(spark, sample_dir))
    for row, text in zip(rows, read_sample_texts(sample_dir), strict=True):
        exact_matches = {
            name for line, name in ONE_LINE_NOTICES.items() if line in text
        }
        partial_matches = {
            name for line, name in ONE_LINE_NOTICES.items() if line[-12:-4] in text
        }
        assert (
            exact_matches
            <= set(filter(None, row["licenses"].split(",")))
            <= exact_matches | partial_matches
        )
    assert any(row["licenses"] for row in rows)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_prose(0, 150_000)}\nAll rights reserved.\n" + "#" * 100_000
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text], [*range(6), None, None]
    )
    rows = records(
        scan_licenses(with_colliding_columns(docs).withColumn("licenses", docs.lang))
    )
    assert [row["licenses"] for row in rows] == [[]] * 6 + [[ALL_RIGHTS_RESERVED]] * 2
    assert records(scan_licenses(create_documents_df(spark, []))) == []


def test_custom_catalog_rules_are_applied_in_order(spark):
    sentences = {"use": "you may use", "pay": "you must pay"}
    catalog = LicenseCatalog(["you"], sentences, [("Paid", "use pay"), ("Free", "use")])
    docs = create_documents_df(
        spark, ["You may use it. You MUST pay.", "You must pay. You may use it."]
    )
    rows = records(scan_licenses(docs, catalog))
    assert [row["licenses"] for row in rows] == [["Paid"], ["Free"]]
    with pytest.raises(ValueError, match="requires no sentence"):
        scan_licenses(docs, LicenseCatalog(["you"], sentences, [("Any", "use?")]))


def test_rules_reference_only_defined_sentences():
    sentence_ids = {
        term.rstrip("?") for _, rule in COMMON_LICENSES.rules for term in rule.split()
    }
    assert sentence_ids <= set(COMMON_LICENSES.sentences)
