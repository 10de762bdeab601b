"""Known licence sentence patterns and the sequence rules that identify each licence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseCatalog:
    """Patterns and rules used by :func:`rxintake.llm.licenses.scan_licenses`.

    A sentence is legal text if it contains a lower-case keyword from ``cues``. ``sentences`` maps
    identifiers to Java regexes over normalised sentences: lower-case words and version numbers
    separated by single spaces, using the spelling "license". ``rules`` pairs licences with
    identifier sequences, where ``?`` marks an optional identifier. Earlier rules consume their
    sentences first. ``rewordings`` holds (pattern, replacement) pairs, applied in order to each
    normalised sentence.
    """

    cues: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, str]]
    rewordings: Sequence[tuple[str, str]] = ()


# Words and stems that mark a sentence as legal text.
_LEGAL_KEYWORDS = """
    advertising copyright distribut domain liable licen permission rights under warrant
""".split()

# Distinctive phrases for each sentence in common licence texts and file headers.
_CLAUSES = {
    "copyright": r"\bcopyright (c )?\d{4}",
    "all-rights-reserved": r"\ball rights reserved\b",
    "public-domain": r"(?<!not )\b(released|placed|dedicated) (into|in|to) the public domain",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included in all copies",
    "mit-as-is": r"software is provided as is without warranty of any kind",
    "mit-liability": r"in no event shall the authors .{0,30}be liable for any claim",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any "
    r"purpose with or without fee is hereby granted provided that",
    "isc-as-is": r"software is provided as is and .{1,60} disclaims all warranties",
    "isc-liability": r"in no event shall .{1,60} be liable for any special direct indirect",
    "0bsd-grant": r"distribute this software for any purpose with or without fee is hereby "
    r"granted$",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "bsd-as-is": r"software is provided by .{1,80} as is and any express(ed)? or implied",
    "bsd-liability": r"in no event shall .{1,80} be liable for any direct indirect incidental",
    "zlib-as-is": r"software is provided as is without any express or implied warranty",
    "zlib-liability": r"in no event will .{1,60} be held liable for any damages",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including",
    "zlib-notice": r"this notice may not be removed or altered from any source distribution",
    "boost-grant": r"granted free of charge to any person or organization obtaining a copy",
    "boost-notice": r"the copyright notices in the software and this entire statement",
    "psf-parties": r"this license agreement is between the python software foundation",
    "psf-grant": r"psf hereby grants licensee a nonexclusive royalty free world wide license",
    "apache-terms": r"terms and conditions for use reproduction and distribution",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"distributed under the license is distributed on an as is basis",
    "apache-see": r"see the license for the specific language governing permissions",
    "gnu-verbatim": r"permitted to copy and distribute verbatim copies of this license document",
    "gnu-sample": r"\bcopyright c (year|yyyy|19yy) (name of author|your name)",
    "gnu-as-is": r"distributed in the hope that it will be useful but without any warranty",
    "gnu-see": r"see the gnu (\w+ )?general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu",
    "or-later": r"\bor (at your option )?(any )?later\b",
    "mpl-secondary": r"incompatible with secondary licenses means",
    "mpl-copy": r"if a copy of the mpl was not distributed with this file",
    "unlicense-grant": r"this is free and unencumbered software",
}

# Headings of full licence texts, each paired with the identifier of the next legal sentence.
_HEADINGS = {
    "Apache-2.0": (r"apache license version 2\.0 january 2004", "apache-terms"),
    "MPL-2.0": (r"mozilla public license version 2\.0$", "mpl-secondary"),
    "GPL-1.0": (r"gnu general public license version 1 february 1989", "gnu-verbatim"),
    "GPL-2.0": (r"gnu general public license version 2 june 1991", "gnu-verbatim"),
    "GPL-3.0": (r"gnu general public license version 3 29 june 2007", "gnu-verbatim"),
    "LGPL-2.0": (
        r"gnu library general public license version 2 june 1991",
        "gnu-verbatim",
    ),
    "LGPL-2.1": (
        r"gnu lesser general public license version 2\.1 february 1999",
        "gnu-verbatim",
    ),
    "LGPL-3.0": (
        r"gnu lesser general public license version 3 29 june 2007",
        "gnu-verbatim",
    ),
    "AGPL-3.0": (
        r"gnu affero general public license version 3 19 november 2007",
        "gnu-verbatim",
    ),
    "GFDL-1.2": (
        r"gnu free documentation license version 1\.2 november 2002",
        "gnu-verbatim",
    ),
    "GFDL-1.3": (
        r"gnu free documentation license version 1\.3 3 november 2008",
        "gnu-verbatim",
    ),
}

# Matches the grant phrase before a licence name, such as "licensed under the".
_GRANT = (
    r"(?<!not )(?<!never )(?<!no longer )"
    r"\b((licensed|released|distributed|available|published|provided"
    r"|modify it|modify this document) under"
    r"|subject to|governed by|license identifier|license) "
    r"(the terms of )?(either |both )?(?:(?<=either )of )?(the |an? )?"
)

_GNU_FAMILIES = {
    "GPL": (r"(gnu )?(general public license|gpl)", ("1.0", "2.0", "3.0")),
    "LGPL": (
        r"(gnu )?((lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": (r"(gnu )?(affero general public license|agpl)", ("3.0",)),
    "GFDL": (r"(gnu )?(free documentation license|g?fdl)", ("1.2", "1.3")),
}
_CC_TERMS = {
    "BY": "(by|attribution)",
    "NC": "(nc|non ?commercial)",
    "SA": "(sa|share ?alike)",
    "ND": "(nd|no ?deriv(ative)?s)",
}
_CC_FAMILIES = {
    f"CC-{terms}": (
        " ".join(
            ["(cc|creative commons)", *[_CC_TERMS[term] for term in terms.split("-")]]
        ),
        ("2.0", "3.0", "4.0"),
    )
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}
_OTHER_FAMILIES = {
    "Apache": (r"apache( software)?( license)?", ("1.1", "2.0")),
    "MPL": (r"(mozilla public license|mpl)", ("1.1", "2.0")),
    "EPL": (r"(eclipse public license|epl)", ("1.0", "2.0")),
    "BSL": (r"(boost software license|bsl)", ("1.0",)),
}


def _build_versioned_patterns(
    families: Mapping[str, tuple[str, Sequence[str]]],
) -> dict[str, str]:
    """Build a regex for each licence version. "3" is accepted for "3.0", but not "2" for "2.1"."""
    prefix = r"( as published by the free software foundation)?( either)? ?(version |ver |v ?)?"
    return {
        f"{family}-{version}": name_pattern + prefix + _version_pattern(version)
        for family, (name_pattern, versions) in families.items()
        for version in versions
    }


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(\.{minor}){'?' if minor == '0' else ''}(?![.\d])"


_NAMES = {
    "MIT": r"mit\b(?! 0)",
    "MIT-0": r"mit 0\b",
    "ISC": r"isc\b",
    "Zlib": r"zlib\b",
    "0BSD": r"(0bsd|bsd zero clause|zero clause bsd)",
    "BSD-2-Clause": r"(bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(bsd 3 clause|3 clause bsd|new bsd)",
    "CC0-1.0": r"(creative commons )?(cc0|cc zero)\b",
    "Unlicense": r"unlicense\b",
    **_build_versioned_patterns({**_GNU_FAMILIES, **_CC_FAMILIES, **_OTHER_FAMILIES}),
}

# In "under A or B" the grant also applies to B. Match up to each subsequent name in such a list.
_ANY_NAME = f"({'|'.join(_NAMES.values())})"
_BEFORE_NEXT_NAME = (
    rf"({_GRANT}|\G(?!\A)){_ANY_NAME}( license)?( only| or later)? "
    rf"(and )?(or )?(the )?(?={_ANY_NAME})"
)

# An "all rights reserved" notice before a grant only identifies the licensor.
_BSD_START = "all-rights-reserved? bsd-grant bsd-source bsd-binary"

_RULES = (
    (
        "BSD-4-Clause",
        f"{_BSD_START} bsd-advertising bsd-endorsement bsd-as-is bsd-liability?",
    ),
    ("BSD-3-Clause", f"{_BSD_START} bsd-endorsement bsd-as-is bsd-liability?"),
    ("BSD-2-Clause", f"{_BSD_START} bsd-as-is bsd-liability?"),
    ("MIT", "all-rights-reserved? mit-grant mit-notice mit-as-is mit-liability?"),
    ("MIT-0", "all-rights-reserved? mit-grant mit-as-is mit-liability?"),
    ("ISC", "all-rights-reserved? isc-grant isc-as-is isc-liability?"),
    ("0BSD", "all-rights-reserved? 0bsd-grant isc-as-is isc-liability?"),
    ("Zlib", "all-rights-reserved? zlib-as-is zlib-liability zlib-grant zlib-notice"),
    ("BSL-1.0", "boost-grant boost-notice mit-as-is"),
    ("PSF-2.0", "psf-parties psf-grant copyright? all-rights-reserved?"),
    ("Unlicense", "unlicense-grant public-domain"),
    *[
        (name, f"heading-{name} copyright? {next_id}")
        for name, (_, next_id) in _HEADINGS.items()
    ],
    # The notice at the end of a GNU licence is a template, so it is not an "or later" grant.
    *[
        (name, f"gnu-sample under-{name} or-later")
        for name in _build_versioned_patterns(_GNU_FAMILIES)
    ],
    *[
        (f"{name}-or-later", f"under-{name} or-later")
        for name in _build_versioned_patterns(_GNU_FAMILIES)
    ],
    *[(name, f"under-{name}") for name in _NAMES],
    ("LicenseRef-public-domain", "public-domain"),
    ("LicenseRef-all-rights-reserved", "all-rights-reserved"),
)

COMMON_LICENSES = LicenseCatalog(
    cues=_LEGAL_KEYWORDS,
    sentences={
        **_CLAUSES,
        **{f"heading-{name}": pattern for name, (pattern, _) in _HEADINGS.items()},
        **{f"under-{name}": _GRANT + pattern for name, pattern in _NAMES.items()},
    },
    rules=_RULES,
    rewordings=[(_BEFORE_NEXT_NAME, "$0license ")],
)
