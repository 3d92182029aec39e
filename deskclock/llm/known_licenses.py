"""Reference texts and notices for common licences, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path

PROPRIETARY = "LicenseRef-Proprietary"

# Names used for each licence in one-sentence notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}

# Versioned licence families: SPDX identifier prefix -> (titles, versions).
LICENSE_FAMILIES = {
    "Apache": (["Apache License", "Apache"], ["2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "LGPL"], ["2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "AGPL"], ["3.0"]),
}

# Creative Commons conditions, their valid combinations, and licence versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Phrases that precede the licence name in a notice.
NOTICE_SUBJECTS = ["", "This work is", "This project is", "This software is"]
NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
NOTICE_ARTICLES = ["", "the", "the terms of the"]


def generate_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` pairs for each variant of a full licence text or notice."""
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        title, terms = path.read_text(encoding="utf-8").split("\n\n", 1)
        for heading, rights_notice in product(
            ["", title], ["", "All rights reserved."]
        ):
            yield path.stem, f"{heading}\n{rights_notice}\n{terms}"
    for spdx_id, names in _names().items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield spdx_id, f"License: {spdx_id}"
        for phrases in product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, names):
            yield spdx_id, " ".join(phrases)
        # Use "a" only before full names: once spaces are stripped, "a GPL" collides with "AGPL".
        for phrases in product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            ["a"],
            [n for n in names if n.endswith("License")],
        ):
            yield spdx_id, " ".join(phrases)
    yield PROPRIETARY, "All rights reserved."


def _names() -> dict[str, list[str]]:
    names_by_id = dict(LICENSE_NAMES)
    for family, (titles, versions) in LICENSE_FAMILIES.items():
        for version in versions:
            version_formats = dict.fromkeys([version, version.removesuffix(".0")])
            name_variants = product(titles, ["", "v", "version"], version_formats)
            names_by_id[f"{family}-{version}"] = [
                " ".join(parts) for parts in name_variants
            ]
    for variant, (version, edition) in product(CC_VARIANTS, CC_VERSIONS.items()):
        conditions = " ".join(CC_CONDITIONS[code] for code in variant.split("-"))
        names_by_id[f"CC-{variant}-{version}"] = [
            f"CC {variant} {version}",
            f"CC {variant} {version} License",
            f"Creative Commons {conditions} {version} License",
            f"Creative Commons {conditions} {version} {edition} License",
        ]
    return names_by_id
