"""Text templates for license detection."""

import re
from dataclasses import dataclass

# Matches a word in text with A-Z lowercased: a run of digits, letters and non-ASCII characters.
# On the JVM, this possessive character class is several times faster than a negated class of separators.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]++"


def split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text pattern. Square brackets mark key phrases, which must all match at their expected positions."""

    label: str
    wording: str

    def __post_init__(self):
        if not any(mandatory for _, mandatory in self.words()):
            raise ValueError(f"a template of {self.label} has no key phrase")

    def words(self) -> list[tuple[str, bool]]:
        """Return the words in order, each paired with whether it belongs to a key phrase."""
        segments = enumerate(re.split(r"[\[\]]", self.wording))
        return [
            (word, i % 2 == 1)
            for i, segment in segments
            for word in split_words(segment)
        ]


# Phrases that identify a license by name anywhere in a text.
LICENSE_NAME_TEMPLATES = (
    LicenseTemplate("mit", "[under the MIT License]"),
    LicenseTemplate("apache-2", "[Apache License, Version 2]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
)

# Excerpts from the published texts, standard notices and SPDX tags of common licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate(
        "apache-2",
        "a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenseTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial] 4.0"
    ),
    LicenseTemplate(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] 4.0"
    ),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2", "under the [GNU General Public License, version 2]"),
    LicenseTemplate(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseTemplate("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseTemplate("gpl-3", "under the [GNU General Public License, version 3]"),
    LicenseTemplate(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseTemplate("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseTemplate(
        "isc",
        "[distribute this software for any purpose with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = LICENSE_NAME_TEMPLATES + NOTICE_TEMPLATES
