"""Default templates and phrases for the licence scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a licence notice and the key phrases a document must contain to match it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Exact phrases that identify a licence, mapped to their labels.
LICENSE_NAME_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Function words, which are too frequent in any text to be worth indexing.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)

# The names and opening notices of widely used public licences.
TEMPLATES = (
    LicenseTemplate(
        "agpl-3",
        "GNU Affero General Public License, version 3",
        ("affero general public license", "version 3"),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
    LicenseTemplate(
        "apache-2", "Apache License, Version 2.0", ("apache license", "2 0")
    ),
    LicenseTemplate(
        "apache-2", "SPDX-License-Identifier: Apache-2.0", ("identifier apache 2 0",)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        ("redistribution and use", "must retain"),
    ),
    LicenseTemplate(
        "bsl-1", "Boost Software License, Version 1.0", ("boost software license",)
    ),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution 4.0", ("commons attribution 4 0",)
    ),
    LicenseTemplate("cc-by", "CC BY 4.0", ("cc by 4 0",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution noncommercial",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ("cc by nc",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ("cc by sa",)),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("cc0 1 0",)),
    LicenseTemplate(
        "epl-2", "Eclipse Public License 2.0", ("eclipse public license", "2 0")
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License, version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("lesser general public license",)
    ),
    LicenseTemplate("mit", "under the MIT License", ("mit license",)),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ("identifier mit",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2", "Mozilla Public License 2.0", ("mozilla public license", "2 0")
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)
