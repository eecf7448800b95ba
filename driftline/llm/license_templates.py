"""Templates for the names and grant clauses of common licences. Square brackets mark mandatory key phrases."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    text: str


# Name-only mentions of the three most common licence families.
NAMES = (
    Template("mit-name", "mit", "[MIT License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("gpl-name", "gpl", "[General Public License]"),
)

_GNU_NOTICE = (
    "is free software: you can [redistribute it] and/or modify it under the terms of the [GNU {} Public License] "
    "as published by the Free Software Foundation"
)
_GNU_KINDS = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}

# Standard licence notices and grant clauses.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template(
        "apache-notice",
        "apache",
        "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *(
        Template(f"{label}-notice", label, _GNU_NOTICE.format(kind))
        for label, kind in _GNU_KINDS.items()
    ),
    Template("lgpl-name", "lgpl", "[Lesser General Public License]"),
    Template("agpl-name", "agpl", "[Affero General Public License]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0",
    ),
    Template(
        "zlib-grant",
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including commercial applications, "
        "and to [alter it and redistribute it freely], subject to the following restrictions",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-name", "cc0", "[CC0 1.0]"),
    Template("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
)

# Short and long Creative Commons names. The version suffix stops a name from matching as a prefix of a longer one.
_CREATIVE_COMMONS_TITLES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS = tuple(
    Template(f"cc-{code}-{version}-{form}", f"cc-{code}", f"[{name} {version}]")
    for code, title in _CREATIVE_COMMONS_TITLES.items()
    for form, name in (("short", f"CC {code}"), ("long", f"Creative Commons {title}"))
    for version in ("3.0", "4.0")
)

SPDX_TAGS = tuple(
    Template(f"{label}-spdx", label, f"[SPDX-License-Identifier: {label}]")
    for label in (
        "mit",
        "apache",
        "gpl",
        "lgpl",
        "agpl",
        "bsd",
        "isc",
        "mpl",
        "zlib",
        "unlicense",
    )
)

TEMPLATES = NAMES + NOTICES + CREATIVE_COMMONS + SPDX_TAGS
