"""Licence notice templates for each licence family, and the boilerplate that surrounds them in real files."""

from dataclasses import dataclass

UNKNOWN = "unknown"

# Template placeholders for the start of a line, the end of a line, and any version number.
LINE_START, LINE_END, VERSION = "^", "$", "#"


@dataclass(frozen=True)
class Template:
    """A notice pattern that identifies a licence ``family``, ignoring case, punctuation and version numbers.

    For a pattern that identifies a full licence text, ``cites`` lists the families that the text only mentions.
    A ``weak`` pattern applies only if the document has no other notice. For example, "All rights reserved" often
    precedes a licence grant.
    """

    family: str
    text: str
    cites: tuple[str, ...] = ()
    weak: bool = False


# Common licence names by family.
NAMES = {
    "apache": ("Apache License", "Apache Software License", "Apache"),
    "mit": ("MIT License", "Expat License", "MIT"),
    "bsd": (
        "BSD License",
        "BSD Clause License",
        "BSD-style License",
        "Clause BSD License",
        "BSD Clause",
        "BSD",
    ),
    "isc": ("ISC License", "ISC"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
    ),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "mpl": ("Mozilla Public License", "MPL"),
    "cc-by": (
        "CC BY",
        "Creative Commons Attribution License",
        "Creative Commons Attribution International",
    ),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "public-domain": ("CC0", "Unlicense"),
}

# Names with other meanings: "under the MIT" or a line reading "Apache 2" is not enough to identify a licence.
AMBIGUOUS_NAMES = frozenset({"Apache", "MIT", "BSD", "ISC"})

# Strong formats apply to any name. Plain formats and title formats (a name on its own line) need an unambiguous name.
STRONG_NOTICE_FORMATS = (
    "licensed under {}",
    "released under {}",
    "SPDX-License-Identifier: {}",
    "^ License: {}",
)
PLAIN_NOTICE_FORMATS = (
    "under the {}",
    "under a {}",
    "available under {}",
    "under the terms of the {}",
    "subject to the {}",
)
TITLE_FORMATS = ("^ {} $", "^ The {} $", "^ {} #")

_GNU_FAMILIES = ("gpl", "lgpl", "agpl")

# Sentences and titles from the standard licence texts.
SENTENCE_TEMPLATES = (
    Template("apache", "www.apache.org/licenses/LICENSE"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    Template("gpl", "GNU General Public License, June", _GNU_FAMILIES),
    Template("gpl", "GNU General Public License, February", _GNU_FAMILIES),
    Template("lgpl", "GNU Lesser General Public License, June", _GNU_FAMILIES),
    Template("lgpl", "GNU Lesser General Public License, February", _GNU_FAMILIES),
    Template("lgpl", "GNU Library General Public License, June", _GNU_FAMILIES),
    Template("agpl", "GNU Affero General Public License, November", _GNU_FAMILIES),
    Template("mpl", "If a copy of the MPL was not distributed with this file"),
    Template("mpl", "^ Mozilla Public License #", _GNU_FAMILIES),
    Template("mpl", "^ Mozilla Public License $", _GNU_FAMILIES),
    Template(
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("public-domain", "is dedicated to the public domain"),
    Template("proprietary", "All rights reserved", weak=True),
    Template("proprietary", "Proprietary and confidential"),
    Template("proprietary", "Unauthorized copying is strictly prohibited"),
)

# Licences outside the supported families, which must be classified as unknown.
OTHER_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Database License",
    "GNU Free Documentation License",
    "commercial license",
    "agreement",
)

# Boilerplate that precedes or follows a notice in the same paragraph, regardless of family.
NOTICE_PREFIXES = (
    "This work is",
    "The contents of this file are",
    "This program is free software: you can redistribute it and/or modify it",
    "This Source Code Form is",
    "Copyright (c) 2019 The Authors.",
    "Unless otherwise noted, text and images are",
)
NOTICE_SUFFIXES = (
    "You may not use this file except in compliance with the License.",
    "See the LICENSE file in the project root for details.",
    "as published by the Free Software Foundation, either version 2 of the License, or any later version.",
    "provided that the following conditions are met:",
    "to deal in the Software without restriction, including the rights to use, copy, modify and distribute it",
    "It is distributed in the hope that it will be useful, but without any warranty.",
)

# Text that shares vocabulary with licence notices but does not grant a licence.
HARD_NEGATIVES = (
    "she renewed her driver's license",
    "the film was released in 2004 under a new title",
    "researchers at MIT published the work in June",
    "er kam mit dem Zug",
    "an Apache helicopter",
    "configure the Apache web server",
    "the general public was not informed until February",
    "human rights are protected under the law",
    "all seats are reserved for November",
    "the House of Commons",
    "a creative approach to attribution",
    "this version is available free of charge",
    "GNU tools run on BSD systems",
    "Mozilla released version 3.0 of its browser",
    "register a domain for the public library",
    "permission to use the software was granted",
    "copying the source file is prohibited by the terms",
    "please cc me by Friday",
)

# Stop words. N-grams made up entirely of these are excluded from the features.
COMMON_WORDS = frozenset(
    """a all an and any are as at be but by can for from her if in into is it its may me not of on or she that the this
    to was will with you""".split()
)


def notice_templates() -> list[Template]:
    """Return all known licence notice templates."""
    name_templates = [
        Template(family, fmt.format(name))
        for family, names in NAMES.items()
        for name in names
        for fmt in STRONG_NOTICE_FORMATS
        + (() if name in AMBIGUOUS_NAMES else PLAIN_NOTICE_FORMATS + TITLE_FORMATS)
    ]
    return [*SENTENCE_TEMPLATES, *name_templates]


def negative_wordings() -> list[str]:
    """Return negative examples that do not belong to any supported licence family."""
    formats = STRONG_NOTICE_FORMATS + PLAIN_NOTICE_FORMATS + TITLE_FORMATS
    return [
        *(fmt.format(name) for name in (*OTHER_NAMES, "") for fmt in formats),
        *HARD_NEGATIVES,
        *NOTICE_PREFIXES,
        *NOTICE_SUFFIXES,
    ]
