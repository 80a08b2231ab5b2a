"""Default phrases and notice templates for the licence scan."""

from collections.abc import Iterator

# Maps licence names, matched as consecutive words, to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# SPDX identifier prefixes, which are also used as licence labels.
_SPDX_FAMILIES = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "epl",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

# Creative Commons licence conditions, their valid combinations, and licence name suffixes.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_COMBINATIONS = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
_CC_SUFFIXES = ("1.0", "2.0", "2.5", "3.0", "4.0", "License", "Licence")


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    """Yield templates for each licence's short and long name, adding suffixes if it is a prefix of another."""
    for code in _CC_COMBINATIONS:
        long_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        suffixes = (
            _CC_SUFFIXES
            if any(other.startswith(f"{code}-") for other in _CC_COMBINATIONS)
            else [""]
        )
        for name in (f"CC {code.upper()}", f"Creative Commons {long_name}"):
            yield from ((f"cc-{code}", f"{name} {suffix}") for suffix in suffixes)


# (label, text) pairs for the standard short notices and distinctive sentences of widely used licences.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    *_creative_commons_templates(),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "under the terms of the Eclipse Public License"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_FAMILIES),
)
