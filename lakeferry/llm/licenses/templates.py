"""Templates for the license notices that the scanner detects."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard text of a license notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps license name phrases to labels. These match anywhere in a text.
LICENSE_NAME_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _one_line_templates(label: str, *names: str) -> list[Template]:
    return [Template(label, f"Licensed under the {name}", (name,)) for name in names]


def _tag_templates(label: str, *identifiers: str) -> list[Template]:
    tags = (f"SPDX-License-Identifier: {identifier}" for identifier in identifiers)
    return [Template(label, tag, (tag,)) for tag in tags]


def _gnu_templates(label: str, name: str) -> list[Template]:
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    )
    return [
        Template(label, header, (name,)),
        *_one_line_templates(label, name),
        *_tag_templates(label, label),
    ]


def _creative_commons_templates(abbreviation: str, name: str) -> list[Template]:
    versions = ("2.0", "3.0", "4.0")
    prefixes = (f"CC {abbreviation}", f"Creative Commons {name}")
    names = (f"{prefix} {version}" for prefix in prefixes for version in versions)
    return _one_line_templates(f"cc-{abbreviation.lower()}", *names)


# The standard headers, opening sentences and short notices of common public licenses.
TEMPLATES = (
    *_gnu_templates("gpl", "GNU General Public License"),
    *_gnu_templates("lgpl", "GNU Lesser General Public License"),
    *_gnu_templates("agpl", "GNU Affero General Public License"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License",),
    ),
    *_one_line_templates("apache", "Apache License"),
    *_tag_templates("apache", "Apache-2.0"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "free of charge"),
    ),
    *_one_line_templates("mit", "MIT License"),
    *_tag_templates("mit", "MIT"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    *_one_line_templates("bsd", "BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    *_tag_templates("bsd", "BSD"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee", "is hereby granted"),
    ),
    *_one_line_templates("isc", "ISC License"),
    *_tag_templates("isc", "ISC"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License",),
    ),
    *_one_line_templates("mpl", "Mozilla Public License"),
    *_tag_templates("mpl", "MPL"),
    *_one_line_templates("epl", "Eclipse Public License"),
    *_tag_templates("epl", "EPL"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    *_one_line_templates("cc0", "CC0 1.0"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("proprietary", "All rights reserved.", ("all rights reserved",)),
)
