"""Default phrases and templates for the license scanner."""

from __future__ import annotations

# License names that label a document wherever they appear as a consecutive word sequence.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _short_name_phrases(*names: str) -> list[str]:
    prefixes = (
        "GNU",
        "under",
        "under a",
        "under the",
        "terms of the",
        "License:",
        "SPDX-License-Identifier:",
    )
    return [f"{prefix} {name}" for name in names for prefix in prefixes]


# Distinctive sentences from the public texts and standard notices of common licenses.
# Notices of related licenses differ by only a word or two, so they use excerpts short enough to require a full match.
LICENSE_TEMPLATES = {
    "agpl": (
        "under the GNU Affero General Public License",
        "Affero General Public",
        "Affero GPL",
        *_short_name_phrases("AGPL", "AGPLv3"),
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer",
    ),
    "cc-by": (
        "licensed under a Creative Commons Attribution License",
        *(
            f"Creative Commons Attribution {suffix}"
            for suffix in ("License", "Licence", "1.0", "2.0", "2.5", "3.0", "4.0")
        ),
        "Creative Commons Attribution (CC BY)",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution Non-Commercial",
        "CC BY-NC",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-No Derivatives",
        "Attribution-No Derivative Works",
        "CC BY-ND",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
        "CC BY-SA",
    ),
    "cc0": (
        "CC0 1.0 Universal Public Domain Dedication",
        "To the extent possible under law, has waived all copyright and related or neighboring rights to this work",
        "Creative Commons Zero",
        "Creative Commons CC0",
        "CC0 1.0",
        *_short_name_phrases("CC0"),
    ),
    "gpl": (
        "licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        *_short_name_phrases("GPL", "GPLv2", "GPLv3"),
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "lgpl": (
        "under the GNU Lesser General Public License",
        "Lesser General Public",
        "Library General Public",
        "GNU Lesser GPL",
        *_short_name_phrases("LGPL", "LGPLv2", "LGPLv3"),
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
        *_short_name_phrases("MPL"),
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
