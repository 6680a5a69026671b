"""Licence names, standard notices and synthetic training paragraphs generated from them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common names for each licence family.
LICENCE_NAMES = {
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "MIT": ("MIT License", "MIT-style license", "Expat License"),
    "ISC": ("ISC License",),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Excerpts from the licence texts and their standard notices.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    **{
        family: (
            "free software: you can redistribute it and/or modify it under the terms of the "
            f"{LICENCE_NAMES[family][0]} as published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "released into the public domain",
        "This work is in the public domain",
    ),
    PROPRIETARY: (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Licence grant statements, with a placeholder for the licence name.
_GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under a {} International License.",
    "This project is licensed under the terms of the {}.",
    "Released under the {}.",
    "Distributed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{}",
)
_VERSIONS = ("", "", "", " 3.0", " 4.0", ", Version 2.0", ", version 3", " v2 or later")
# Sentences that share vocabulary with notices but do not grant a licence.
_HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache web server was released in version 2.0.",
    "You need a license to fish, and the general public may apply for one.",
    "The gnu is an antelope that lives under the open sky.",
    "All seats are reserved, and human rights belong to all.",
    "Please cc the creative team by Monday; attribution of the quote is unclear.",
    "The eclipse drew a large public to the commons.",
    "Mozilla makes a browser that also runs on BSD.",
    "The domain was opened to the public free of charge.",
    "Permission is granted to park here, provided that the conditions are met.",
    "The software is distributed in source and binary packages.",
)


def build_templates() -> dict[str, list[str]]:
    """Return the templates used to confirm each family, in both spellings of "licence"."""
    texts_by_family = {
        family: LICENCE_NAMES.get(family, ()) + NOTICES.get(family, ())
        for family in sorted(LICENCE_NAMES | NOTICES)
    }
    return {
        family: sorted({*texts, *map(_to_british_spelling, texts)})
        for family, texts in texts_by_family.items()
    }


def generate_labelled_paragraphs(
    prose: Sequence[str], per_family: int = 300, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (paragraph, family) pairs, with some notices prefixed by non-licence `prose`.

    The prose itself, its fragments, hard negatives and grants of fictitious licences are labelled
    `UNKNOWN`.
    """
    rng = random.Random(seed)
    prose = [*prose, *_HARD_NEGATIVES]

    def generate_grant(name: str) -> str:
        return rng.choice(_GRANT_TEMPLATES).format(name + rng.choice(_VERSIONS))

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12:
            words = [
                word for word in words if rng.random() > 0.03 or not word.islower()
            ]
        text = (
            _to_british_spelling(" ".join(words))
            if rng.random() < 0.2
            else " ".join(words)
        )
        return f"{rng.choice(prose)} {text}" if rng.random() < 0.3 else text

    for family in build_templates():
        for _ in range(per_family):
            use_excerpt = (
                family not in LICENCE_NAMES or family in NOTICES and rng.random() < 0.35
            )
            text = (
                rng.choice(NOTICES[family])
                if use_excerpt
                else generate_grant(rng.choice(LICENCE_NAMES[family]))
            )
            if rng.random() < 0.2:
                text = f"Copyright (c) {rng.randint(1990, 2030)}. All rights reserved. {text}"
            yield augment(text), family
    for _ in range(2 * per_family):
        qualifier = rng.choice(("", "Public", "Software"))
        yield augment(
            generate_grant(f"Name{rng.getrandbits(32)} {qualifier} License")
        ), UNKNOWN
        yield augment(rng.choice(_HARD_NEGATIVES)), UNKNOWN
    for text in prose:
        yield text, UNKNOWN
        yield " ".join(text.split()[: rng.randint(1, 4)]), UNKNOWN


def _to_british_spelling(text: str) -> str:
    return re.sub(r"(?<=[Ll]icen)se\b", "ce", text)
