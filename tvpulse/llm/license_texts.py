"""Wordings by which texts state a license: full texts, standard headers and short forms.

A name begins with the license's SPDX identifier where it has one; what follows
in brackets tells the wording. Full texts are in the folder ``licenses``.
"""

from __future__ import annotations

from importlib.resources import files

_GNU = {
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_SHORT = {
    "MIT": ["MIT License", "MIT licensed"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD": ["BSD License", "BSD-style license"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "MPL": ["Mozilla Public License"],
    "CC0-1.0": ["CC0 1.0"],
}
#: Full texts that close relatives without a text of their own resemble, and what a copy with changes is called.
SIMILAR_TEXTS = {"GPL-3.0 (text)": "GPL-3.0 or AGPL-3.0 (text)", "CC-BY-SA-4.0 (text)": "CC-BY-SA-4.0 or CC-BY-4.0 (text)"}
#: Names that are no SPDX identifiers.
_GENERAL = {"All rights reserved", "AGPL", "BSD", "GPL", "LGPL", "MPL"}


def notices() -> dict[str, str]:
    """All wordings by name."""
    out = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
        "MIT": "Released under the MIT License.",
        "All rights reserved": "All rights reserved.",
        "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "BSD (grant)": "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Apache-2.0 (header)": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "MPL-2.0 (header)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    }
    for short, (name, versions) in _GNU.items():
        for version in versions:
            spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            terms = f"under the terms of the {name} as published by the Free Software Foundation"
            out[spdx] = f"This work is licensed under the {name}, version {version}."
            out[f"{spdx} (terms)"] = f"{terms}, version {version} of the License"
            out[f"{spdx} (header)"] = (
                f"This program is free software: you can redistribute it and/or modify it {terms}, "
                f"either version {version} of the License, or (at your option) any later version."
            )
            for form in (f"{name}, version {version}", f"{name} v{version}", f"GNU {short} version {version}", f"GNU {short} v{version}", f"{short} version {version}", f"{short} v{version}", f"under the {short}v{version}"):
                out[f"{spdx} ({form})"] = form
        for form in (name, f"GNU {short}", f"under the {short}"):
            out[f"{short} ({form})"] = form
    for short, name in _CREATIVE_COMMONS.items():
        for version, place in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            spdx = f"CC-{short}-{version}"
            out[spdx] = f"Licensed under CC {short} {version}."
            out[f"{spdx} (work)"] = f"This work is licensed under a Creative Commons {name} {version} {place} License."
            for form in (f"CC {short} {version}", f"Creative Commons {name} {version}"):
                out[f"{spdx} ({form})"] = form
    for spdx, forms in _SHORT.items():
        out |= {f"{spdx} ({form})": form for form in forms}
    for file in sorted(files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        out[f"{file.name.removesuffix('.txt')} (text)"] = file.read_text(encoding="utf-8")
    for spdx in sorted({name.split(" (")[0] for name in out} - _GENERAL):
        for form in (spdx, f"{spdx}-only", f"{spdx}-or-later") if "GPL" in spdx else (spdx,):
            out[f"{spdx} (tag {form})"] = f"SPDX-License-Identifier: {form}"
    return out
