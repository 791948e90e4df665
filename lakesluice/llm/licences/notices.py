"""Standard notice templates for each licence family."""

UNKNOWN = "unknown"

# Maps each family to its unversioned SPDX identifiers and its common names.
_LICENCE_NAMES = {
    "MIT": (["MIT"], ["the MIT License", "the Expat License"]),
    "Apache": (
        ["Apache"],
        ["the Apache License", "the Apache Software License", "Apache 2.0"],
    ),
    "GPL": (
        ["GPL"],
        ["the GNU General Public License", "the GNU GPL", "the GPL", "GPLv2", "GPLv3"],
    ),
    "LGPL": (
        ["LGPL"],
        ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    ),
    "AGPL": (
        ["AGPL"],
        ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    ),
    "BSD": (
        ["BSD"],
        ["the BSD License", "the BSD 3-Clause License", "a BSD-style license"],
    ),
    "MPL": (["MPL"], ["the Mozilla Public License", "the MPL"]),
    "EPL": (["EPL"], ["the Eclipse Public License", "the EPL"]),
    "ISC": (["ISC"], ["the ISC License"]),
    "CC-BY": (["CC-BY"], ["CC BY", "a Creative Commons Attribution"]),
    "CC-BY-SA": (
        ["CC-BY-SA"],
        ["CC BY-SA", "a Creative Commons Attribution-ShareAlike"],
    ),
    "CC-BY-ND": (
        ["CC-BY-ND"],
        ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives"],
    ),
    "CC-BY-NC": (
        ["CC-BY-NC", "CC-BY-NC-SA", "CC-BY-NC-ND"],
        [
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "a Creative Commons Attribution-NonCommercial",
        ],
    ),
    "public-domain": (["CC0", "Unlicense"], ["CC0", "the Unlicense"]),
}

# Notice phrases with a placeholder for the licence name.
NOTICE_PHRASES = (
    "Licensed under {}",
    "Released under {}",
    "Available under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
)

# Excerpts from the licence texts and their standard file headers.
_STANDARD_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License"
    ],
    **{
        family: [
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {qualifier}General Public License as published by the Free Software Foundation"
        ]
        for family, qualifier in {
            "GPL": "",
            "LGPL": "Lesser ",
            "AGPL": "Affero ",
        }.items()
    },
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the default (family, text) templates used for training and confirming findings."""
    templates = [
        (family, text) for family, texts in _STANDARD_TEXTS.items() for text in texts
    ]
    for family, (identifiers, names) in _LICENCE_NAMES.items():
        templates += [
            (family, f"SPDX-License-Identifier: {spdx}") for spdx in identifiers
        ]
        templates += [
            (family, phrase.format(name)) for phrase in NOTICE_PHRASES for name in names
        ]
    return templates
