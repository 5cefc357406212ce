"""Licence notice texts used to train the licence classifier and as references for its matches."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons_names(*codes: str) -> list[str]:
    names = [f"a Creative Commons {_CREATIVE_COMMONS[code]} License" for code in codes]
    return [*names, *(f"CC {code} 4.0" for code in codes)]


# Licence names commonly used in notices, keyed by licence family.
LICENCE_NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "Apache": ["the Apache License, Version 2.0", "Apache-2.0"],
    "BSD": ["the BSD 3-Clause License", "BSD-2-Clause", "a BSD-style license"],
    "MPL": ["the Mozilla Public License, v. 2.0", "MPL-2.0"],
    "GPL": [
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "the GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL",
        "LGPL-3.0",
    ],
    "AGPL": [
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPL-3.0",
    ],
    "GFDL": ["the GNU Free Documentation License, Version 1.3", "GFDL-1.3"],
    "CC-BY": _creative_commons_names("BY"),
    "CC-BY-SA": _creative_commons_names("BY-SA"),
    "CC-BY-ND": _creative_commons_names("BY-ND"),
    "CC-BY-NC": _creative_commons_names("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "public domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
}

# Common licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The text is available under {}.",
    "SPDX-License-Identifier: {}",
]

# The opening words of standard licence texts and notices.
STANDARD_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {variant}General Public License as published by the Free Software "
            "Foundation"
        ]
        for family, variant in {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}.items()
    },
    "public domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) 2020. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
}

# Synthetic examples that share vocabulary with licence notices but grant no known licence.
HARD_NEGATIVES = [
    "She studied at MIT and later got her driving license.",
    "The Apache web server is available in version 2.",
    "The prisoner was released under the terms of the amnesty.",
    "The bar is licensed under the local liquor act.",
    "Licensed under the Example Community License, version 1.",
    "This work is licensed under a separate agreement.",
    "SPDX-License-Identifier: LicenseRef-Example",
    "The general public was not informed of the work.",
    "All seats are reserved, and human rights apply to all.",
    "The public can register a domain free of charge.",
    "Please send the file to me and cc the creative team by Monday.",
    "The gnu is an antelope, and BSD is a family of operating systems.",
    "Mozilla distributed a new version of its software.",
    "The text is available under the heading below.",
]


def templates() -> list[tuple[str, str]]:
    """Return all known licence notices as ``(family, text)`` pairs."""
    grant_notices = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in GRANT_TEMPLATES
    ]
    return grant_notices + [
        (family, text) for family, texts in STANDARD_TEXTS.items() for text in texts
    ]
