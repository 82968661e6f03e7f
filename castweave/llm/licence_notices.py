"""Reference licence notices, used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

# Generic notice sentences with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "This project is available under the {}; see the LICENSE file for details.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Common names and identifiers for each licence family.
LICENCE_NAMES = {
    "mit": ("MIT License", "MIT", "Expat License"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "agpl": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
    ),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "CC BY-NC",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "public-domain": ("CC0 1.0 Universal Public Domain Dedication", "CC0", "Unlicense"),
    "proprietary": ("proprietary license",),
}

# Characteristic sentences from the public licence texts and their standard notices.
LICENCE_PASSAGES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "apache": (
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Licences outside the families above, used to train and calibrate the `unknown` class.
OTHER_LICENCE_NAMES = (
    "Academic Free License, Version 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License",
    "CDDL-1.0",
    "Common Public License",
    "Eclipse Public License, version 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public License",
    "GNU Free Documentation License",
    "ISC License",
    "Open Database License",
    "Open Font License",
    "Open Government Licence",
    "Server Side Public License",
    "Zlib",
)


def templates() -> dict[str, list[str]]:
    """Return all known notices, keyed by licence family."""
    return {
        family: [
            *(template.format(name) for name in names for template in NOTICE_TEMPLATES),
            *LICENCE_PASSAGES.get(family, ()),
        ]
        for family, names in LICENCE_NAMES.items()
    }
