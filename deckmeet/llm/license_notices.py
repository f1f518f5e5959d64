"""Common notice phrases that identify a text's license."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A ``phrase`` that maps to a ``label``, allowing ``max_edits`` character insertions, deletions or substitutions.

    The words in ``intact`` must appear unedited in a match. They distinguish licenses whose names differ by no more
    than a typo, such as MIT and MPL, or versions 2 and 3.
    """

    label: str
    phrase: str
    max_edits: int = 0
    intact: str = ""


NOTICES = (
    Notice("mit", "under the MIT license", 2, "MIT"),
    Notice("mit", "SPDX-License-Identifier: MIT", 2, "MIT"),
    Notice(
        "mit",
        "permission is hereby granted, free of charge, to any person obtaining a copy",
        4,
    ),
    Notice("apache-2", "Apache License, Version 2", 2, "2"),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2", 2, "2"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "SPDX-License-Identifier: BSD", 2, "BSD"),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("gpl", "GNU General Public License", 2, "GNU"),
    Notice("gpl-2", "GNU General Public License, version 2", 3, "GNU 2"),
    Notice("gpl-3", "GNU General Public License, version 3", 3, "GNU 3"),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0", 3, "4"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Attribution-NoDerivatives", 2),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc0", "CC0 1.0 Universal", 1, "CC0"),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("all-rights-reserved", "alle Rechte vorbehalten", 2),
    Notice("all-rights-reserved", "tous droits réservés", 2),
    Notice("all-rights-reserved", "todos los derechos reservados", 2),
)
