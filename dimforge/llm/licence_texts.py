"""Notices by which texts and source files commonly state their licence, by SPDX identifier.

Short notices stand here, whole licences in the folder ``full_licences``.  Wording that several
licences share names all of them."""

from __future__ import annotations

from pathlib import Path

FULL = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "full_licences").glob("*.txt"))}


def _affero(gpl: str) -> str:
    """The Affero licence: the GPL with another preamble and section 13, without the appendix."""
    gpl = " ".join(gpl.split())
    terms = gpl[gpl.index("TERMS AND CONDITIONS 0."):gpl.index("END OF TERMS AND CONDITIONS")]
    before, after = terms[:terms.index("13. Use with")], terms[terms.index("14. Revised"):]
    return f"{_AFFERO_PREAMBLE} {before} {_AFFERO_NETWORK} {after}".replace(
        "of the GNU General Public License from time", "of the GNU Affero General Public License from time").replace(
        "version of the GNU General Public License \"or any", "version of the GNU Affero General Public License \"or any").replace(
        "\"This License\" refers to version 3 of the GNU General", "\"This License\" refers to version 3 of the GNU Affero General")


_AFFERO_PREAMBLE = """GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007
The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
specifically designed to ensure cooperation with the community in the case of network server software.
The licenses for most software and other practical works are designed to take away your freedom to share
and change the works. By contrast, our General Public Licenses are intended to guarantee your freedom to
share and change all versions of a program--to make sure it remains free software for all its users."""
_AFFERO_NETWORK = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version
supports such interaction) an opportunity to receive the Corresponding Source of your version by providing
access to the Corresponding Source from a network server at no charge, through some standard or customary
means of facilitating copying of software."""

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
              "provided that the following conditions are met")
_BSD_TWO = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
            "notice, this list of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution. ")
_BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
              "or promote products derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED.")


def _gnu(subject: str, licence: str, version: str, mark: str) -> str:
    return (f"This {subject} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU "
            f"{licence} as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.")


NOTICES = [
    *FULL.items(),
    ("AGPL-3.0", _affero(FULL["GPL-3.0"])),
    ("AGPL-3.0", _gnu("program", "Affero General Public License", "3", ":")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                   "Unless required by applicable law or agreed to in writing, software distributed under "
                   "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
                   "ANY KIND, either express or implied."),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD_START),
    ("BSD-2-Clause", _BSD_START + _BSD_TWO + _BSD_END),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", _BSD_START + _BSD_TWO + _BSD_THIRD + _BSD_END),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD "
             "TO THIS SOFTWARE"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _gnu("program", "General Public License", "2", ";")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _gnu("program", "General Public License", "3", ":")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", _gnu("library", "Lesser General Public License", "2.1", ";")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", _gnu("program", "Lesser General Public License", "3", ":")),
    ("LGPL-3.0", _gnu("library", "Lesser General Public License", "3", ":")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
