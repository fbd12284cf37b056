"""Wording of licence notices, by SPDX identifier: the statements that authors put into files
and pages, and the names that short statements use. ``BSD`` stands for wordings that don't
say which of the BSD licences is meant."""


def gnu_grant(name: str, version: str, work: str = "program") -> str:
    """The statement by which authors put a work under a GNU licence."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met:")
BSD_CLAUSES = (" Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
               "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
               "the following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_THIRD_CLAUSE = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                    "products derived from this software without specific prior written permission.")

NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [BSD_OPENING],
    "BSD-2-Clause": [BSD_OPENING + BSD_CLAUSES],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", BSD_OPENING + BSD_CLAUSES + BSD_THIRD_CLAUSE],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", gnu_grant("General Public License", "3"),
                "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", gnu_grant("General Public License", "2"),
                "GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 gnu_grant("Lesser General Public License", "3", "library"), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": [gnu_grant("Lesser General Public License", "2.1", "library"), "GNU Lesser General Public License Version 2.1, February 1999"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 gnu_grant("Affero General Public License", "3"), "GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: What a work is said to be "under", without "the", "terms of", "version" and the like.
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache 2.0", "Apache-2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "GPL-3.0": ["GNU General Public License 3", "GPL 3", "GPLv3", "GPL-3.0"],
    "GPL-2.0": ["GNU General Public License 2", "GPL 2", "GPLv2", "GPL-2.0"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "LGPL 3", "LGPLv3", "LGPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1", "LGPL 2.1", "LGPLv2.1", "LGPL-2.1"],
    "AGPL-3.0": ["GNU Affero General Public License 3", "AGPL 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0", "EPL-2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-3.0": ["CC BY 3.0", "CC-BY 3.0", "CC-BY-3.0", "Creative Commons Attribution 3.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "CC-BY-SA 3.0", "CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "CC-BY-ND 4.0", "CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC0-1.0": ["CC0", "CC0-1.0", "Creative Commons Zero"],
    "Unlicense": ["the Unlicense"],
}
