"""License wording to look for, in the mark-up of ``license_scan``."""

# Phrases that name a license, by label.
LICENSE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# (label, wording) of notices and license texts.
LICENSE_TEMPLATES = [
    ("mit", "spdx license identifier mit"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("gpl", "spdx license identifier gpl {2} [only] [or later]"),
    ("apache-2.0", "apache license version 2 [0]"),
    ("lgpl", "lesser general public license [version {2}]"),
    ("agpl", "affero general public license [version {2}]"),
    ("gpl-2.0", "general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3.0", "general public license [as published by the free software foundation] [either] version 3"),
    ("mpl-2.0", "mozilla public license [v] [version] 2 [0]"),
    ("cc0", "creative commons zero"),
    ("cc-by", "licensed under [the] [a] [creative commons] cc by {2}"),
    ("cc-by-sa", "licensed under [the] [a] [creative commons] cc by sa [{2}]"),
    ("cc-by-nc", "licensed under [the] [a] [creative commons] cc by nc [{2}]"),
    ("public-domain", "dedicated to the public domain"),
    ("mit-text", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
        copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        {12} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc-text", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-text", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. [[3.] Neither the name of {12} nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.]"""),
    ("apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at {12} Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied."""),
]
