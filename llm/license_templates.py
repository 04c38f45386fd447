"""Licence notices and texts as templates, by label.

``[...]`` may be missing, ``<name:n>`` stands for at most n words of any kind, and all
other words have to be there in this order.  Case and punctuation don't count.
"""

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <software:8> and associated
documentation files [(the "Software")], to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice [(including the next paragraph)] shall be included in all copies or substantial portions of the
Software. [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<holder:12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.]"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_NO_ENDORSEMENT = """
[3.] Neither the name of <holder:12> nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

TEMPLATES = [
    ("mit", "Released under the [terms of the] MIT License"),
    ("mit", "Licensed under the [terms of the] MIT License"),
    ("mit", MIT_TEXT),
    ("isc", ISC_TEXT),
    ("bsd-2-clause", BSD_TERMS),
    ("bsd-3-clause", BSD_TERMS + BSD_NO_ENDORSEMENT),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "under the [terms of the] GNU General Public License [as published by the Free Software Foundation;] "
                "[either] version 2"),
    ("gpl-3.0", "under the [terms of the] GNU General Public License [as published by the Free Software Foundation;] "
                "[either] version 3"),
    ("lgpl-2.1", "under the [terms of the] GNU Lesser General Public License [as published by the Free Software "
                 "Foundation;] [either] version 2.1"),
    ("lgpl-3.0", "under the [terms of the] GNU Lesser General Public License [as published by the Free Software "
                 "Foundation;] [either] version 3"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nd-4.0", "CC BY-ND 4.0"),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("cc-by-nd-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    ("cc-by-nc-sa-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    ("cc-by-nc-nd-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
    ("cc0-1.0", "Creative Commons CC0 1.0 Universal"),
]

# Names of licences: each place where one stands is reported, whatever surrounds it.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
