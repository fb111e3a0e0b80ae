"""Paragraphs of common licences and notices: label, then for each paragraph the phrase that must
stand in it word for word, and its whole text."""

from __future__ import annotations

PARAGRAPHS = {
    "mit": [
        (
            "hereby granted free of charge",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
            and associated documentation files (the "Software"), to deal in the Software without restriction,
            including without limitation the rights to use, copy, modify, merge, publish, distribute,
            sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
            furnished to do so, subject to the following conditions:""",
        ),
        (
            "shall be included in all copies or substantial portions",
            """The above copyright notice and this permission notice shall be included in all copies or
            substantial portions of the Software.""",
        ),
        (
            "fitness for a particular purpose and noninfringement",
            """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
            NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
            NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
            OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
            CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        ),
    ],
    "bsd": [
        (
            "source and binary forms",
            """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met:""",
        ),
        (
            "source code must retain the above copyright notice",
            """Redistributions of source code must retain the above copyright notice, this list of conditions
            and the following disclaimer.""",
        ),
        (
            "binary form must reproduce the above copyright notice",
            """Redistributions in binary form must reproduce the above copyright notice, this list of conditions
            and the following disclaimer in the documentation and/or other materials provided with the
            distribution.""",
        ),
        (
            "endorse or promote products derived from this software",
            """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
            or promote products derived from this software without specific prior written permission.""",
        ),
        (
            "copyright holders and contributors as is",
            """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
            IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
            FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
        ),
    ],
    "isc": [
        (
            "copy modify and or distribute this software",
            """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
            fee is hereby granted, provided that the above copyright notice and this permission notice appear
            in all copies.""",
        ),
        (
            "the author disclaims all warranties",
            """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
            SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
        ),
    ],
    "apache-2.0": [
        (
            "except in compliance with the license",
            """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
            in compliance with the License. You may obtain a copy of the License at""",
        ),
    ],
    "gpl": [
        (
            "redistribute it and or modify it under the terms of the gnu general public license",
            """This program is free software: you can redistribute it and/or modify it under the terms of the
            GNU General Public License as published by the Free Software Foundation""",
        ),
    ],
    "mpl-2.0": [
        (
            "subject to the terms of the mozilla public license",
            """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
            the MPL was not distributed with this file, You can obtain one at""",
        ),
    ],
    "unlicense": [
        (
            "free and unencumbered software",
            "This is free and unencumbered software released into the public domain.",
        ),
        (
            "compile sell or distribute this software",
            """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
            in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
            any means.""",
        ),
    ],
}
