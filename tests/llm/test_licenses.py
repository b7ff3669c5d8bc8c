"""Licence families that share most of their words."""

from __future__ import annotations

import pytest

from revstat.llm.licenses import train

NOTICES = {
    "Released under the Acme License.": None,
    "Released under the ISC License.": "ISC",
    "Licensed under the Eclipse Public License, version 2.0.": "Eclipse",
    "Licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "Licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Licensed under the GNU General Public License, version 3.": "GPL",
    "This project is not released under the MIT License.": None,
    "This project is released under the MIT License.": "MIT",
    "MIT License": "MIT",
    "We met at MIT and talked about a driving license.": None,
    "Licensed under the Mozilla Public License, version 2.0.": "MPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under the Initech License, Version 2.0.": None,
    "Use of this source code is governed by a BSD-style license.": "BSD",
    "Licensed under CC BY 4.0.": "Creative Commons",
    "": None,
}


@pytest.fixture(scope="module")
def model():
    return train([f"some plain words about house number {i} and its garden" for i in range(300)])


@pytest.mark.parametrize("text", NOTICES)
def test_families(model, text):
    found = model.classify(text)
    assert (found and found[0]) == NOTICES[text]
