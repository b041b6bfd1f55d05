"""Tests for license detection. All notices are synthetic."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from stintlab.llm.license_rules import SIGNATURES

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0, but the map is CC BY": ["cc-by", "cc-by-nc-sa"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Released under the MIT License.": ["mit"],
    "Apache License, Version 2.0 or GPLv2": ["apache-2.0", "gpl-2.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Copyright (c) 2021 Nobody. Tous droits réservés.": ["copyright", "reserved"],
    "Er kam mit dem Apache server, a general public, cc: by_stander": ["cc-by"],
    "The general public has a driving license.": [],
}
BASE_LICENSES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES:
        pattern = re.compile(signature.pattern, re.ASCII)
        match = data.draw(st.from_regex(pattern, fullmatch=True))
        assert set(match.split()) & set(signature.keywords), signature
