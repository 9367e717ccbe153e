"""Licences that differ in a word are told apart, and unlisted ones get no name rather than a wrong one."""

from __future__ import annotations

import pytest

from tidemark.llm.license_scan import scan_licenses

NOTICES = {
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
    "Licensed under CC BY 4.0": "CC-BY-4.0",
    "Licensed under CC BY 3.0": None,
    "This work is marked with CC0 1.0 Universal": "CC0-1.0",
    "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at": "EPL-2.0",
    "This program is made available under the terms of the Eclipse Public License 1.0": None,
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed": "MPL-2.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "ISC",
    "Copyright 2020 Example Authors. Licensed under the Apache License, Version 2.0. See LICENSE for details.": "Apache-2.0",
    "/*! example v1.2.3 | (c) 2020 Example Authors | MIT License */": "MIT",
    "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
    "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "SPDX-License-Identifier: Zlib": None,
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice": "BSD",
}


@pytest.fixture(scope="module")
def found(spark) -> dict:
    prose = [(f"prose/{i}.txt", f"The committee met on day {i} and talked about the permission to use the hall.") for i in range(50)]
    notices = [(f"src/{i}.c", f"int a;\n{notice}\nint b;") for i, notice in enumerate(NOTICES)]
    return {r.path: r.license for r in scan_licenses(spark.createDataFrame(prose + notices, "path string, text string")).collect()}


@pytest.mark.parametrize("i", range(len(NOTICES)), ids=lambda i: str(list(NOTICES.values())[i]))
def test_notice(found, i):
    assert found[f"src/{i}.c"] == list(NOTICES.values())[i]


def test_prose_has_no_license(found):
    assert {found[path] for path in found if path.startswith("prose")} == {None}
