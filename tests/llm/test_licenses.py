from petrolens.llm.licenses import NOTICES, license_notices


def test_every_notice_is_found_wherever_it_stands(spark, prose):
    rows = []
    for k, (name, notice) in enumerate(NOTICES):
        for before in (0, 3, 17, 64):
            rows.append((len(rows), f"{prose(before)} {notice.upper()}\n{prose(50)}", name))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id int, text string, license string")
    found = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert found == {(i, name) for i, _, name in rows}


def test_near_notices_and_odd_rows_match_nothing(spark, prose):
    texts = [None, "", "All rights", "licensed under the GNU General Public License, version 9", prose(3000), "rights all reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert license_notices(docs).count() == 0
    assert license_notices(docs.limit(0)).count() == 0
    assert license_notices(docs, notices=[("own", "version nine or newer")]).count() == 0


def test_repeated_rows_and_long_documents(spark, prose):
    text = prose(20000) + " All rights reserved."
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.license, r.contained) for r in license_notices(docs).collect()) == [
        (0, "all rights reserved", 1.0), (1, "all rights reserved", 1.0)]


def test_usual_declarations_are_found(spark, prose):
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as "
              "published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    wordings = [
        (header.format("", 3), "GPL-3.0"), (header.format("", 2), "GPL-2.0"), (header.format("Affero ", 3), "AGPL-3.0"),
        (header.format("Lesser ", 3), "LGPL"), ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", "GPL-3.0"),
        ("This project is licensed under the MIT License - see the LICENSE file.", "MIT"), ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("Text is available under the Creative Commons Attribution-ShareAlike License", "CC-BY-SA"),
        ("Distributed under the terms of the Apache License 2.0", "Apache-2.0"), ("Released under the 3-clause BSD license.", "BSD"),
    ]
    docs = spark.createDataFrame([(k, f"{prose(30)} {text} {prose(30)}") for k, (text, _) in enumerate(wordings)], "doc_id int, text string")
    assert sorted((r.doc_id, r.license) for r in license_notices(docs).collect()) == [(k, name) for k, (_, name) in enumerate(wordings)]
