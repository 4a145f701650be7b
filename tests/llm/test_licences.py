"""Licence texts are found in spite of case, punctuation, spelling and copyright lines. Texts are made up, but for the MIT licence."""

from sudsworks.llm.licences import document_licences, find_licences


def test_canonical_texts_match(spark):
    known = spark.createDataFrame([("A", "Free licence: use it, share it."), ("B", "Ask first!"), ("none", "...")], "licence string, text string")
    docs = [(1, "Copyright 2020 Someone\nFREE LICENSE - use it;\nshare it"), (2, "prose\n ask   first \nmore"), (3, None), (4, ""), (5, "prose"), (5, "prose")]
    got = {r.id: (r.licence, r.licences) for r in find_licences(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()}
    assert got == {1: ("A", ["A"]), 2: (None, ["B"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_line_breaks_and_repeats_do_not_matter(spark):
    known = spark.createDataFrame([("A", "You may sub-license it.\nNo warranty.")], "licence string, text string")
    docs = [(1, "you may sub\nlicence it no\n\nwarranty"), (2, "x\n" * 5000 + "You may sublicense it. No warranty."), (2, "other text"), (None, "© Someone\nYou may sublicense it. No warranty.")]
    got = sorted((r.id or 0, r.licence, r.licences) for r in find_licences(spark.createDataFrame(docs, "doc_id long, text string"), known).collect() if r.licences)
    assert got == [(0, "A", ["A"]), (1, "A", ["A"]), (2, None, ["A"])]
    assert find_licences(spark.createDataFrame([], "doc_id long, text string"), known).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_full_texts_are_known_alone_and_in_longer_documents(spark, tmp_path):
    header = "#!/bin/sh\n# Copyright (c) 2020 Someone\n" + "\n".join(f"# {line}" for line in MIT.split("\n")) + "\necho done"
    docs = [(1, f"MIT License\n\nCopyright (c) 2020 Someone\n\n{MIT}\n"), (2, header), (3, MIT[:-40])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.licence, r.licences) for r in document_licences(spark, str(tmp_path)).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, [])}
