from sluice.llm import licenses


def test_notices_by_ordered_sentences(spark):
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
              "in compliance with the License.")
    rows = [(1, f"Some text. {apache} More."), (2, "licensed UNDER the apache license - version 2.0.\nReleased under the MIT License."),
            (3, None), (4, ""), (5, "you may not use this file except in compliance with the License."),
            (6, "Released under the MIT License.\nReleased under the MIT License."), (6, "This is not a license.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = {tuple(r) for r in licenses.license_notices(frame).collect()}
    assert got == {(1, "Apache-2.0", 1, 2, 2), (2, "Apache-2.0", 0, 0, 1), (2, "MIT", 1, 1, 1),
                   (6, "MIT", 0, 0, 1), (6, "MIT", 1, 1, 1)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""


def found(spark, texts, **rules):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {tuple(r) for r in licenses.license_notices(frame, **rules).collect()}


def test_wrapped_notices(spark):
    """The licences' own wording around made-up lines: wrapped, in comments, and below lines without a full stop."""
    comment = "".join(f" *{' ' * 90}{line}\n" for line in MIT.splitlines())
    assert found(spark, [f"MIT License\n\nCopyright (c) Someone\n\n{MIT}", f"/*\n{comment} */", f"A title\n{GPL}", BSD,
                         "Copyright Someone\nReleased under the MIT License\nReleased under the MIT License\nmore"]) == {
        (0, "MIT", 2, 3, 2), (1, "MIT", 0, 1, 2), (2, "GPL-3.0", 1, 2, 2), (3, "BSD", 0, 0, 1),
        (4, "MIT", 1, 1, 1), (4, "MIT", 2, 2, 1)}


def test_own_rules_need_no_common_words(spark):
    assert found(spark, ["Hello. Do as you\nplease with this. Bye."], rules={"Own": [["Do as you please with this."]]}) == {
        (0, "Own", 1, 1, 1)}


def test_long_rows_of_dots_take_no_time(spark):
    """A made-up table of contents with dot leaders, and an empty table."""
    import time

    text = ". " * 100_000 + "\nReleased under the MIT License."
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    licenses.license_notices(frame.where("doc_id = 2")).collect()
    start = time.time()
    assert [r.license for r in licenses.license_notices(frame).collect()] == ["MIT"]
    assert time.time() - start < 20
    assert licenses.license_notices(frame.where("doc_id = 2")).count() == 0
