"""Benchmark questions, licence notices and shard placement in made-up texts."""

from collections import Counter

from payledger.llm import decontamination, licences, sharding

QUESTION = "A train leaves the old station and travels 120 km in 3 hours. When Maria boards it, how fast does Maria travel?"


def test_questions_with_other_values(spark):
    texts = {
        1: f"Some text before. {QUESTION} Some text after.",
        2: "He asked: " + QUESTION.replace("120", "75.5").replace("3", "8").replace("Maria", "Igor").replace("km", "miles"),
        3: QUESTION.upper(),
        # The two mentions of one name became two names, so the values don't fit together.
        4: QUESTION.replace("120", "7").replace("When Maria", "When Igor").replace("does Maria", "does Ana"),
        5: "A train leaves the old station every day, and nobody knows why.", 6: None, 7: "", 8: "Why me",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, found string")
    bench = spark.createDataFrame([("q", QUESTION), ("q", QUESTION), ("short", "Why me"), ("none", None), (None, "x")], "item_id string, text string")
    index, = decontamination.benchmark_blocks(bench)
    found = {r.doc_id: [(f.item_id, f.same_words) for f in r.hits] for r in docs.select("doc_id", decontamination.leaks_of(spark, index).alias("hits")).collect()}
    assert found[1] == found[3] == [("q", True)] and found[2] == [("q", False)]
    assert found[8] == [("short", True)] and not any(found[i] for i in (5, 6, 7))
    assert {5, 6, 7} <= {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()}
    assert decontamination.without_leaks(docs, bench.where("false")).count() == len(texts)


def test_questions_without_spaces_and_short_ones():
    chinese = "小明有三个苹果。他又买了五个，现在一共有几个苹果？"
    thai = "แม่มีส้มกี่ผลในตะกร้าใบใหญ่"
    index = decontamination.TemplateIndex([("zh", chinese), ("th", thai), ("short", "What is rain?"), ("marks", "?!")])
    found = lambda text: [(f["item_id"], f["same_words"]) for f in index.search(text)]
    assert found(f"练习：{chinese}请回答。") == [("zh", True)]
    assert found(f"ถาม {thai} ครับ") == [("th", True)]
    assert found("Notes\nwhat is rain\nmore") == [("short", True)]
    assert not found("Tell me what is rain and what is snow.") and not found("小明有一个问题。") and not found("?!")


def test_long_text_of_questions_and_noise():
    index = decontamination.TemplateIndex([("q", QUESTION)])
    assert [f["item_id"] for f in index.search("noise and more of it " * 50_000 + QUESTION + " end" * 100_000)] == ["q"]


def test_one_value_can_not_stand_for_two():
    index = decontamination.TemplateIndex([("q", "we gave Ana ten red apples and then Ana gave them back to us all")])
    assert index.search("we gave Igor ten red apples and then Igor gave them back to us all")
    assert not index.search("we gave Igor ten red apples and then Olga gave them back to us all")


def test_questions_dense_in_numbers():
    index = decontamination.TemplateIndex([
        ("box", "A box is 12 cm by 8 cm by 5 cm. What is its volume in cm?"),
        ("mean", "What is the mean of these values: 3 5 8 13 21 34 55 89 144 233 377 610?"),
    ])
    found = lambda text: [(f["item_id"], f["coverage"]) for f in index.search(text)]
    assert found("A box is 30 cm by 7 cm by 9 cm. What is its volume in cm?") == [("box", 1.0)]
    assert found("Next. What is the mean of these values: 1 2 4 7 9 10 11 15 16 18 19 20?") == [("mean", 1.0)]
    # Numbers and units alone, or with few words between them, are no question.
    assert not found("Sizes: 30 cm by 7 cm by 9 cm, 20 cm by 6 cm by 4 cm, 1 2 4 7 9 10 11 15 16 18 19 20 21 22 23")


def test_names_that_open_sentences():
    apples = "Tom has 3 red apples. Tom buys 4 more apples. How many apples does Tom have now?"
    index = decontamination.TemplateIndex([("apples", apples), ("left", "Maria ate two of the ten pears. How many pears are left?")])
    found = lambda text: [(f["item_id"], f["coverage"], f["same_words"]) for f in index.search(text)]
    assert found(apples.replace("Tom", "Anna")) == [("apples", 1.0, False)]
    assert found("Today " + apples.replace("Tom", "Anna").replace("3", "5")) == [("apples", 1.0, False)]
    assert found("Igor ate two of the ten pears. How many pears are left?") == [("left", 1.0, False)]
    assert found(apples) == [("apples", 1.0, True)]
    assert not found("Anna has 3 red apples. Igor buys 4 more apples. How many apples does Olga have now?")


def test_patience_alignment():
    a, b = "the cat sat on the mat today".split(), "the big cat sat down on a mat today ok".split()
    pairs = licences.patience(a, b)
    assert [a[i] for i, _ in pairs] == [b[j] for _, j in pairs] == "the cat sat on mat today".split()
    assert licences.patience([], b) == licences.patience(a, []) == []


def test_licence_notices(spark):
    texts = {
        1: "Code.\nLicensed under the Apache License, Version 2.0.\nLicensed under the Apache License, Version 2.0.",
        2: "This work is licenced under the GNU General Public License, version 3.", 3: "Released under the MIT License.",
        4: "Licensed under CC BY-NC 4.0.", 5: "He has a license to drive under the public bridge.", 6: None, 7: "", 8: "license " * 50_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(f.licence, f.version) for f in r.found] for r in docs.select("doc_id", licences.licences_of().alias("found")).collect()}
    assert found == {1: [("Apache", "2.0")], 2: [("GPL", "3")], 3: [("MIT", None)], 4: [("CC-BY-NC", "4.0")], 5: [], 6: [], 7: [], 8: []}


def test_licences_of_like_wording():
    scanner = licences.NoticeScanner(licences.NOTICES)
    found = lambda text: [(f["licence"], f["version"]) for f in scanner.scan(text)]
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation, either version {} of the License, or any later version. ")
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    assert found(gnu.format("General", 2) + "Other files: " + gnu.format("General", 3)) == [("GPL", "2"), ("GPL", "3")]
    assert found(gnu.format("Lesser General", "2.1")) == [("LGPL", "2.1")]
    assert found(gnu.format("Affero General", 3)) == [("AGPL", "3")]
    for name, kinds in licences.CREATIVE_COMMONS.items():
        assert found(f"Licensed under {name.replace('CC-', 'CC ')} 4.0.") == [(name, "4.0")]
        for kind in kinds:
            assert found(commons.format(kind)) == [(name, "4.0")]
    assert found("Released under the ISC License. 2020") == [("ISC", None)]
    assert found(licences.NOTICES["BSD"][0] + ": 1. Redistributions of source code must retain the above") == [("BSD", None)]
    both = [("Apache", "2.0"), ("MIT", None)]
    assert found("Licensed under either the MIT License or the Apache License, Version 2.0, at your option.") == both
    assert found("Licensed under the Apache License, Version 2.0 or the MIT License.") == both
    assert found("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nCopyright (C) 2007 Free Software Foundation, Inc. <http://fsf.org/>") == [("GPL", "3")]
    assert found("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.") == [("GPL", "2")]
    assert found("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\nTERMS AND CONDITIONS FOR USE, "
                 "REPRODUCTION, AND DISTRIBUTION\n1. Definitions.") == [("Apache", "2.0")]
    assert found("Licensed under CC0 1.0.") == [("CC0", "1.0")]
    assert found("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                 "License v2.0 which accompanies this distribution") == [("EPL", "2.0")]


def test_shards_share_evenly_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    rows = spark.createDataFrame([(i % 50, "old", 1) for i in range(200)] + [(None, "old", 1)] * 2, "doc_id long, shard string, slot int")
    placed = sharding.place(rows, "doc_id", names).collect()
    assert len(placed) == 202 and len({(r.doc_id, r.shard) for r in placed}) == 51
