"""The text operators against plain models on small tables. All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfline.llm import decontamination, language, licences, mixing, pseudonyms, quality_classifier, quality_rules, sharding, url_lists
from shelfline.llm.components import connect
from shelfline.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, source string, n int"
ODD = [(900, None, "a", 1), (901, "", None, 1), (902, " \n\t ", "a", None), (903, "one", "b", 2), (903, "one", "b", 2), (None, "é ü", "b", 2),
       (904, "long " * 60_000 + "x" * 700_000, "a", 3)]


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts over few words, with edited copies, so that repeats and near duplicates abound."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["The", "the", "ÉT", "a#b", "x|y"]
    out = []
    for i in range(120):
        if i % 3 and out:
            text = rng.choice(out)[1].split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
        else:
            text = [rng.choice(vocabulary) + ("\n" if rng.random() < 0.1 else "") for _ in range(rng.choice([2, 4, 30, 90]))]
        out.append((i, " ".join(text), f"s{i % 4}", i))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, rows, none):
    sets, root = {}, {}
    for i, text, *_ in rows:
        w = words_of(lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
        root[i] = i
    for a, b in combinations([i for i in sets if i is not None and sets[i]], 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id) for r in got)
    assert near_duplicates(none).count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100 + (i * 7 + 3) % 50) for i in range(50)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, connect(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()))
    assert all(got[i] == 0 for i in range(1, 41))
    assert all(got.get(b, b) == got.get(a, a) for a, b in links)


def test_partition_is_minimax():
    rng = random.Random(3)
    for _ in range(200):
        sizes, shards = [rng.randrange(0, 9) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes)), strict=True))
                   for cut in ([c for c in combinations_with_repeats(len(sizes), shards - 1)]))
        cuts = sharding.cut_points(sizes, shards)
        assert len(cuts) == shards - 1 and cuts == sorted(cuts)
        assert max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)), strict=True)) == best


def combinations_with_repeats(top, n):
    from itertools import combinations_with_replacement

    return combinations_with_replacement(range(top + 1), n)


def test_shards_keep_copies_together_and_slots_gapless(docs, rows, none):
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    got = sharding.shard_by_bytes(docs, F.col("text"), size, F.col("doc_id"), 5).collect()
    assert len(got) == len(rows)
    where = {}
    for r in got:
        assert where.setdefault(r.text, r.shard) == r.shard
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(none, F.col("text"), size, F.col("doc_id"), 5).count() == 0


def test_leaks_are_the_same_whatever_the_size_of_a_block(spark, docs, rows, monkeypatch):
    words = words_of(rows[0][1])
    benchmark = spark.createDataFrame([(i, " ".join(words[i:i + 11])) for i in range(6)], "item_id long, text string")
    whole = sorted(map(str, decontamination.find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    assert sorted(map(str, decontamination.find_leaks(docs, benchmark).collect())) == whole


def test_leaks_equal_every_window(spark, docs, rows, none):
    items = [(1, " ".join(words_of(rows[0][1])[:12])), (10, " ".join(words_of(rows[6][1]))), (2, "ONE"), (3, None), (4, "?!"), (2, "w1 w2")]
    letters = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(docs, benchmark).collect()
    assert len(got) == len(rows)
    for r in got:
        own, hit, found = words_of(lower(r.text), letters), set(), set()
        for item, text in items:
            w = words_of(lower(text), letters)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                for at in range(len(own) - n + 1 if len(own) < 50_000 else 0):
                    if own[at:at + n] == w[k:k + n]:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        assert (r.n_words, sum(x.end - x.begin for x in r.leaks), r.leaked_items) == (len(own), len(hit), sorted(found))
    assert decontamination.find_leaks(docs, benchmark.limit(0)).filter(F.size("leaks") > 0).count() == 0
    assert decontamination.find_leaks(none, benchmark).count() == 0


def test_measures_equal_plain_counts(docs, rows):
    texts = {i: t for i, t, *_ in rows}
    for r in quality_rules.measure(docs).collect():
        text = texts[r.doc_id] or ""
        w = words_of(text)
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = {x: runs.count(x) for x in set(runs)} if len(w) < 50_000 else {x: 2 for x in runs if x == ("long",) * 3}
        covered = {k + j for k, x in enumerate(runs) if seen.get(x, 1) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_limit_false_rejection():
    good, bad = [1000] + [0] * 100, [0] * 60 + [5] * 41
    assert quality_rules.choose_cutoff(good, bad, 0.01, 0.01) == 59
    assert quality_rules.choose_cutoff([20] + [0] * 100, bad, 0.01, 0.01) == 100  # too few to certify
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_mix_meets_targets(docs, rows, none):
    sized = mixing.with_word_count(docs)
    mix = mixing.mix_sources(sized, [1, 2, 3], text_col="text", block_words=8, shards=4).cache()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(words_of(text))
    by = {r.source: r for r in mix.groupBy("source").agg(F.sum("words").alias("words"), F.first("target").alias("target")).collect()}
    assert sum(r.target for r in by.values()) <= sum(sizes.values()) + 1e-6
    for source, r in by.items():
        assert r.target <= 3 * sizes[source] + 1e-6 and abs(r.words - r.target) <= 8
    assert all(len(words_of(r.text)) == r.words for r in mix.filter("shard is not null").collect())
    slots = mix.filter("shard is not null").select("shard", "slot").distinct().groupBy("shard").agg(F.max("slot"), F.count("*")).collect()
    assert all(r[1] == r[2] - 1 for r in slots)
    assert mixing.mix_sources(mixing.with_word_count(none), [1]).count() == 0


def test_language_backs_off_to_letters(spark, none):
    english, german = "the cat and the dog were there with them", "der hund und die katze waren dort mit ihnen"
    train = spark.createDataFrame([(i, x, y) for i in range(6) for x, y in ((english, "en"), (german, "de"), ("?", None))], "doc_id long, text string, lang string")
    model = language.train(train)
    texts = ["THE DOG", "Hund! und Katze", "12 ...", None, "", "ihnenkatze", "withthem"]
    got = language.identify(spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1), model).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got)
    assert language.identify(none, language.train(none.withColumn("lang", F.lit("en")))).count() == 0


def test_rare_language_is_learned_beside_a_frequent_one(spark):
    english, german = "the cat and the dog were there with them", "der hund und die katze waren dort mit ihnen"
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 200 == 0, german).otherwise(english).alias("text"),
                                     F.when(F.col("id") % 200 == 0, "de").otherwise("en").alias("lang"))
    model = language.train(table, most_docs=60)
    got = language.identify(spark.createDataFrame([("Hund und Katze",), ("the dog",)], "text string").coalesce(1), model).collect()
    assert [r.lang_pred for r in got] == ["de", "en"]
    assert language.equal_shares({"a": 1000, "b": 10, "c": 100}, 110) == {"b": 1.0, "c": 0.5, "a": 0.05}


def test_classifier_learns(spark, none):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["sun", "sea", "sky"]) + (" %%" if i % 2 else "") for _ in range(20)), 1 - i % 2) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    weights = quality_classifier.train(table.filter("doc_id < 300").drop("quality"), table.select("doc_id", "quality"))
    held = quality_classifier.score(table.filter("doc_id >= 300"), weights).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in held)
    odd = quality_classifier.score(spark.createDataFrame(ODD, DOCS), quality_classifier.train(none, table)).collect()
    assert [r.score for r in odd] == [0.5] * len(ODD)


def test_pseudonyms_keep_format_and_links(spark):
    text = "Call +1 (663) 555-6869 or 2020-02-29, 12.13.14.15; a.b@c.co, 4111 1111 1111 1111, not 1234567890123456 or 2021-02-30."
    rows = [(text,), ("again 4111111111111111.",), (None,), ("",), ("nothing",), ("4111111111111111",)]
    got = [(r.text, r.replaced) for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "text string").coalesce(1), "key").collect()]
    assert got[2:5] == [(None, []), ("", []), ("nothing", [])]
    new = got[0][0]
    assert got[0][1] == ["phone", "date", "ip", "email", "card"]
    assert "1234567890123456 or 2021-02-30." in new and new.startswith("Call +1 (")
    assert re.sub("[0-9]", "9", new.split(";")[0].split(" or ")[0]) == "Call +9 (999) 999-9999"
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert card != "4111111111111111" and got[1][0] == f"again {card}." and got[5][0] == card
    assert sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(card)) % 10 == 0


def test_international_phone_numbers_are_replaced_whole(spark):
    # Made-up numbers in the formats of their countries.
    numbers = ["+33 1 42 68 53 00", "+33 6 12 34 56 78", "+61 2 9374 4000", "+49 30 12 34 56 78", "+49 (0)30 1234567", "+44 20 7946 0958", "+4915112345678"]
    rows = [(f"Call {n} 2020-02-29 or write.", n) for n in numbers] + [("Not +12 34 or +1234567890123456.", None)]
    for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "text string, number string").coalesce(1), "key").collect():
        if r.number is None:
            assert (r.text, r.replaced) == (rows[-1][0], [])
            continue
        new = r.text[5:5 + len(r.number)]
        assert r.replaced == ["phone", "date"] and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", r.number)
        assert new[:2] == r.number[:2] and new[-6:] != r.number[-6:]


def test_a_phone_number_has_one_pseudonym_in_all_its_spellings(spark):
    # Made-up numbers; the digits after them are not part of them.
    spellings = [["+33 1 42 68 53 00", "+33142685300", "+33 (0)1 42 68 53 00", "+33-1-42-68-53-00"], ["+49 30 12 34 56 78", "+493012345678", "+49 (0)30 12345678"],
                 ["+1 (663) 555-6869", "(663) 555-6869", "663-555-6869", "+16635556869"]]
    rows = [(i, f"At {n} 5 times", n) for i, same in enumerate(spellings) for n in same]
    new = {i: set() for i in range(3)}
    for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "i int, text string, n string").coalesce(1), "key").collect():
        assert r.replaced == ["phone"] and r.text.endswith(" 5 times")
        number = r.text[3:-8]
        assert re.sub("[0-9]", "9", number) == re.sub("[0-9]", "9", r.n) and number != r.n
        new[r.i].add(re.sub("[^0-9]", "", number.replace("(0)", ""))[-10 if r.i else -11:])
    assert [len(x) for x in new.values()] == [1, 1, 1]


def test_dates_of_all_centuries_are_replaced_and_told_apart(spark):
    dates = ["1899-12-31", "1900-01-01", "1750-06-01", "2150-06-01", "2100-02-19", "2100-02-20"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(d,) for d in dates], "text string").coalesce(1), "key").collect()
    new = [r.text for r in rows]
    assert all(r.replaced == ["date"] for r in rows) and not set(new) & set(dates) and len(set(new)) == len(dates)
    assert [d < "1900-01-01" for d in new] == [d < "1900-01-01" for d in dates]


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(7 * 5).select(pseudonyms.feistel(F.floor(F.col("id") / 5), F.col("id") % 5, (7, 5), "k", "test").alias("p"))
    assert {(r.p.l, r.p.r) for r in pairs.collect()} == {(a, b) for a in range(7) for b in range(5)}


def test_licence_rules_need_their_order(spark):
    texts = ["x. Released under the MIT  License.\nbye", "This program is free software.\nThis work is licensed under the GNU General Public License, version 3.",
             "This program is free software", None, "", "All rights reserved! Licensed under CC BY 4.0."]
    got = licences.find_licences(spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1)).collect()
    assert [r.licences for r in got] == [["MIT"], ["GPL-3.0"], [], [], [], ["CC-BY-4.0", "Proprietary"]]


def test_licences_by_version_and_in_expressions(spark):
    texts = [("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
             ("Licensed under CC BY-NC-ND 2.5", ["CC-BY-NC-ND-2.5"]),
             ("To the extent possible under law, Some Author has waived all copyright and related\nor neighboring rights to Some Work.", ["CC0-1.0"]),
             ("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
             ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at "
              "https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
             ("Eclipse Public License - v 1.0\n", ["EPL-1.0"]),
             ("# SPDX-License-Identifier: Apache-2.0 OR MIT\nx or y", ["Apache-2.0", "MIT"]),
             ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND (CC0-1.0 OR BSD-3-Clause) */", ["GPL-2.0", "BSD", "CC0-1.0"]),
             ("SPDX-License-Identifier: CC-BY-4.0", ["CC-BY-4.0"]), ("Both or neither, and public domain or not.", [])]
    got = licences.find_licences(spark.createDataFrame(texts, "text string, names array<string>").coalesce(1)).collect()
    assert [r.licences for r in got] == [r.names for r in got]


def test_whole_licence_texts_are_found(spark):
    mit = """Copyright (c) 2020 Some Author. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
    bsd = """Copyright (c) 2020, Some Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
    gpl3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    gpl2 = gpl3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
    whole = [(mit, "MIT"), (bsd, "BSD"), (apache, "Apache-2.0"), (gpl3, "GPL-3.0"), (gpl2, "GPL-2.0"),
             ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
             ("Apache License\n   Version 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache-2.0")]
    texts = [(form(text), name) for text, name in whole for form in (
        str, lambda t: "import x\n" + re.sub("(?m)^", "# ", t) + "\nx()", lambda t: "/*\n" + re.sub("(?m)^", " * ", t) + "\n */", lambda t: " ".join(t.split()))]
    rows = licences.find_licences(spark.createDataFrame(texts, "text string, name string").coalesce(1)).collect()
    # On a single line, a heading without a stop can't be told from the text after it.
    assert all(r.licences == [r.name] for r in rows if "\n" in r.text or ". " in r.text), [(r.text[:40], r.licences) for r in rows]
    partial = "We think that permission is hereby granted, free of charge, to any person.\nThe text 'licensed under the MIT license' is short."
    assert licences.find_licences(spark.createDataFrame([(partial,)], "text string")).first().licences == []


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([("bad.org", None, "block", "2025-01-10"), ("bad.org", None, "remove", "2025-02-01"), ("ok.bad.org", "/a", "allow", "2025-01-15"),
                                     (None, None, "block", "2025-01-01")], "domain string, path string, verdict string, day string")
    captures = [("http://www.bad.org/x", "2025-01-09"), ("http://WWW.bad.org:80/x", "2025-01-10"), ("https://bad.org", "2025-02-01"), ("http://ok.bad.org/a/b?q", "2025-01-20"),
                ("http://ok.bad.org/b", "2025-01-20"), ("http://notbad.org/", "2025-01-20"), (None, "2025-01-20"), ("http://bad.org/", None), ("no url", "2025-01-20")]
    frame = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)], "i int, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    got = url_lists.judge_captures(frame, entries.withColumn("listed_at", F.to_timestamp("day"))).orderBy("i").collect()
    assert [r.verdict for r in got] == ["unlisted", "block", "unlisted", "allow", "block", "unlisted", "unlisted", "unlisted", "unlisted"]
