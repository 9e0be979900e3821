"""Quality, decontamination, mixing, sharding, pseudonyms, token totals and the pipeline."""

import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimflow.llm.decontamination import benchmark_leaks
from claimflow.llm.mixing import taken_words
from claimflow.llm.pseudonyms import pseudonymise
from claimflow.llm.quality import document_quality, score_quality, train_quality_model
from claimflow.llm.sharding import difference, shard_documents
from claimflow.llm.token_lengths import encoded_length, encoded_lengths, length_totals


def test_quality_on_held_out_documents(spark, medium):
    scores = document_quality(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in rows)
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.97 * len(rows) > 50


def test_quality_of_odd_texts_and_without_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (None, "text"), (4, "word " * 30_000)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, none)).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)


def test_benchmark_leaks(spark, documents, words):
    item, other = words(1, 40), words(2, 30)
    around = lambda seed, mid: " ".join(words(seed, 80) + mid + words(seed + 1, 80))
    rows = [(1, around(10, item)), (2, around(20, [w.upper() for w in item])), (3, around(30, item[:20])),
            (4, around(40, item[2:])), (5, " ".join(item)), (6, None), (7, ""), (8, around(50, other)),
            (8, around(50, other)), (9, around(60, []))]
    bench = spark.createDataFrame([(1, " ".join(item), 0), (2, " ".join(other), 0), (3, None, 0), (4, "two words", 0),
                                   (None, " ".join(item), 0)], "item_id long, text string, start int")
    got = sorted((r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents(rows), bench).collect())
    assert got == [(1, 1), (2, 1), (4, 1), (5, 1), (8, 2)]
    assert benchmark_leaks(documents(rows), bench.limit(0)).count() == 0


@pytest.mark.parametrize("edit", ["replaced", "inserted", "removed"])
def test_benchmark_items_with_one_edited_word(spark, documents, words, edit):
    items, rows = {}, []
    for n in range(15, 60):
        items[n] = [f"{w}{n}" for w in words(n, n)]
        at = 0 if n % 3 == 0 else n * 5 // 9
        new = {"replaced": ["edited"], "inserted": ["edited", items[n][at]], "removed": []}[edit]
        leak = items[n][:at] + new + items[n][at + 1:]
        rows.append((n, " ".join(leak if n % 2 else words(100 + n, 50) + leak + words(200 + n, 50))))
        # Half an item is no leak.
        rows.append((1000 + n, " ".join(words(300 + n, 50) + items[n][: n // 2] + words(400 + n, 50))))
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents(rows), bench).collect()}
    assert got == {(n, n) for n in items}


def test_mix_reaches_its_targets(documents, words):
    rows = [(i, " ".join(words(i, 20 + i % 90)), "abc"[i % 3] if i % 10 else None) for i in range(1, 600)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (1002, " \t\n", "b")]
    got = taken_words(documents(rows)).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    total = sum(size.values())
    source = {i: s for i, _, s in rows}
    by = {s: sum(n for i, n in size.items() if source[i] == s) for s in ("a", "b", "c", "empty", None)}
    # Worked out by raising one level until all words are given: weights in name order.
    weights, left, target = dict(zip(("a", "b", "c", "empty", None), (5, 2, 1, 5, 2))), total, {}
    while True:
        free = {s: w for s, w in weights.items() if s not in target}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] >= 3 * by[s]]
        if not over:
            break
        for s in over:
            target[s] = 3 * by[s]
            left -= 3 * by[s]
    target |= share
    assert len(got) == len(rows) and all(r["size"] == size[r["doc_id"]] for r in got)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    for s in by:
        own = [r for r in got if source[r["doc_id"]] == s]
        assert all(abs(r["target"] - target[s]) < 1e-6 * total for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 1


def test_differencing_balances_and_keeps_every_part():
    items = [[8, 0, 0], [7, 0, 0], [6, 0, 0], [5, 0, 0], [4, 0, 0]]
    places = difference(items)
    assert all(sorted(p) == [0, 1, 2] for p in places)
    sums = [0] * 3
    for item, place in zip(items, places):
        for size, p in zip(item, place):
            sums[p] += size
    assert sorted(sums) == [8, 11, 11]


def test_shards(documents, words):
    rows = [(i, " ".join(words(i % 700, 5 + i % 60))) for i in range(1000)] + [(2000, None), (2001, None), (2002, "")]
    got = shard_documents(documents(rows)).collect()
    text = dict(rows)
    assert len(got) == len(rows)
    shard_of, slots, sums = {}, {}, [0] * 16
    for r in got:
        t = text[r["doc_id"]]
        assert shard_of.setdefault(t, r["shard"]) == r["shard"]
        assert r["size"] == len((t or "").encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
        sums[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sums) - min(sums) <= 0.01 * max(sums)
    assert shard_documents(documents(rows[:0])).count() == 0


def test_pseudonyms_keep_the_format_and_stay_linked(documents):
    # Made-up personal data.
    text = ("Ann, ann.lee7@mail.example.com, born 1980-02-29, card 4539 1488 0343 6467, "
            "call +1 (555) 010-4477 from 10.20.30.255.\nNo date: 2021-02-30, not 300.1.1.1, 12 345.")
    rows = [(1, text), (2, "again 1980-02-29 and 1980-03-01"), (3, None), (4, ""), (5, "plain")]
    df = documents(rows)
    got = {r["doc_id"]: r for r in pseudonymise(df, "k").collect()}
    new = got[1]["text"]
    assert got[1]["n_replaced"] == 5 and [got[i]["n_replaced"] for i in (3, 4, 5)] == [0, 0, 0]
    assert new.endswith("\nNo date: 2021-02-30, not 300.1.1.1, 12 345.") and got[3]["text"] is None
    date = re.search(r"born (\d{4}-\d\d-\d\d),", new)[1]
    assert date != "1980-02-29" and got[2]["text"].startswith(f"again {date} and ")
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}),", new)[1].replace(" ", "")
    digits = [int(c) for c in card]
    assert sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2]) == 10 * (
        (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) // 10)
    assert pseudonymise(df, "other").where("doc_id = 1").first()["text"] != new


def test_pseudonyms_of_a_format_are_a_permutation(documents):
    rows = [(i, f"{i // 100:03d}-{i % 100:02d}-1234") for i in range(3000)]
    assert pseudonymise(documents(rows), "k").select("text").distinct().count() == 3000


def test_pseudonyms_of_phone_numbers_and_dates_of_several_countries(documents):
    # Made-up phone numbers and dates.
    values = ["+49 30 1234567", "+49 (0)30 123 45 67", "0049 30 1234567", "+33 6 12 34 56 78", "06 12 34 56 78",
              "06.12.34.56.78", "0612345678", "030 1234567", "(030) 1234567", "0171/1234567", "+34 612 345 678",
              "612 345 678", "612 34 56 78", "91 234 56 78", "+442079460123", "31.12.1999", "12/31/1999",
              "31/12/1999", "1.2.1999", "1999/12/31", "31-12-1999", "31. 12. 1999", "1999-12-31"]
    kept = ["31.31.1999", "0.0123456789", "1 612 345 678", "version 1.2.3", "12 345", "08:30", "2021"]
    got = {r["doc_id"]: r for r in pseudonymise(documents(
        [(i, f"Call or see {v}, please.") for i, v in enumerate(values + kept)]), "k").collect()}
    new = [got[i]["text"].removeprefix("Call or see ").removesuffix(", please.") for i in range(len(got))]
    assert new[len(values):] == kept
    for old, v in zip(values, new):
        assert v != old and re.sub(r"\d+", "", v) == re.sub(r"\d+", "", old), (old, v)
    day, month, year = new[values.index("31.12.1999")].split(".")
    assert new[-len(kept) - 1] == f"{year}-{month}-{day}" and new[values.index("31/12/1999")] == f"{day}/{month}/{year}"


def test_pseudonyms_of_dates_are_a_permutation_in_either_order(documents):
    rows = [(a * 40 + b, f"{a:02d}/{b:02d}/1999") for a in range(1, 32) for b in range(1, 32)
            if min(a, b) <= 12 and max(a, b) <= 28]
    new = [r["text"] for r in pseudonymise(documents(rows), "k").collect()]
    assert len(set(new)) == len(rows) > 500


def test_token_totals_for_every_limit(documents, words):
    rows = [(i, " ".join(words(i, i % 37))) for i in range(120)] + [(500, None)]
    lengths = [r[0] for r in encoded_lengths(documents(rows)).collect()]
    got = length_totals(encoded_lengths(documents(rows))).collect()
    assert {r["n_tokens"] for r in got} == set(lengths)
    for r in got:
        n = r["n_tokens"]
        assert r["documents"] == lengths.count(n)
        assert r["documents_over"] == sum(x > n for x in lengths)
        assert r["tokens_within"] == sum(x for x in lengths if x <= n)
        assert r["tokens_truncated"] == sum(min(x, n) for x in lengths)


def test_long_texts_are_encoded_in_parts_without_changing_the_count(words):
    class Pieces:
        encode_ordinary = staticmethod(lambda t: re.findall(r" ?[a-z]+", t))

    text = " ".join(words(1, 60_000))
    assert len(text) > 200_000 and encoded_length(Pieces, text) == 60_000


def test_pipeline_filters_rows_without_or_with_a_repeated_id(spark, documents, words, tmp_path):
    text, item, clean = (" ".join(words(seed, 60)) for seed in (1, 2, 3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = lambda df: sorted(((r["doc_id"] or 0, r["text"]) for r in df.collect()))
    copies = documents([(5, text), (None, text), (None, text + " end"), (None, clean), (7, text)])
    assert rows(corpus_pipeline.keep_one_of_near_copies(spark, copies, "")) == [(0, clean), (5, text)]
    leaks = documents([(None, item), (4, item), (4, clean), (None, clean)])
    assert rows(corpus_pipeline.drop_benchmark_leaks(spark, leaks, str(tmp_path))) == [(0, clean), (4, clean)]


@pytest.mark.parametrize("folder", ["small"])
def test_pipeline_stages_take_effect(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(2).union(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    docs = docs.union(odd.withColumn("doc_id", F.col("doc_id") + 100_000))
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        out.write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        assert docs.count() > 0, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
        if number < 3:
            assert docs.count() <= before.count()
    assert docs.select("shard", "slot").distinct().count() == docs.count() == before.count()
    assert docs.columns == [*columns, "shard", "slot"]
    assert docs.select(*columns).exceptAll(before).isEmpty()
    assert "TOKENIZER_DIR" in os.environ


def test_one_pseudonym_for_every_spelling_of_a_number(documents):
    # Made-up card and phone numbers.
    spellings = [["4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6467"],
                 ["+49 30 1234567", "+49301234567", "0049 30 1234567", "+49 (30) 123-45-67"],
                 ["+1 (555) 010-4477", "+1 555 010 4477", "+15550104477"]]
    rows = [(10 * n + i, value) for n, values in enumerate(spellings) for i, value in enumerate(values)]
    df = documents(rows).withColumnsRenamed({"size": "found", "component": "_new"})
    out = pseudonymise(df, "k")
    assert out.columns == [*df.columns, "n_replaced"]
    new = {r["doc_id"]: r["text"] for r in out.collect()}
    for n, values in enumerate(spellings):
        digits = {re.sub(r"\D", "", re.sub("^00", "", new[10 * n + i])) for i in range(len(values))}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", values[0])}, (values, digits)
