"""The text operators against plain-Python versions, on small rows made up here:
nulls, empty and long texts, repeated rows, repeated passages, clashing columns."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline

import plain
from fleetlake.llm import (
    bpe, decontaminate, license_scan, quality_model, quality_rules, sharding, simhash, suffix_dedup, url_filter, warc,
)
from fleetlake.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, key string"


def made_up_rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared, long = prose(60), prose(5000)
    texts = [None, "", " \t\n", "one", "one two", prose(40) + "\n" + shared, shared + " " + prose(30), long,
             long + " end", "ha " * 300, "ha " * 280 + "x", "a | b\na | b\na | b", prose(90), prose(12)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[12], None, None, None, None, None), (3, prose(50), "fr", "s1", 5, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def test_shards(docs):
    size, crc = F.octet_length(F.coalesce("text", F.lit(""))) + 1, F.crc32(F.coalesce("text", F.lit("")))
    cut = sharding.hilbert_shards(docs.withColumns({"size": size, "crc": crc}), ["lang", "n_chars"], ["doc_id", "crc"], 8)
    rows = [tuple(r) for r in cut.select("doc_id", "size", "crc", "shard", "slot").collect()]
    assert plain.sharding_errors(rows, [r[:2] for r in made_up_rows()], 8) == []
    assert sharding.hilbert_shards(docs.limit(0), ["lang", "n_chars"], ["doc_id"], 8).count() == 0


def test_readers_skip_shards_by_text_columns(spark):
    rows = [(i, f"https://site{i * 7 % 30:02d}/", i * 13 % 97) for i in range(3000)] + [(-1, None, None), (-2, "", 5)]
    df = spark.createDataFrame(rows, "id long, source string, n int").where("id >= -1")
    ranges = sharding.shard_ranges(sharding.hilbert_shards(df, ["source", "n"], ["id"], 8), ["source", "n"]).collect()
    for site in ("https://site03/", "https://site28/"):
        assert 1 <= sum(r.min_source <= site <= r.max_source for r in ranges) <= 5
    odd = sharding.hilbert_shards(spark.createDataFrame(rows, df.schema), ["source", "n"], ["id"], 8)
    assert odd.count() == len(rows)


def test_neighbours_on_the_curve_touch():
    cells = {sharding.hilbert_index((x, y, z), 2): (x, y, z) for x in range(4) for y in range(4) for z in range(4)}
    assert sorted(cells) == list(range(64))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(63))


def test_quality_counts(docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for r in quality_rules.judge(docs).collect():
        assert tuple(r[c] for c in columns) == plain.text_counts(r["text"])
        assert not (r["kept"] and r["base_failed"])
    assert quality_rules.keep_passing(docs).columns == docs.columns


def test_benchmark_passages(spark, docs):
    texts = [r[1] for r in made_up_rows()]
    items = [(1, " ".join(texts[5].split()[-30:])), (2, "ONE, two!"), (10, "never seen in any text"), (4, None), (5, "")]
    marked = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(marked) == len(texts)
    for r in marked:
        expected = plain.contamination(r["text"], items)
        assert (r["n_words"], r["n_hit"], r["items"]) == expected
        assert r["contaminated"] == (expected[1] > 0)


def test_simhash_groups(spark, docs):
    prints = docs.select("doc_id", "text", simhash.fingerprints("text").alias("fingerprint"))
    for r in prints.collect():
        assert r["fingerprint"] % 2**64 == plain.fingerprint(r["text"])
    assert simhash.keep_one_each(docs).count() == simhash.near_duplicates(prints).select("group").distinct().count()
    # A crowd that differs in few bits, and a chain of links.
    crowd = [sum(1 << b for b in range(20) if n >> b & 1) for n in range(300)] + [7 << 40, 31 << 40, 127 << 40]
    rows = [(i, f) for i, f in enumerate(crowd)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert sorted(tuple(r) for r in got.select("doc_id", "fingerprint", "component_id").collect()) == \
        sorted(plain.components(rows, 2))


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(500):
        x = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(0, 40))] * rng.randint(1, 3)
        assert suffix_array(x) == sorted(range(len(x)), key=lambda i: x[i:])


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_passages(spark, docs, tmp_path, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    docs.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    rows = suffix_dedup.remove_repeats(stored).collect()
    for r, (gone, runs, left) in zip(rows, plain.repeats_removed([r["text"] for r in rows], 200)):
        assert (sum(x["end"] - x["start"] for x in r["removed"]), len(r["removed"]), bytes(r["kept"])) == (gone, runs, left)


def test_bpe_equals_tiktoken(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    coded = docs.withColumn("ids", bpe.encode(F.col("text"), ranks)).withColumn("back", bpe.decode(F.col("ids"), ranks))
    for r in coded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
    codec = bpe.codec(ranks)
    for text in ("a" * 5000, "<|endoftext|>", "日本語テキスト" * 200, "don't  stop\r\n\r\n"):
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == own.encode_ordinary(text)


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://b.org/x", "same"), (2, "http://a.org/", "same"), (3, None, None), (4, "http://a.org/", ""),
             (5, "http://a.org/q\r\nz", "x\r\n\r\ny\r\n"), (6, "http://a.org/", "\r\n\r\n" * 3 + "é"), (None, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "w"), F.timestamp_seconds(F.lit(0)))
    got = warc.read_captures(spark, str(tmp_path / "w")).collect()
    assert {(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got} == {
        (1, 4, "revisit", 2), (2, 4, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
        (5, 8, "response", None), (6, 14, "response", None), (None, 4, "response", None)}
    keys = [(r["url_key"], r["captured_at"]) for r in got]
    assert keys == sorted(keys)


def test_captures_merged_in_many_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_ROWS", 20)
    pages = [(i % 150, f"http://h{i % 7}.org/{i % 11}", f"page {i % 13}") for i in range(300)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    warc.write_archives(df, str(tmp_path / "w"), F.timestamp_seconds(F.col("page_id") % 3))
    got = warc.read_captures(spark, str(tmp_path / "w"))
    assert got.rdd.getNumPartitions() > 10
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in got.collect()]
    assert keys == sorted(keys) and sorted(k[2] for k in keys) == sorted(p[0] for p in pages)


def test_merge_of_runs():
    runs = [sorted(random.Random(k).choices(range(99), k=k)) for k in range(9)]
    assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://A.example.net/en/1?x", "http://example.net/de/", "https://net", "http://my.org/fr/#a"]
    urls += [f"http://news{i}.com/story/{i}" for i in range(60)] + [f"http://spam.win{i}.com/buy" for i in range(20)]
    rules = [url_filter.HostRule("block", "net", "/"), url_filter.HostRule("allow", "example.net", "/en/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(df, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"),
        ("net", "", None), ("my.org", "/fr/", None)]
    assert {got[i]["verdict"] for i in range(6, 66)} == {"allow"} and {got[i]["verdict"] for i in range(66, 86)} == {"block"}


def test_unwanted_hosts_with_a_listed_word_inside_a_longer_one(spark):
    # Made-up addresses.
    urls = [f"http://news{i}.com/story/{i}" for i in range(400)] + [f"http://casino.win{i}.com/buy/{i}" for i in range(40)]
    urls += [f"http://bestcasino{i}.com/buy/{i}" for i in range(24)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(df, []).collect()}
    assert {got[i] for i in range(400)} == {"allow"} and {got[i] for i in range(400, 464)} == {"block"}


def test_quality_model_on_held_out_rows():
    rng = np.random.default_rng(2)
    x = rng.random((3000, len(quality_model.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5) | (x[:, 2] > 0.9)).astype(float)
    model = quality_model.fit(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert quality_model.fit(x[:0], y[:0]).predict(x[:1])[0] == 0.5


def test_quality_scores_equal_the_model(docs):
    x = np.random.default_rng(3).random((500, len(quality_model.FEATURES))) * 5
    model = quality_model.fit(x, (x[:, 0] * x[:, 1] > 4).astype(float))
    rows = quality_model.with_score(quality_model.with_features(docs), model).collect()
    expected = model.predict(np.array([[r[f] for f in quality_model.FEATURES] for r in rows], float))
    assert np.allclose([r["score"] for r in rows], expected)


def test_license_notices():
    text = "Some prose. Licensed under the\nApache License, version 2.0 ... released under the MIT license. mit mit"
    assert [(n, c) for n, c, *_ in license_scan.scan(text, license_scan.TEMPLATES)] == [("Apache-2.0", 1.0), ("MIT", 1.0)]
    assert license_scan.scan(None, license_scan.TEMPLATES) == []
    assert license_scan.scan("apache helicopters and the gnu in the wild", license_scan.TEMPLATES) == []


def test_license_headers_and_full_texts():
    def names(text):
        return [n for n, *_ in license_scan.scan(text, license_scan.TEMPLATES)]

    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version {} of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful."""
    assert names(header.format(3)) == ["GPL-3.0"] and names(header.format(2)) == ["GPL-2.0"]
    full = {t.license: t.text for t in license_scan.TEMPLATES if len(t.text) > 1000}
    assert "bsd" not in full["BSD-3-Clause"].lower()
    for name, text in full.items():
        words = ("Some prose before. " * 9 + text + " and after it" * 9).split()
        assert names(" ".join(w for i, w in enumerate(words) if i % 15)) == [name]
    twice = "MIT License Copyright (c) 2020 A. Person " + full["MIT"].replace("free of charge", "at no cost")
    assert names(twice + twice) == ["MIT", "MIT"]
    assert names(full["MIT"][:500]) == [] and names("Released under the Example License.") == []


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    none, pages = docs.limit(0), spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), F.timestamp_seconds(F.lit(0)))
    for result in [quality_rules.keep_passing(none), simhash.keep_one_each(none), suffix_dedup.remove_repeats(none),
                   warc.read_captures(spark, str(tmp_path / "w")), url_filter.judge_urls(pages, [])]:
        assert result.count() == 0


def test_stages_of_the_pipeline(spark, docs, tmp_path):
    """Each stage keeps the columns and takes rows like those of ``docs`` and none."""
    items = spark.createDataFrame([("b1", made_up_rows()[12][1]), ("b2", None)], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        left = stage(spark, docs, str(tmp_path))
        kept[name] = [r.asDict() for r in left.collect()]
        if name != "token ids":
            assert left.columns == docs.columns
    ids = {name: [r["doc_id"] for r in rows] for name, rows in kept.items()}
    assert 1 not in ids["quality rules"] and 9 not in ids["quality rules"] and 13 in ids["quality rules"]
    assert ids["near duplicates"].count(5) == 1
    given = {r[1]: r[4] for r in made_up_rows()}
    for row in kept["repeated passages"]:
        assert row["n_chars"] == given[row["text"]] if row["text"] in given else len(row["text"])
    assert 12 not in ids["benchmark passages"] and 13 in ids["benchmark passages"]
    assert len(ids["token ids"]) == docs.count() and all(r["restored"] for r in kept["token ids"])


def test_python_steps_of_a_task(spark, docs, tmp_path, capsys):
    """Steps that follow each other in a task each take a worker with its own memory,
    and a step that is written into another one runs twice."""
    corpus_pipeline.drop_repeats(spark, docs, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    corpus_pipeline.encode(spark, docs, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == 1 and "ids(text" not in plan
