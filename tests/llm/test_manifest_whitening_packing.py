"""Merkle manifest, exact whitening and sequence packing against plain versions."""

import os
import random
import zlib
from bisect import bisect_left, insort
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import bpe, merkle, packing, queries, suffix_dedup, whitening, word_tokens

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][k:k + 16])) for k in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels, place):
    for level in levels[:-1]:
        start = place - place % 16
        yield level[start:place], level[place + 1:start + 16]
        place //= 16


@pytest.fixture
def documents(spark, tmp_path):
    """Writes made-up documents as a table and returns its folder."""
    def write(rows):
        df = spark.createDataFrame([(*r, "extra") for r in rows], DOCS)  # a column whose name the operator uses
        df.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return write


def test_proofs_equal_a_plain_tree(spark, documents, monkeypatch):
    monkeypatch.setattr(merkle, "PAGE", 7)  # many pages, each with parts of groups
    sizes = {None: 18, "": 1, "a": 257, "Zürich": 16, "b": 40}
    rows, number = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            number += 1
            text = random.Random(number).choice([None, "", "Some TEXT é", "lower"])
            rows.append((number * 7919 % 1000, source, None if number % 5 else "de", number, text))
    got = {r.doc_id: r for r in queries.merkle_proofs(spark, documents(rows)).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in order}
    trees = {s: plain_tree([plain_leaf(r, r[4]) for r in own[s]]) for s in order}
    top = plain_tree([trees[s][-1][0] for s in order])
    assert len(got) == len(rows)
    for at, source in enumerate(order):
        for place, row in enumerate(own[source]):
            path = [*plain_path(trees[source], place), *plain_path(top, at)]
            changed = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            node = plain_leaf(row, row[4].translate(LOWER) if changed else row[4])
            for left, right in path:
                node = digest("".join(left) + node + "".join(right))
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (plain_leaf(row, row[4]), trees[source][-1][0], top[-1][0])
            assert r.proof_sha256 == digest("".join("".join(a) + "".join(b) for a, b in path))
            assert (r.folded_root, r.verified) == (node, node == r.root)


def test_manifest_of_none_one_and_repeated_rows(spark, documents):
    leaves = spark.createDataFrame([], "source string, doc_id long, leaf string")
    empty = merkle.build(leaves, "source", ["doc_id"])
    assert empty.root is None and merkle.prove(empty).count() == 0
    one = merkle.build(spark.createDataFrame([(None, None, "x")], leaves.schema), "source", ["doc_id"])
    assert (one.root, merkle.prove(one).first()["proof"]) == ("x", "")
    twice = merkle.build(spark.createDataFrame([("a", 1, "x")] * 3, leaves.schema), "source", ["doc_id"])
    assert twice.root == digest("xxx") and merkle.prove(twice).count() == 3


def vectors(spark, rows, path):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_whitening_equals_a_numerical_one(spark, tmp_path):
    rng = np.random.default_rng(3)
    points = np.round(rng.standard_normal((300, 5)) * [4, 3, 2, 1, 0] + [0, 9, 0, 0, 7], 2).astype(np.float32)
    rows = [(k, v.tolist(), "a") for k, v in enumerate(points)] + [(1000 + k, points[0].tolist(), "a") for k in range(200)]
    odd = [(1, None, "a"), (2, [1.0, None, 0.0, 0.0, 0.0], "a"), (3, [float("nan")] * 5, "a"), (4, [float("inf")] * 5, "a"),
           (5, [], "a"), (6, [1.0], "a")]
    got = queries.whitened_embeddings(spark, vectors(spark, rows + odd, tmp_path)).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(got) == 4 * len(rows)  # the last dimension never varies
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in rows]].to_numpy()
    wanted = ((x - total / n) @ directions[:, :0:-1]) / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(table), np.abs(wanted), atol=1e-7)
    deviation = got.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert deviation.loc[[r[0] for r in rows]].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_equal_roots_give_directions_at_right_angles():
    matrix = np.diag([9, 9, 9, 4, 0]).astype(object)
    poly = [1, -31, 351, -1701, 2916, 0]
    assert whitening.polynomials_modulo(matrix.tolist(), [2147483647]).tolist() == [[c % 2147483647 for c in poly]]
    roots = whitening.largest_roots([c << whitening.EXTRA * k for k, c in enumerate(poly)], 16)
    assert [round(r / 2 ** whitening.EXTRA, 9) for r in roots] == [9, 9, 9, 4]
    found = []
    for root in roots:
        found.append(whitening.null_direction(matrix, root, found))
    assert np.allclose(np.array(found) @ np.array(found).T, np.eye(4))
    assert np.allclose(np.array(found)[3], [0, 0, 0, found[3][3], 0])


def test_whitening_of_vectors_that_never_vary(spark, tmp_path):
    assert queries.whitened_embeddings(spark, vectors(spark, [(1, [1.0, 2.0], "a")] * 3, tmp_path / "a")).count() == 0
    assert queries.whitened_embeddings(spark, vectors(spark, [], tmp_path / "b")).count() == 0


def best_fit(lengths, capacity):
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        n += at == len(rooms)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return n


@pytest.mark.parametrize("low, high, n", [(1, 400, 900), (130, 210, 1500), (400, 400, 9), (1, 3, 500)])
def test_packing_fills_sequences_without_gaps(spark, low, high, n):
    draw = random.Random(high)
    lengths = [draw.randint(low, high) for _ in range(n)]
    rows = spark.createDataFrame([(k // 2, v) for k, v in enumerate(lengths)], "doc_id long, length long")
    got = packing.pack(rows, "length", ["doc_id"], 400).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(got["length"]) == sorted(lengths)
    before = got.groupby("sequence_id")["length"].cumsum() - got["length"]
    assert (before == got["offset"]).all() and (got["offset"] + got["length"]).max() <= 400
    used = got["sequence_id"].nunique()
    assert set(got["sequence_id"]) == set(range(used))
    assert used <= best_fit(lengths, 400) * 1.04 + 1


def test_packed_documents_are_the_library_s_ids(spark, documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    library.encode_special_tokens = True
    texts = [None, "", " \n\t", "one two  TWO", "it's I'LL 1234 é ́x İ ΣΑΣ <|endoftext|>", "a\tb\x85c\xa0d\x1ce",
             "中文字 क्षि ＡＢ 🎉", "abc " * 5000, "x" * 3000]
    got = queries.packed_sequences(spark, documents([(k, None, None, None, t) for k, t in enumerate(texts)])).toPandas()
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        own = got[got["doc_id"] == k].sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 4096)) and own["length"].sum() == len(ids)
        assert own["ids_crc32"].tolist() == [
            zlib.crc32(np.array(ids[s:s + 4096], "<u4").tobytes()) for s in range(0, len(ids), 4096)]


def test_pieces_merged_together_equal_those_merged_alone():
    codec = bpe.Codec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    draw = random.Random(1)
    pieces = ["".join(draw.choices("aabcdeinst", k=draw.randint(1, 30))) for _ in range(5000)] + ["a" * k for k in range(1, 99)]
    ids, sizes = codec.encode_pieces(pieces)
    for piece, own in zip(pieces, np.split(ids, np.cumsum(sizes)[:-1])):
        data = piece.encode()
        assert own.tolist() == ([codec.ranks[data]] if data in codec.ranks else codec.merge(data))


def test_repeats_don_t_depend_on_how_files_are_dealt(spark, tmp_path):
    rows = spark.createDataFrame([(k, f"[{k}] " + "passage" * 40 * (k % 7 == 0)) for k in range(200)], "doc_id long, text string")
    rows.repartition(12).write.parquet(f"{tmp_path}/docs")
    cut = suffix_dedup.remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))
    name = "spark.sql.files.minPartitionNum"
    spark.conf.set(name, 1)  # the plan runs after this, with other partitions
    try:
        left = {r.doc_id: r.left for r in cut.select("doc_id", F.octet_length("kept").alias("left")).collect()}
    finally:
        spark.conf.unset(name)
    assert all((left[k] < 10) and (left[k] > 0) for k in range(200))


def test_captures_of_pages_with_any_number(spark, tmp_path):
    rows = [(2 ** 62, "http://a.b/c", "x"), (-5, "http://a.b/c", "x"), (7, None, None), (8, "http://a.b/c", "y")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in queries.warc_captures(spark, str(tmp_path)).collect()}
    assert got == {2 ** 62: ("response", None, 1), -5: ("revisit", 2 ** 62, 1), 7: ("response", None, 0), 8: ("response", None, 1)}


def test_clean_text_in_other_scripts_is_kept(spark):
    from fleetlake.llm import quality_rules

    russian = " ".join(["мы", "читаем", "хорошие", "книги", "каждый", "вечер", "дома"][k % 7] + "абвгдежзик"[k % 10] for k in range(60))
    latin = " ".join("abcdefghij"[k % 10] * 3 + "klmnopq"[k % 7] for k in range(60))
    kept = quality_rules.keep_passing(spark.createDataFrame([(1, russian), (2, latin)], "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [1]
