"""The operators applied to a folder of tables, with production settings.

Every query is a function ``(spark, tables_dir) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    bpe, decontaminate, license_scan, merkle, packing, quality_model, quality_rules, sharding, simhash,
    suffix_dedup, url_filter, warc, whitening, word_tokens,
)
from fleetlake.llm.numbering import stored
from fleetlake.llm.text import ascii_lower
from fleetlake.session import scratch_path, shared_dir
from fleetlake.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; checkpoints of the operators go to the shared folder."""
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return read_table(spark, tables_dir, name)


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents, equal in rows, along a Hilbert curve over
    language, source and length."""
    docs = _table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", "lang", "source", "n_chars",
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    cut = sharding.hilbert_shards(rows, ["lang", "source", "n_chars"], ["doc_id", "text_crc32"], 8)
    return cut.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "curve")


def quality_rules_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text statistics and whether the rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).drop("text")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items whose passages it holds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.contamination(docs, _table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    docs = _table(spark, tables_dir, "documents")
    prints = docs.select("doc_id", simhash.fingerprints("text").alias("fingerprint")).checkpoint()
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    coded = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    both = coded.withColumn("decoded", bpe.decode(F.col("ids"), ranks))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def warc_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, and the merged index of these. The
    table has no capture time, so all pages get the same one, and their numbers
    order the captures of an address."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    path = scratch_path(spark, "warc")
    warc.write_archives(pages, path, F.timestamp_seconds(F.lit(0)))
    return warc.read_captures(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


HOST_RULES = [
    url_filter.HostRule("block", "net", "/"), url_filter.HostRule("allow", "example.net", "/en/"),
    url_filter.HostRule("block", "example.com", "/de/"), url_filter.HostRule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address, allowed or blocked by host rules or by its spelling."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, HOST_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being of good quality. A fifth of the
    documents, chosen by the checksum of their ids, is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(docs, labels.filter(~held_out))
    scored = quality_model.with_score(quality_model.with_features(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence notices in its text."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_scan.licenses(F.col("text")).alias("notices"))
    return found.select("doc_id", F.size("notices").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
                        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("coverage"), "notices")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that repeat."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeats(docs)
    lengths = F.transform("removed", lambda r: (r.end - r.start).cast("long"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def merkle_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its proof in the manifest of the table. A fifth of the
    documents, chosen by the checksum of their ids, is checked with its text
    lower-cased, to show that the proof then fails."""
    docs = _table(spark, tables_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = F.when(changed, merkle.row_digest(*head, ascii_lower(F.col("text"))))
    rows = docs.select("doc_id", "source", merkle.row_digest(*head, F.col("text")).alias("leaf"), found.alias("found"))
    proved = merkle.prove(merkle.build(rows, "source", ["doc_id"]))
    folded = merkle.folded_root(F.coalesce("found", "leaf"), "proof", "place", "size", "group_place", "groups")
    return proved.select("doc_id", "leaf", F.col("group_root").alias("subroot"), "root",
                         F.sha2("proof", 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components, scaled to variance 1."""
    table = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    rows, different = whitening.grid_rows(table, "embedding")
    model = whitening.fit(different, 16)
    parts = F.arrays_zip("whitened", F.array(*[F.lit(v / model.trace) for v in model.values]).alias("explained"))
    return whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode(parts)).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "col.whitened", "col.explained",
        F.lit(whitening.identity_error(different, model)).cast("double").alias("identity_error"))


SEQUENCE = 4096  # tokens
END_OF_TEXT = 1  # id after every document


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token ids, packed into sequences of equal capacity. Only
    documents that are longer than a sequence are cut."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    end = F.lit(END_OF_TEXT.to_bytes(4, "little"))
    coded = docs.select("doc_id", F.concat(word_tokens.token_ids(F.col("text"), vocabulary), end).alias("ids"))
    starts = F.sequence(F.lit(0), F.octet_length("ids") - 1, F.lit(4 * SEQUENCE))
    pieces = coded.select("doc_id", F.posexplode(
        F.transform(starts, lambda at: F.substring(F.col("ids"), at + 1, F.lit(4 * SEQUENCE))))).select(
        "doc_id", F.col("pos").alias("piece"), (F.col("pos") * F.lit(SEQUENCE).cast("long")).alias("start"),
        (F.octet_length("col") / 4).cast("long").alias("length"), F.crc32("col").alias("ids_crc32"))
    return packing.pack(stored(pieces, "pieces"), "length", ["doc_id", "piece"], SEQUENCE)
