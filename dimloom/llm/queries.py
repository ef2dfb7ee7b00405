"""Jobs over a folder with the tables documents, embeddings, labels and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dimloom.llm import exact_top_k, licenses, line_rules, personal_data, quality, repeated_passages, sentencepiece_codec, source_mix, toxicity, url_filter
from dimloom.llm.tables import saved
from dimloom.llm.vectors import usable


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """A quarter of all ids, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best inner products of every fiftieth embedding, in units of 1/256, among all others."""
    vectors = _table(spark, root, "embeddings").filter(usable(F.col("embedding")))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double"))).alias("vector"))
    return exact_top_k.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough; toxic documents are graded between poor and good ones."""
    ratings = _table(spark, root, "labels").filter(~_held_out(F.col("doc_id"))).select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))
    docs = _table(spark, root, "documents")
    return quality.grade_quality(docs, quality.fit_quality(docs, ratings))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    return sentencepiece_codec.encode_documents(_table(spark, root, "documents"), tokenizer_model(), check=True)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    sized = saved(source_mix.measured(_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text"), "mix-sizes")
    placed = source_mix.place_documents(sized, source_mix.plan_mix(sized))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat."""
    return repeated_passages.remove_repeated(_table(spark, root, "documents"), 35)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{personal_data.KINDS[kind]}")
    return found.select("doc_id", *map(count, range(len(personal_data.KINDS))), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules."""
    return line_rules.judge_documents(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~_held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


#: Hosts and paths of the crawl that are accepted or rejected by hand.
URL_RULES = [
    url_filter.Rule(True, "org", "/"),
    url_filter.Rule(False, "example.org", "/es/"),
    url_filter.Rule(False, "example.org", "/en/1"),
    url_filter.Rule(True, "com", "/fr/"),
    url_filter.Rule(False, "com", "/de/"),
]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is accepted, by the rules of the crawl or by what the URLs they decide look like."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)
