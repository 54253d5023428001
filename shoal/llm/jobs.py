"""Named corpus jobs: each reads whole tables of a data folder and returns its full result."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.byte_bpe import round_trip_digests
from shoal.llm.exact_documents import exact_duplicate_groups, without_exact_duplicates
from shoal.llm.fuzzy_lines import line_groups
from shoal.llm.lexical_search import search_documents
from shoal.llm.near_documents import near_duplicate_groups, without_near_duplicates
from shoal.llm.near_vectors import near_vector_groups
from shoal.llm.packing import cut_documents, pack_pieces, packing_digests
from shoal.llm.passages import repeated_passages, without_repeated_passages
from shoal.llm.perplexity import quality_report
from shoal.llm.staging import bound_batches
from shoal.llm.toxicity import THRESHOLD, held_out, score_toxicity, toxicity_report, train
from shoal.llm.url_filter import Rule, judge_urls
from shoal.llm.web_archives import archive_round_trip

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    Rule.parse("allow", "org/"),
    Rule.parse("block", "example.org/es/"),
    Rule.parse("block", "example.org/en/1"),
    Rule.parse("allow", "com/fr/"),
    Rule.parse("block", "com/de/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"), words=2, threshold=Fraction(4, 5))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trust its host has."""
    return judge_urls(read(spark, data_dir, "pages"), list(URL_RULES))


def exact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_duplicate_groups(read(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    return round_trip_digests(read(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    return toxicity_report(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return near_vector_groups(read(spark, data_dir, "embeddings"), least_cosine=0.98)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing_digests(read(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY))


def passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best."""
    return search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its archive record gives it back, with equal payloads stored once."""
    return archive_round_trip(read(spark, data_dir, "pages"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal or slightly edited lines, and the one of each that stays."""
    return line_groups(read(spark, data_dir, "documents"))


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(read(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity, held against what trusted documents of its language have."""
    return quality_report(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    bound_batches(spark)
    labels = read(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, train(docs, labels))
    return scored.where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is at least 80% alike in five-word shingles."""
    bound_batches(spark)
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document has too; ``n_chars``, if there, follows the text."""
    bound_batches(spark)
    cut = without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences of 2048 tokens."""
    bound_batches(spark)
    return pack_pieces(cut_documents(docs, tokenizer_file(WORD_VOCABULARY)))
