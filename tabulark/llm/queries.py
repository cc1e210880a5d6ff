"""The text jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm import (benchmark_overlap, exact_copies, languages, leaked_secrets,
                          near_copies, packing, page_text, personal_data, quality, ranked_search,
                          source_mixing, toxicity, whitening)
from tabulark.sources.tables import read_table


#: States in DuckDB's dialect what :func:`benchmark_search` returns.
SEARCH_SQL = resources.files("tabulark.llm").joinpath("ranked_search.sql").read_text()


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the 50k byte-level BPE
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json())


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they spoil."""
    return benchmark_overlap.measure_overlap(read_table(spark, folder, "documents"),
                                             read_table(spark, folder, "benchmark"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving document of every group of equal texts."""
    return exact_copies.mark_copies(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked credentials in every document."""
    return leaked_secrets.find_secrets(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return languages.identify_languages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    return quality.score_quality(read_table(spark, folder, "documents"),
                                 read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with evidence."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"),
                                   read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"))
    return (mixed.groupBy("source", "source_row", "doc_id", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Uncorrelated components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
