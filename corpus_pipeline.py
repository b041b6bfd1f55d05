"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All but the last return the `documents` schema; extra columns are dropped.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, xxhash64

from stintlab.llm import jobs
from stintlab.llm.mixing import mix_sources
from stintlab.llm.pii import pseudonymize
from stintlab.llm.quality import drop_low_quality
from stintlab.llm.simhash import drop_near_duplicates
from stintlab.llm.tables import store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently on their full text, so duplicates all get the same outcome.
    """
    return drop_low_quality(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID from each group of exact or near duplicates.

    Null and empty texts form a single group. Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and null texts.

    Texts are scanned without truncation, and duplicate rows get the same pseudonyms.
    """
    return _recompute_n_chars(
        pseudonymize(docs.select(*COLUMNS), jobs.get_pseudonym_key(spark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its quota, emitting a document once per sampled epoch with the same ID.

    Texts with no words are dropped. Rows are shuffled; otherwise packing would fill a task's
    sequences from one source and place both epochs of a document next to each other. Duplicate
    rows count separately, and a long text is truncated only if it crosses its source's quota.
    """
    mixed_df = mix_sources(docs.select(*COLUMNS), jobs.DEFAULT_MIX_CONFIG)
    return _recompute_n_chars(mixed_df.repartition(xxhash64("doc_id", "text", "epoch")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return a report of the pieces.

    Null text is treated as empty. A text longer than one sequence is first split into
    full-length sequences.
    """
    return jobs.build_piece_report(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared directory."""
    return _apply(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return padded sequences of token IDs instead of the piece report.

    The output contains the pseudonyms, so the session must configure its own pseudonym key.
    """
    jobs.get_pseudonym_key(spark, required=True)
    return jobs.build_padded_sequences(_apply(STAGES[:-1], spark, sf_dir))


def _apply(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)
