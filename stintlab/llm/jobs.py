"""Jobs that run each corpus operator with its production settings on a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and
`embeddings.parquet` (vec_id, embedding). The jobs report on every row and replace long outputs
with digests. Call the operators directly to get the full texts, spans and token ids.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from stintlab.llm.collocations import mine_collocations, top_n_per_language
from stintlab.llm.language_model import score_documents
from stintlab.llm.license_rules import SIGNATURES
from stintlab.llm.licenses import scan_licenses
from stintlab.llm.mixing import MixConfig, plan_mix
from stintlab.llm.packing import pack_sequences, pad_sequences, explode_pieces
from stintlab.llm.pieces import encode_texts
from stintlab.llm.pii import pseudonymize
from stintlab.llm.quality import evaluate_quality
from stintlab.llm.repeats import remove_repeats
from stintlab.llm.search import top_inner_products
from stintlab.llm.secret_scan import find_secrets
from stintlab.llm.simhash import find_near_duplicates
from stintlab.llm.spelling import group_spellings, extract_words

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20
DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 200
FOLDS, HELD_OUT_FOLD = 7, 2
PHRASE_COUNT = 100
PHRASE_WORDS = 5
ABSORBED_PERCENT = 100
TOP_PHRASES = 2000
WORD_LETTERS, WORD_COUNT, FORM_RATIO = 5, 3, 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Baseline rules, reported separately so that results stay comparable as the rule tables grow.
BASE_LICENSE_PHRASES = ("cc by", "general public license", "all rights reserved")
BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_QUALITY_RULES = ("too_short", "repeated_words")

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.stintlab.llm.pseudonymSecret"
FALLBACK_PSEUDONYM_KEY = "public key for trial runs"

log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_pseudonym_key(spark: SparkSession, required: bool = False) -> str:
    """Return the session's pseudonymization key, or an insecure default unless `required`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key and required:
        raise ValueError(
            f"set {PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    if not key:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or FALLBACK_PSEUDONYM_KEY


def build_piece_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` and report each piece's position and the CRC-32 of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    pieces = explode_pieces(_pack_documents(docs, tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def build_padded_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token id sequences described by `build_piece_report`, padded with `END_ID`."""
    return pad_sequences(_pack_documents(docs, tokenizer_dir), SEQUENCE_TOKENS, END_ID)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into padded sequences of token ids, ready for training."""
    return build_padded_sequences(read_documents(spark, data_dir), tokenizer_dir)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece."""
    return build_piece_report(read_documents(spark, data_dir), tokenizer_dir)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself.

    Components are quantized first (scaled by 64 and floored) so that scores and ties are exact.
    The job fails if a component or a score overflows 64 bits.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * VECTOR_SCALE
        overflow_error = raise_error("a scaled component does not fit into 64 bits")
        quantized = when(F.abs(scaled) < 2.0**63, floor(scaled))
        return quantized.when(F.abs(scaled) < float("inf"), overflow_error)

    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the number and kinds of replacements."""
    docs = pseudonymize(read_documents(spark, data_dir), get_pseudonym_key(spark))
    kinds = col("pii_kinds")
    n_replaced = size(kinds).cast("bigint").alias("n_replaced")
    return docs.select(
        "doc_id", "text", n_replaced, _join_sorted_distinct(kinds).alias("kinds")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix 1.5 times the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), DEFAULT_MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of repeated 200-byte substrings and summarize each remaining text.

    `n_later_bytes` is the number of bytes that would be removed if first occurrences were kept.
    """
    deduplicated = remove_repeats(
        read_documents(spark, data_dir), MIN_REPEAT_BYTES, keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_later_bytes",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a language model trained on six of the corpus's seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    scored = score_documents(read_documents(spark, data_dir), fold != HELD_OUT_FOLD)
    held_out = (~col("is_training")).alias("held_out")
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", held_out, *count_cols, "base_score", "score", "perplexity"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each text and where the three baseline phrases match."""
    base_rule_ids = [
        i for i, rule in enumerate(SIGNATURES) if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_detections["label"]).alias("base_labels"),
        _join_sorted_distinct(concat(base_detections["label"], "licenses")).alias(
            "labels"
        ),
        col("confidence").alias("score"),
        _join_sorted_distinct(col("licenses")).alias("licenses"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per text, with counts and a digest for the three baseline kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's word, symbol and repeat counts and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        arrays_overlap("failed_rules", lit(list(BASE_QUALITY_RULES))).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language with at least 100 occurrences."""
    docs = read_documents(spark, data_dir)
    collocations = mine_collocations(docs, PHRASE_COUNT, PHRASE_WORDS, ABSORBED_PERCENT)
    count_cols = ["a", "l", "r", "n"]
    return top_n_per_language(collocations, TOP_PHRASES).select(
        "lang", "rank", "phrase", *count_cols, "score"
    )


def build_spelling_report(occurrences: DataFrame) -> DataFrame:
    """Group spelling variants of words with at least five letters and three occurrences."""
    return group_spellings(occurrences, WORD_LETTERS, WORD_COUNT, FORM_RATIO)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the corpus with the more frequent spelling that it probably stands for."""
    return build_spelling_report(extract_words(read_documents(spark, data_dir)))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through SentencePiece and return digests of the ids and decoded text."""
    model_path = _resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE)
    return encode_texts(
        read_documents(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _pack_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    return pack_sequences(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _join_sorted_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
