"""The corpus operators over the stored tables of a data folder, with production settings.

Each function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dassflow.llm.bpe import byte_bpe
from dassflow.llm.decontaminate import contamination
from dassflow.llm.language import LanguageModel, fit_languages, language_of
from dassflow.llm.library_tokens import library_encoder
from dassflow.llm.lm_score import lm_scores
from dassflow.llm.packing import pack_pieces, token_pieces
from dassflow.llm.quality import quality_verdicts
from dassflow.llm.simhash import near_duplicates
from dassflow.llm.tokenfile import read_token_files, write_token_files
from dassflow.llm.toxicity import fit_lexicon, toxicity_of
from dassflow.llm.url_lists import page_verdicts
from dassflow.runtime import fresh_path
from dassflow.sources.tables import read_table

END_OF_DOCUMENT = 1
WINDOW_WORDS = 10
SIMHASH_WORDS, SIMHASH_RADIUS = 4, 4
SEQUENCE_TOKENS, END_OF_PACKED = 1024, 2

TOXIC_FROM = 0.7


def hash_fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def language_model(spark: SparkSession, base: str) -> LanguageModel:
    """Languages learned from three quarters of the labelled documents."""
    return fit_languages(read_table(spark, base, "documents").where(~hash_fold(4, 2)))


def toxicity_function(spark: SparkSession, base: str) -> Callable[[Column], Column]:
    """Toxicity score learned from two thirds of the labelled documents."""
    labels = read_table(spark, base, "labels").where(~hash_fold(3, 1))
    return toxicity_of(fit_lexicon(read_table(spark, base, "documents"), labels))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    predicted = language_of(language_model(spark, base))(F.col("text"))
    found = read_table(spark, base, "documents").select("doc_id", hash_fold(4, 2).alias("held_out"), predicted.alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    score = toxicity_function(spark, base)(F.col("text"))
    scored = read_table(spark, base, "documents").select("doc_id", hash_fold(3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document and whether it is kept under the certified cutoffs."""
    return quality_verdicts(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token-id files, read the files back, and give each document's place, length and CRC."""
    folder = fresh_path(spark, "token-files")
    encode = library_encoder(spark, tokenizer_path("word_bpe_49k.json"), end_id=END_OF_DOCUMENT)
    manifest = write_token_files(read_table(spark, base, "documents"), encode, folder)
    read = read_token_files(manifest, folder)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark, and the items they come from."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), WINDOW_WORDS)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base, "documents"), SIMHASH_WORDS, SIMHASH_RADIUS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean log-score of every document's words after the two before them, under the counts of all other documents."""
    return lm_scores(read_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Entries of the block and allow lists that covered each captured page when it was fetched, and the verdict."""
    captures = read_table(spark, base, "page_captures").select("capture_id", "url", "fetched_at")
    return page_verdicts(captures, read_table(spark, base, "url_list_entries")).select("capture_id", "entry_ids", "verdict")


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, decode its ids, and give the number of ids and digests of both."""
    encode, decode = byte_bpe(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    ids = read_table(spark, base, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", decode(F.col("ids"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document, or of every piece of a long one, in sequences of at most 1024 tokens."""
    encode = library_encoder(spark, tokenizer_path("byte_bpe_50k.json"), end_id=END_OF_PACKED)
    pieces = token_pieces(read_table(spark, base, "documents"), encode, SEQUENCE_TOKENS)
    path = fresh_path(spark, "token-pieces")
    numbered = pieces.select(F.monotonically_increasing_id().alias("piece_id"), "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    numbered.write.parquet(path)
    packed = pack_pieces(spark.read.parquet(path), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
