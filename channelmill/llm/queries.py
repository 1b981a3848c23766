"""Jobs that run each operator on the tables in a data directory, using production parameters.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text) and `pages`
(page_id, url, html). Tokenizer files are loaded from TOKENIZER_DIR unless an explicit path is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.llm.decontamination import contamination_report
from channelmill.llm.documents import assign_fold, read_corpus_table
from channelmill.llm.exact_dedup import find_exact_duplicates
from channelmill.llm.html_text import extract_main_text
from channelmill.llm.lm_scoring import SubwordModel, score_documents
from channelmill.llm.packing import chunk_documents, pack_sequences
from channelmill.llm.pii import detect_pii
from channelmill.llm.pii_labelers import SPAN_FINDERS
from channelmill.llm.simhash import find_near_duplicates
from channelmill.llm.substring_dedup import deduplicate_substrings
from channelmill.llm.token_files import read_token_files, write_token_files
from channelmill.llm.tokens import Tokenization, vocabulary_file
from channelmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from channelmill.workspace import scratch_path

BYTE_BPE = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that also occur in a document with a lower id, and report what was removed."""
    return deduplicate_substrings(read_corpus_table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, including the matched items and their positions."""
    return contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    return build_packing_plan(read_corpus_table(spark, data_dir), tokenizer_file)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels in the 25% `held_out` split are excluded from training."""
    scores_df = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(finder.kind) for finder in SPAN_FINDERS if finder.base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its near-duplicate cluster (Hamming distance <= 4)."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's position and checksum."""
    folder = folder or scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        folder,
        _load_tokenization(spark, tokenizer_file),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the document with identical text and the largest id."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a subword model trained without the 10% `held_out` split."""
    model = SubwordModel.from_file(vocabulary or vocabulary_file(SUBWORD_VOCABULARY))
    return score_documents(
        read_corpus_table(spark, data_dir), model, _is_held_out(10, 0)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out(4, 2)
    )
    return train_toxicity(read_corpus_table(spark, data_dir), train_labels_df)


def build_packing_plan(
    docs_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack `docs_df` into sequences, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks_df = chunk_documents(
        docs_df, _load_tokenization(docs_df.sparkSession, tokenizer_file)
    )
    return pack_sequences(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _is_held_out(num_folds: int, number: int) -> Column:
    return assign_fold(F.col("doc_id"), num_folds).eqNullSafe(number)


def _load_tokenization(spark: SparkSession, tokenizer_file: str | None) -> Tokenization:
    return Tokenization.from_file(spark, tokenizer_file or vocabulary_file(BYTE_BPE))
