"""Full-table jobs that run the corpus operators with their production settings.

Each job takes a session and the directory containing ``documents``, ``labels``, ``benchmark`` and
``pages`` as ``<name>.parquet``. Long outputs are reduced to digests for comparison across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm import toxicity
from petrichor.llm.decontamination import find_contamination
from petrichor.llm.host_reputation import fit_reputation, classify_urls, label_pages
from petrichor.llm.jaccard_join import link_documents
from petrichor.llm.language import fit_languages, identify_languages
from petrichor.llm.license_templates import KEY_PHRASES
from petrichor.llm.licenses import scan_licenses
from petrichor.llm.packing import pack
from petrichor.llm.pii import VALIDATED_KINDS, find_personal_data
from petrichor.llm.quality import assess_quality
from petrichor.llm.tokenizing import token_pieces
from petrichor.llm.web_archives import (
    base32_sha1,
    locate_records,
    read_records,
    write_packages,
)
from petrichor.sources.workspace import materialize, scratch_folder

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of documents held out from training. A null doc_id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages, documents, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages, fit_reputation(label_pages(pages, documents, labels)), URL_RULES
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII counts and digest, plus all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*VALIDATED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions and the labels of all matching templates."""
    names = [template.name for template in KEY_PHRASES]
    phrases = F.filter("matches", lambda match: match.template.isin(names))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at word-trigram Jaccard >= 0.9."""
    return link_documents(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def archive_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WACZ, read them back and return each page's record metadata.

    Size and digest are computed from the payload read back. A revisit record uses the payload of
    the response it refers to.
    """
    pages = read_table(spark, data_dir, "pages")
    manifest = write_packages(pages, output_dir or scratch_folder(spark))
    records = materialize(
        read_records(locate_records(manifest)).select(
            F.col("fields")["warc-page-id"].cast("bigint").alias("page_id"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("stored_in"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = materialize(
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return (
        revisits.join(originals, "stored_in", "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction (1 at or above the threshold)."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with ``p_good >= 0.5`` as kept, unless too short or too repetitive."""
    fails_heuristics = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_heuristics.alias("base_failed"),
        (~fails_heuristics & (F.col("p_good") >= 0.5)).alias("kept"),
        "p_good",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence, replacing its token ids with a checksum.

    ``tokenizer_dir`` contains ``TOKENIZER_FILE`` and defaults to the TOKENIZER_DIR env variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for the full documents table."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)
