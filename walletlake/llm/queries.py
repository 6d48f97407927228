"""Jobs over the text, page and vector tables of one folder.

Each takes the session and the folder that holds ``<table>.parquet``, applies one
operator of this package to the whole table and returns its result in a compact
form: positions, counts and checksums instead of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm.decontamination import find_benchmark_text
from walletlake.llm.language_id import identify_language
from walletlake.llm.manifest import build_manifest, proof_digest, root_from, row_digest
from walletlake.llm.packing import pack_documents
from walletlake.llm.page_text import article_text, extract_page_text, host_of
from walletlake.llm.personal_data import BASE_KINDS, find_personal_data
from walletlake.llm.repeated_text import remove_repeats
from walletlake.llm.simhash import near_duplicates
from walletlake.llm.token_counts import count_tokens
from walletlake.llm.token_files import read_token_files, write_token_files
from walletlake.llm.tokens import default_tokenizer
from walletlake.llm.top_k import top_k_search
from walletlake.llm.toxicity import score_toxicity
from walletlake.llm.vector_codes import codebooks_digest, encode_vectors, with_label_errors
from walletlake.session import new_run_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, source_dir, "documents"), default_tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed files, read them back, and describe each document's ids."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(table(spark, source_dir, "documents"), folder, default_tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and a digest of the items found."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end_word"] - hit["first_word"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    return near_duplicates(table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of personal data per kind and the place of every span in each document."""
    found = find_personal_data(table(spark, source_dir, "documents").select("doc_id", "text"), masked=False)
    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = extract_page_text(table(spark, source_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth vector, the five other vectors with the highest inner product."""
    vectors = table(spark, source_dir, "embeddings")
    return top_k_search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup, its address suffix and its host."""
    pages = table(spark, source_dir, "pages")
    host = host_of("url")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    rows = pages.select(F.col("page_id").alias("key"), F.col("html").alias("text"), declared.alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))
    return identify_language(rows, read=article_text).withColumnRenamed("key", "page_id")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and subword tokens of every document."""
    return count_tokens(table(spark, source_dir, "documents"), default_tokenizer("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document an earlier one already holds, and a checksum of what is left."""
    found = remove_repeats(table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A Merkle proof for every document, and whether it still holds after a change to every third one's text.

    The change turns capital letters of the alphabet from A to Z into small ones.
    """
    docs = table(spark, source_dir, "documents")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, small).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "lang", row_digest(*fields, F.col("text")).alias("digest"), row_digest(*fields, changed).alias("now"))
    proven = build_manifest(rows, F.col("digest"), tree="lang", order="doc_id", keep=["doc_id", "now"])
    folded = root_from(F.col("now"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector as sixteen one-byte codes, with its squared error and that of all vectors of its label."""
    codes, codebooks = encode_vectors(table(spark, source_dir, "embeddings"))
    return with_label_errors(codes).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                                           F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
