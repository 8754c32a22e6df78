"""Predefined queries over a folder containing the ``documents``, ``labels`` and ``conversations`` tables.

Each query takes a Spark session and the folder, runs one operator on the whole corpus and returns the full result,
with checksums in place of long texts and id lists. Vocabularies are loaded from the ``TOKENIZER_DIR`` directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    when,
)

from gazelake.llm.corpus import select_id_and_text
from gazelake.llm.decision_lists import classify_by_rules
from gazelake.llm.digests import compute_id_list_digests
from gazelake.llm.exact_dedup import StreamingDeduplicator
from gazelake.llm.jaccard_join import cluster_near_duplicates
from gazelake.llm.lm_scoring import score_corpus
from gazelake.llm.prefix_trie import PrefixTrie, build_trie
from gazelake.llm.rendezvous import assign_shards, shard_for_key
from gazelake.llm.secret_scan import (
    SECRET_PATTERNS,
    SecretScanner,
    format_spans,
    find_secrets,
)
from gazelake.llm.shingles import SimilarityConfig
from gazelake.llm.site_quality import classify_quality
from gazelake.llm.substring_dedup import remove_repeated_substrings
from gazelake.llm.tiered_packing import pack_in_tiers
from gazelake.llm.token_alignment import compute_link_statistics
from gazelake.llm.token_files import write_token_files
from gazelake.llm.tokenization import (
    BpeTokenizer,
    encode_documents,
    load_tokenizer,
    get_vocabulary_path,
)
from gazelake.llm.tokenizer_pair import TokenizerPair
from gazelake.scratch import new_temp_path, materialize
from gazelake.sources.tables import read_table, read_tables

# End-of-document token id, appended to every packed document.
END_ID = 1

_NUM_SHARDS = 8


def load_default_tokenizer() -> BpeTokenizer:
    return load_tokenizer(get_vocabulary_path("byte_bpe_50k.json"))


def load_default_scanner() -> SecretScanner:
    return SecretScanner.from_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def load_default_tokenizer_pair() -> TokenizerPair:
    return TokenizerPair.from_files(
        get_vocabulary_path("byte_bpe_50k.json"),
        get_vocabulary_path("piece_bpe_32k.model"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(words=4, threshold=0.85),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in training sequences of 512, 1,024 and 2,048 tokens."""
    return pack_in_tiers(
        read_table(spark, folder, "documents"),
        load_default_tokenizer(),
        END_ID,
        with_ids=False,
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, return the number of documents with identical text and the one kept (the largest id)."""
    deduplicator = StreamingDeduplicator(
        spark, f"{folder}/documents.parquet", new_temp_path(spark, "exact-dedup")
    )
    return (
        deduplicator.catch_up()
        .decisions()
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, return counts and a digest of the known-pattern secrets, and the spans of all secrets.

    A known-pattern span covers the whole match, so an assignment's span includes the variable name.
    """
    findings = find_secrets(
        read_table(spark, folder, "documents"),
        replace(load_default_scanner(), whole_matches=True),
    )
    pattern_matches = F.filter(
        "secrets", lambda secret: secret.kind.isin(*SECRET_PATTERNS)
    )
    counts = {
        kind: F.size("secrets") - F.size(array_remove("secrets.kind", kind))
        for kind in SECRET_PATTERNS
    }
    return findings.select(
        "doc_id",
        *[count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()],
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded = encode_documents(
        read_table(spark, folder, "documents"),
        load_default_tokenizer(),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token id matrices to a new shared temp folder and return the index of piece locations."""
    docs = read_table(spark, folder, "documents")
    return write_token_files(
        docs, load_default_tokenizer(), new_temp_path(spark, "token-files"), END_ID
    ).read("index")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the base and learned rules."""
    verdicts, _ = classify_by_rules(*read_tables(spark, folder, "documents", "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and an attention model, with a 1/7 holdout split."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    scores, _ = score_corpus(
        read_table(spark, folder, "documents"), load_default_tokenizer(), held_out
    )
    return scores


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a digest of the rest."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents"), length=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remaining")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using ``source`` as host and ``lang`` as path."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    return classify_quality(docs, labels, host=col("source"), path=col("lang")).drop(
        "row_key"
    )


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and its subtree's deduplication savings."""
    return trie_report(build_trie(read_table(spark, folder, "conversations")))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the conversation ids that end there. Bytes count as tokens."""
    ending_digests = compute_id_list_digests(trie.endings, "prefix", "conv_id")
    return trie.nodes.join(ending_digests, "prefix", "left").select(
        *["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"],
        col("saved_bytes").alias("saved_tokens"),
        coalesce("digest", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers, with the corpus frequency of linked token ids."""
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    documents = compute_link_statistics(
        read_table(spark, folder, "documents"), load_default_tokenizer_pair(), digest
    ).documents
    return documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents by id to eight equal-weight shards; return the shard, slot and shard after adding a ninth."""
    docs = select_id_and_text(read_table(spark, folder, "documents"))
    key = col("doc_id")
    size = (octet_length("text").cast("long") + 1).alias("size")
    records = materialize(
        docs.select(
            key, size, crc32("text").alias("text_crc32"), lit("key").alias("law")
        )
    )
    assigned = assign_shards(
        records, key, _NUM_SHARDS, ties=[col("size"), col("text_crc32")]
    )
    return assigned.withColumn("grown_shard", shard_for_key(key, _NUM_SHARDS + 1))
