"""Jobs that run the corpus operators on the full ``documents`` or ``embeddings`` table in a data directory.

Each job returns a compact report, with hashes in place of large outputs such as token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm import bpe, language, packing, quality, search, suffix_tree
from pricemart.llm.licenses import scan_licenses
from pricemart.llm.near_duplicates import group_near_duplicates
from pricemart.llm.sharding import assign_shards
from pricemart.llm.token_counts import count_tokens
from pricemart.operators.evaluation import repartition_if_small

__all__ = [
    "nearest_embeddings",
    "document_quality",
    "document_languages",
    "bpe_round_trip",
    "document_token_counts",
    "license_notices",
    "document_shards",
    "document_likelihoods",
    "packed_pieces",
    "near_duplicate_groups",
]

SEQUENCE_TOKENS = 4096
_END_OF_DOCUMENT_ID = 1
_TOKEN_LIMIT = 1024
# Notices whose exact matches are reported separately.
_BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if its files are too small to split."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given deterministic fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth vector by quantized inner product."""
    vectors = search.quantize(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=64
    )
    return search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and filter result, using references fitted on the corpus."""
    docs = read_documents(spark, data_dir)
    return quality.evaluate_quality(docs, quality.fit_references(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth is ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and hash both results."""
    vocabulary = bpe.Vocabulary.read(
        _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    ids = F.col("ids")
    ids_csv = F.replace(F.replace(F.to_json(ids), F.lit("[")), F.lit("]"))
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the 1,024-token limit."""
    tokenizer_path = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > _TOKEN_LIMIT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    The base columns describe exact matches of three common notices, and ``labels`` covers all matches.
    ``score`` is 1 minus the best match's edits per character, or 0 if there are no matches.
    """

    def build_labels_expr(column: str) -> str:
        return f"array_join(array_sort(array_distinct({column}.label)), ',')"

    base_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*_BASE_PHRASES),
    )
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        f"{build_labels_expr('base')} AS base_labels",
        f"{build_labels_expr('notices')} AS labels",
        "coalesce(array_max(transform(notices, n -> 1D - n.edits / length(n.phrase))), 0D) AS score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, clustered by length, layout and script.

    All dimensions derive from the text, so identical texts share a shard unless there are too many to fit.
    """
    text = F.coalesce("text", F.lit(""))
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        (F.length(text) + 1).alias("characters"),
        F.size(F.split(text, "\n")).alias("lines"),
    )
    size = F.col("size")
    dimensions = [F.log(size), F.log(size / F.col("lines")), F.col("characters") / size]
    return assign_shards(
        doc_stats, dimensions, size, F.col("text_crc32"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a suffix tree. One seventh is ``held_out`` of training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    tree = suffix_tree.fit_suffix_tree(docs.where(~held_out))
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document, or chunk of a long document, in packed 4,096-token sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the ``packed_pieces`` report for ``docs``, replacing each chunk's token ids with a checksum."""
    tokenizer_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    chunks = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, _END_OF_DOCUMENT_ID
    )
    return packing.assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(read_documents(spark, data_dir))
