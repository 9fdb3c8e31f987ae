"""Report queries that run each corpus operator on a data directory's full `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from lagline.llm.decontamination import find_benchmark_passages
from lagline.llm.frames import create_temp_folder
from lagline.llm.languages import fit_language_model, identify_languages
from lagline.llm.lm_scoring import score_with_attention
from lagline.llm.mixing import assign_cyclic_weights, mix_sources
from lagline.llm.near_duplicates import group_near_duplicates
from lagline.llm.repeated_spans import remove_repeated_spans
from lagline.llm.sharding import write_shards
from lagline.llm.texts import text_bytes
from lagline.llm.token_files import read_token_files, write_token_files
from lagline.llm.toxicity import fit_toxicity, score_toxicity

# Default mix: source weights cycle through 3, 1 and 2, with a total budget of 1.5x the corpus size.
WEIGHT_CYCLE = (3, 1, 2)
MIX_OPTIONS = {"total_share": 1.5, "max_copies": 2}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text", *columns)


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    """Flag documents whose id hashes to `held_out_fold`. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(held_out_fold).alias("held_out")


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return `output_dir` if set, or a new temporary path that lasts until the application ends."""
    return output_dir or f"{create_temp_folder(spark, 'output').path}/{name}"


def export_tokens(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read them back to report each document's offset and checksum."""
    path = _resolve_output_path(documents.sparkSession, output_dir, "tokens")
    write_token_files(documents, path)
    stored = read_token_files(documents.sparkSession, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as token ids and report their offsets, token counts and checksums."""
    return export_tokens(_read_documents(spark, data_dir), output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target under the default mix."""
    documents = _read_documents(spark, data_dir, "source")
    mixed = mix_sources(
        documents, assign_cyclic_weights(documents, WEIGHT_CYCLE), **MIX_OPTIONS
    )
    size_exprs = ("size", "source_size", "target", "size * copies AS taken")
    return mixed.selectExpr("doc_id", *size_exprs, "copies", "probability")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages found in an earlier document and summarize removals per document."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the expected severity of every document."""
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity(documents, read_corpus_table(spark, data_dir, "labels"))
    return (
        score_toxicity(documents, model)
        .drop("text")
        .withColumn("toxic", col("grade") > 0)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    documents = _read_documents(spark, data_dir, "lang", _is_held_out(3, 1))
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(languages) AS n_languages"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share 85% of their four-word shingles."""
    grouped = group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attention model on six sevenths of the documents, and score all of them."""
    return score_with_attention(
        _read_documents(spark, data_dir, _is_held_out(7, 2)), ~col("held_out")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Write all documents to shards balanced by row count and report the shard assignments."""
    path = _resolve_output_path(spark, output_dir, "shards")
    return write_shards(read_corpus_table(spark, data_dir), path, shards).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # With bounded loads, a row's shard depends on other rows and can't be derived from its key.
        lit(None).cast("int").alias("grown_shard"),
    )
