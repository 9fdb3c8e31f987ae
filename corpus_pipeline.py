"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the `documents`, `labels` and `benchmark` tables. Every stage except
the last preserves its input's schema and row values, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lagline.llm.decontamination import drop_contaminated
from lagline.llm.frames import fold_materialized
from lagline.llm.mixing import assign_cyclic_weights, resample
from lagline.llm.near_duplicates import drop_near_duplicates
from lagline.llm.queries import (
    MIX_OPTIONS,
    WEIGHT_CYCLE,
    export_tokens,
    read_corpus_table,
)
from lagline.llm.toxicity import drop_toxic, fit_toxicity
from lagline.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts score lowest.

    The model is trained on all labelled documents in `sf_dir`, whether or not they are in `docs`.
    """
    training_dfs = read_corpus_table(spark, sf_dir), read_corpus_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, fit_toxicity(*training_dfs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% five-word shingle similarity).

    Texts with no words are never near-duplicates and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, each at most twice, so word counts per source match the default weights.

    A null source is treated as its own source. Texts with no words add nothing to the counts.
    """
    return resample(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_OPTIONS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token ids and return their locations and checksums.

    A null or empty text is encoded as just the end-of-text token.
    """
    return export_tokens(docs, output_dir)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing to Parquet between stages.

    Token files are written to `output_dir`, which must be a new directory. If it is omitted, they
    are written to the shared directory and kept until the application exits.
    """
    *transform_stages, export_stage = (stage for _, stage in STAGES)
    documents = read_corpus_table(spark, sf_dir)
    curated_docs = fold_materialized(
        documents, lambda docs, stage: stage(spark, docs, sf_dir), transform_stages
    )
    return export_stage(spark, curated_docs, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_dir", help="a new folder for the token files")
    options = parser.parse_args()
    written = run(build_session(), options.data_dir, options.output_dir)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
