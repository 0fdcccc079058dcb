"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the corpus directory.
All stages preserve their input columns, regardless of name, and return no rows for empty input.
Each stage first releases memory freed by earlier work, which would otherwise accumulate over
the session.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.llm.corpus import read_corpus, make_temp_column_name
from burdenhouse.llm.decontamination import drop_contaminated_documents, find_leaks
from burdenhouse.llm.line_dedup import dedup_lines
from burdenhouse.llm.mixing import apply_mix_plan
from burdenhouse.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from burdenhouse.llm.quality_classifier import filter_by_quality
from burdenhouse.llm.queries import (
    QUALITY_THRESHOLD,
    build_quality_model,
    plan_weighted_mix,
)
from burdenhouse.operators.staging import (
    materialize,
    release_scratch_tables,
    scratch_scope,
)
from burdenhouse.session import build_session, return_freed_memory


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null and empty texts are scored as usual."""
    return_freed_memory(spark)
    model = build_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line per near-duplicate cluster and drop documents whose lines are all removed.

    Documents that had no lines to begin with are kept, and duplicate rows are collapsed into one.
    """
    return_freed_memory(spark)
    lines_col, removed_col = count_cols = make_temp_column_name(
        docs, "n_lines"
    ), make_temp_column_name(docs, "n_removed")
    return (
        dedup_lines(docs, counts=count_cols)
        .filter((F.col(removed_col) < F.col(lines_col)) | (F.col(lines_col) == 0))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop(*count_cols)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID per cluster. Texts without words form one cluster."""
    return_freed_memory(spark)
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return_freed_memory(spark)
    leaks = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    return drop_contaminated_documents(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the mix plan, numbering repeats in `copy`. Null counts as a source."""
    return_freed_memory(spark)
    return apply_mix_plan(docs, plan_weighted_mix(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scratch:
            output_df = materialize(stage(spark, docs, sf_dir))
            scratch.remove(output_df)
        release_scratch_tables(docs)
        docs = output_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
