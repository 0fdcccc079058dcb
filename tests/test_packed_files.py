"""Test that packed file tables are read in limited memory and large files are repartitioned."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burdenhouse.sources.dumps import packed_dump_rows
from burdenhouse.sources.packed import LARGE_FILE_BYTES_KEY
from burdenhouse.sources.tables import read_table, stream_table
from tests.support import add_parquet_file, settings, write_tables

BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"

SMALL_HEAP_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from burdenhouse.plans.quality.files import dump_file_audit, resent_files
from burdenhouse.sources.tables import stream_table

small = {"spark.driver.memory": "600m", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[2]").config(map=small).getOrCreate()
assert resent_files(spark, sys.argv[1]).count() == 399
assert dump_file_audit(spark, sys.argv[1]).groupBy().sum("size_bytes").first()[0] == 400 << 21
files = stream_table(spark, sys.argv[1], "dump_files").writeStream.format("noop")
files.trigger(availableNow=True).start(checkpointLocation=sys.argv[2]).awaitTermination()
"""


def test_untuned_session_reads_files_whose_total_size_exceeds_heap(tmp_path):
    content = pa.DictionaryArray.from_arrays([0] * 400, [b"x" * (1 << 21)])
    files = {"file_id": range(400), "country_code": ["USA"] * 400, "content": content}
    options = {"dictionary_pagesize_limit": 1 << 23, "store_schema": False}
    pq.write_table(pa.table(files), tmp_path / "dump_files.parquet", **options)
    add_parquet_file(tmp_path, "csv_files", [])
    command = [
        sys.executable,
        "-c",
        SMALL_HEAP_SCRIPT,
        tmp_path,
        tmp_path / "checkpoint",
    ]
    subprocess.run(command, check=True, timeout=300, cwd=Path(__file__).parents[1])


def test_read_preserves_caller_session_and_batch_size(spark, small_dir):
    original_batch_size = spark.conf.get(BATCH_SIZE_KEY)
    read_table(spark, small_dir, "dump_files").createOrReplaceTempView("packed")
    assert (
        spark.table("packed").count() > 0
        and spark.conf.get(BATCH_SIZE_KEY) == original_batch_size
    )


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_large_file_is_repartitioned_in_multi_split_scan(spark, tmp_path, read):
    files = [
        dict(
            file_id=row_count,
            content=b"INSERT INTO t VALUES " + b",".join([b"(1)"] * row_count),
        )
        for row_count in (10, 1_000)
    ]
    input_dir = write_tables(tmp_path, dump_files=files)
    with settings(
        spark, {LARGE_FILE_BYTES_KEY: 1_000, "spark.sql.files.maxPartitionBytes": 64}
    ):
        df = packed_dump_rows(read(spark, input_dir, "dump_files"))
        df = df.withColumn("task", F.spark_partition_id())
        if df.isStreaming:
            writer = df.writeStream.trigger(availableNow=True)
            writer.start(
                f"{input_dir}/rows", checkpointLocation=f"{input_dir}/progress"
            ).awaitTermination()
            df = spark.read.parquet(f"{input_dir}/rows")
        file_stats = df.groupBy("file_id").agg(
            F.count("*"), F.count_distinct("task") > 1
        )
        assert sorted(file_stats.collect()) == [(10, 10, False), (1_000, 1_000, True)]
