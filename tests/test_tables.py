"""Table writes: codecs, files per partition, append and whole replacement."""

import os

from campuslake.sources.tables import APPEND, REPLACE_WHOLE, read_table, write_table

SCHEMA = "v long, dt string, dn string"


def _frame(spark, n=200):
    rows = [(i, f"d{i % 2}", f"s{i % 3}") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(8)


def _files(root, name):
    out = []
    for folder, _dirs, files in os.walk(os.path.join(root, name)):
        out += [os.path.join(folder, f) for f in files if f.endswith(".parquet")]
    return out


def test_codec_is_selectable(spark, scratch_dir):
    write_table(_frame(spark), scratch_dir, "gz", codec="gzip")
    write_table(_frame(spark), scratch_dir, "plain", codec="none")
    assert all(f.endswith(".gz.parquet") for f in _files(scratch_dir, "gz"))
    assert not any(".snappy." in f or ".gz." in f for f in _files(scratch_dir, "plain"))


def test_files_per_partition_are_capped(spark, scratch_dir):
    write_table(_frame(spark), scratch_dir, "capped", max_files=2)
    per_partition = {}
    for f in _files(scratch_dir, "capped"):
        per_partition.setdefault(os.path.dirname(f), []).append(f)
    assert len(per_partition) == 6 and all(len(v) <= 2 for v in per_partition.values())


def test_append_and_whole_replacement(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    write_table(_frame(spark, 10), scratch_dir, "t", mode=APPEND)
    write_table(_frame(spark, 10), scratch_dir, "t", mode=APPEND)
    assert read_table(spark, scratch_dir, "t", schema).count() == 20
    write_table(spark.createDataFrame([(1, "d9", "s9")], SCHEMA), scratch_dir, "t", mode=REPLACE_WHOLE)
    assert [tuple(r) for r in read_table(spark, scratch_dir, "t", schema).collect()] == [(1, "d9", "s9")]
