"""File writers: byte-exact JSON-array framing, rolling numbering, no-clobber reruns, text output."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from postlens.session import scratch_path
from postlens.sinks import files

# Made-up records: nested, not ASCII, empty, and with the characters that frame a file.
RECORDS = ['{"id":7,"user":{"name":"Zoë"}}', '{"text":"a ],\\n[ b"}', '{}', '{"tags":["é","☃"]}', '{"id":null}']


def records(spark, values, start=0):
    return spark.createDataFrame([(start + i, v) for i, v in enumerate(values)], "seq long, json string")


def chunk_bytes(path):
    out = {}
    for d in sorted(glob.glob(os.path.join(path, "chunk=*"))):
        parts = [p for p in glob.glob(os.path.join(d, "part-*")) if not p.endswith(".crc")]
        assert len(parts) == 1
        with open(parts[0], "rb") as fh:
            out[int(d.rsplit("=", 1)[1])] = fh.read()
    return out


def framed(*values):
    return ("[\n" + ",\n".join(values) + "\n]\n").encode()


def test_files_fill_up_in_order_and_the_last_may_be_short(spark):
    out = scratch_path(spark, "t-rolling")
    files.write_json_arrays(records(spark, RECORDS), out, [F.col("seq")], F.col("json"), limit=3)
    assert chunk_bytes(out) == {0: framed(*RECORDS[:3]), 1: framed(*RECORDS[3:])}
    assert {r.chunk: r.records for r in files.read_chunks(spark, out).collect()} == {0: 3, 1: 2}


def test_a_later_run_leaves_earlier_files_alone(spark):
    out = scratch_path(spark, "t-noclobber")
    files.write_json_arrays(records(spark, RECORDS[:4]), out, [F.col("seq")], F.col("json"), limit=3)
    before = chunk_bytes(out)
    files.write_json_arrays(records(spark, RECORDS[4:], 10), out, [F.col("seq")], F.col("json"), limit=3)
    assert chunk_bytes(out) == before | {2: framed(RECORDS[4])}


def test_empty_input_writes_no_chunk(spark):
    out = scratch_path(spark, "t-empty")
    empty = spark.createDataFrame([], "seq long, json string")
    files.write_json_arrays(empty, out, [F.col("seq")], F.col("json"), limit=2)
    assert chunk_bytes(out) == {}


def test_write_text_replaces_and_creates_parents(spark):
    out = scratch_path(spark, "t-text") + "/a/b/c"
    # made-up lines with spaces and non-ASCII text
    lines = spark.createDataFrame([(" spaced ",), ("café ✨",)], "value string")
    files.write_text(spark.createDataFrame([("old",)], "value string"), out)
    files.write_text(lines, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [" spaced ", "café ✨"]
