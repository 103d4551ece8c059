"""Token files read back against the tokenizer's own ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
from tokenizers import Tokenizer

from homerange.llm import token_files

SCHEMA = "doc_id long, text string, start long, ids string"
TEXTS = [
    "It's the dogs' <|endoftext|> day<|startoftext|>,they'd SAY 1234 times!!! <|EndOfText|>",
    None,
    "",
    " \n\t ",
    "É́tude Ünïcode é Å İstanbul ΣΣ \x1cx\x85y z 　 你好 \U0001f600\U0001f600 ½²",
    "word " * 5000 + "end",
    "x" * 3000,
    "Œuvre naïve — “quoted”… ſhort ÷ × ß ŉ",
]


def test_files_hold_the_tokenizers_ids_in_order(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4()}"
    rows = [(30 - i, text, 1, "own") for i, text in enumerate(TEXTS)] + [(None, "no id", 1, "own"), (5, "same id", 1, "own"), (5, "same id", 1, "own")]
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    start, expected, ids = 0, [], {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids[doc_id] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids[doc_id]), zlib.crc32(np.array(ids[doc_id], "<u4").tobytes())))
        start += len(ids[doc_id])
    got = sorted(map(tuple, token_files.document_checksums(spark, path).collect()), key=lambda r: r[1])
    assert got == expected
    assert {r.doc_id: r.ids for r in token_files.document_ids(spark, path, [30, 25]).collect()} == {k: ids[k] for k in (30, 25)}


def test_files_have_row_indexes_and_bloom_filters_for_lookups(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4()}"
    rows = [(2 * i, f"text {i}") for i in range(5000)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), path)
    assert "EqualTo(doc_id,77)" in plan(token_files.read_token_files(spark, path).where("doc_id = 77"))
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = [name for name in os.listdir(path) if name.endswith(".orc")]
    for name in files:
        orc = jvm.org.apache.orc.OrcFile
        reader = orc.createReader(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"), orc.readerOptions(hadoop))
        assert reader.getRowIndexStride() == 1000
        streams = reader.rows().readStripeFooter(reader.getStripes().get(0)).getStreamsList()
        assert any("BLOOM_FILTER" in str(stream.getKind()) for stream in streams)


def test_an_empty_table_gives_no_documents(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4()}"
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path)
    assert token_files.document_checksums(spark, path).count() == 0


def plan(frame) -> str:
    jvm = frame.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")
