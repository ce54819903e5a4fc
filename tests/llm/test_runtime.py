"""Test batch and row UDFs, and the release of freed worker memory to the OS."""

from __future__ import annotations

import platform
import re
from pathlib import Path

import pyarrow.compute as pc
import pytest

from adtally.llm.runtime import make_batch_udf, make_row_udf, returning_memory
from tests.llm.corpora import documents, to_sorted_tuples


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_udfs_accept_one_or_more_columns(spark):
    length_udf = make_batch_udf(spark, pc.utf8_length, "int")
    label_udf = make_row_udf(spark, "{}:{}".format, "string")
    result = documents(spark, [(1, "één"), (2, None), (None, "")]).select(
        length_udf("text"), label_udf("doc_id", "text")
    )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        [(3, "1:één"), (None, "2:None"), (0, "None:")]
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only this C library can be asked to give memory back",
)
def test_releases_fragmented_free_memory_to_os():
    with returning_memory():
        blocks = [b"x" * 50_000 for _ in range(3000)]
        blocks = blocks[::100]
        rss_before_mb = resident_megabytes()
    assert resident_megabytes() < rss_before_mb - 100
