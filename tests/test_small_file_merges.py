"""The merge plan for small files, against the rules it promises."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from conftest import MEDIUM, ODD
from loomkit.plans import corpus, listing


@pytest.mark.parametrize("tables_dir,limit,target", [(ODD, 16 << 20, 128 << 20), (MEDIUM, 1 << 17, 1 << 18)])
def test_merge_plan_holds_every_small_file_once(spark, tables_dir, limit, target):
    groups = collections.defaultdict(dict)
    for r in pq.read_table(f"{tables_dir}/fs_listing.parquet").to_pylist():
        folder, _, name = r["path"].rpartition("/")
        if not r["is_dir"] and r["length"] < limit and not name.startswith(("_", ".")):
            groups[folder, "." + name.rpartition(".")[2] if "." in name else ""][r["path"]] = r["length"]
    groups = {g: files for g, files in groups.items() if len(files) > 1}
    got = collections.defaultdict(dict)
    sizes = collections.defaultdict(collections.Counter)
    for r in listing.small_file_merge_plan(spark, tables_dir, limit, target).collect():
        assert r["path"] not in got[r["folder"], r["kind"]]
        got[r["folder"], r["kind"]][r["path"]] = r["length"]
        sizes[r["folder"], r["kind"]][r["merged_file"]] += r["length"]
    assert got == groups and groups
    for merged in sizes.values():
        assert sorted(merged) == list(range(len(merged)))
        assert max(merged.values()) <= target
        assert len(merged) <= 1 + 2 * sum(merged.values()) // target


def test_a_word_that_starts_with_a_byte_order_mark_is_kept(spark, scratch):
    # Made up for the test: the second mark belongs to the word, the first to the file.
    content = bytearray(b"\xef\xbb\xbf\xef\xbb\xbfa")
    files = spark.createDataFrame([("/corpus/words/a.txt", None, content)], "path string, modified timestamp, content binary")
    files.write.parquet(str(scratch / "text_files.parquet"))
    for job in (corpus.word_count_one_file, corpus.word_count_hash_files):
        assert [(r["word"], r["n"]) for r in job(spark, str(scratch)).collect()] == [("\ufeffa", 1)]
