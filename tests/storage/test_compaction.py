import math

import pytest

from tests.support import JOB_FAILURES, assert_rows, with_injected_failure
from varve import Table
from varve.storage.compaction import compact, file_sizes
from varve.storage.lakehouse import BRONZE


@pytest.fixture
def table(spark, lake) -> Table:
    """Create a table with three partitions of four duplicate files each, plus one single-file partition."""
    df = spark.range(3000).selectExpr(
        "md5(string(id)) AS text", "array('a/b: 1+1%', 'c', NULL)[id % 3] AS part"
    )
    table = lake.table(BRONZE, "items", ["part"]).append(
        spark.sql("SELECT 'x' AS text, 'it''s =tidy' AS part")
    )
    for _ in range(4):
        table.append(df)
    return table


@pytest.mark.parametrize("target_bytes", [2**27, 60_000])
def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    table, target_bytes
):
    rows = table.read().collect()
    stats_before = {row.part: row for row in file_sizes(table).collect()}
    already_compact_files = {
        path for path in table.read().inputFiles() if "tidy" in path
    }
    files_after = set(compact(table, target_bytes).read().inputFiles())
    assert_rows(table.read(), rows)
    assert all(
        row.files <= math.ceil(stats_before[row.part].bytes / target_bytes)
        for row in file_sizes(table).collect()
    )
    assert already_compact_files and already_compact_files < files_after == set(
        compact(table, target_bytes).read().inputFiles()
    )


def test_failed_compaction_does_not_lose_or_duplicate_rows(table, monkeypatch):
    rows = table.read().collect()
    original_rewrite = Table.rewrite
    monkeypatch.setattr(
        Table,
        "rewrite",
        lambda *args, carried, only: original_rewrite(
            *args, None, with_injected_failure(carried), only
        ),
    )
    with pytest.raises(JOB_FAILURES, match="broken on purpose"):
        compact(table)
    assert_rows(table.read(), rows)
