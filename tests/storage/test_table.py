from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.support import JOB_FAILURES, assert_rows, with_injected_failure, create_df
from varve import Table
from varve.errors import MissingColumnsError, MissingTableError
from varve.storage.lakehouse import BRONZE

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (2, 3, 4))
COLUMNS = "id int, day date, name string"
INITIAL_ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b")]


@pytest.fixture
def table(spark, lake) -> Table:
    return lake.table(BRONZE, "items", ["day"]).append(
        create_df(spark, COLUMNS, INITIAL_ROWS)
    )


@pytest.fixture
def load(spark) -> DataFrame:
    return create_df(spark, COLUMNS, [(3, TUESDAY, "c"), (4, WEDNESDAY, "d")])


def test_missing_table_or_database_is_reported_by_name(spark, lake):
    assert not Table(spark, "no_such_db.items").exists()
    with pytest.raises(MissingTableError, match="bronze_db.absent"):
        lake.table(BRONZE, "absent").read()


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a qualified table name"):
        Table(spark, "db.items PURGE")


def test_write_without_partition_column_does_not_create_table(lake, load):
    table = lake.table(BRONZE, "items", ["day"])
    with pytest.raises(MissingColumnsError, match="day"):
        table.overwrite_partitions(load.drop("day"))
    assert not table.exists()


def test_append_matches_columns_by_name_and_preserves_existing_files(table, load):
    initial_files = set(table.read().inputFiles())
    table.append(load.select("name", "day", "id"))
    assert initial_files < set(table.read().inputFiles())
    assert_rows(table.read(), [*INITIAL_ROWS, *load.collect()])


def test_append_evolves_schema_only_when_enabled(table, load):
    renamed_df = load.withColumnRenamed("name", "note")
    with pytest.raises(MissingColumnsError, match="name"):
        table.append(renamed_df)
    with pytest.raises(MissingColumnsError, match="note"):
        table.append(load.withColumn("note", lit("")))
    assert_rows(
        table.append(renamed_df, add_columns=True).read(),
        [
            (1, MONDAY, "a", None),
            (2, TUESDAY, "b", None),
            (3, TUESDAY, None, "c"),
            (4, WEDNESDAY, None, "d"),
        ],
    )


def test_insert_by_position_uses_declared_column_order_regardless_of_partitioning(
    table, load
):
    with pytest.raises(ValueError, match="has 3 columns, the load has 2"):
        table.insert_by_position(load.drop("name"))
    assert_rows(
        table.insert_by_position(load.toDF("name", "id", "day")).read(),
        [*INITIAL_ROWS, *load.collect()],
    )


def test_overwrite_partitions_is_idempotent_and_preserves_other_partitions(table, load):
    monday_files = {path for path in table.read().inputFiles() if str(MONDAY) in path}
    table.overwrite_partitions(load).overwrite_partitions(load).overwrite_partitions(
        load.limit(0)
    )
    assert_rows(table.read(), [INITIAL_ROWS[0], *load.collect()])
    assert monday_files and monday_files < set(table.read().inputFiles())


def test_replace_preserves_layout_and_removes_stale_partitions(spark, table, load):
    layout = table.layout()
    table.overwrite_partitions(load).replace(load)
    assert (table.layout(), table.days()) == (layout, {TUESDAY, WEDNESDAY})
    assert_rows(spark.read.parquet(layout.location).select(load.columns), load)


@pytest.mark.parametrize(
    "mode",
    [
        Table.append,
        Table.overwrite_partitions,
        Table.replace,
        Table.rewrite,
        Table.rebuild,
    ],
)
def test_failed_write_preserves_existing_rows_and_can_be_retried(table, load, mode):
    with pytest.raises(JOB_FAILURES, match="broken on purpose"):
        mode(table, load.union(with_injected_failure(load)))
    assert_rows(table.read(), INITIAL_ROWS)
    mode(table, load)
    assert_rows(table.read().where("id > 2"), load)


def test_failed_replace_preserves_unpartitioned_table_and_next_replace_can_read_it(
    lake, load
):
    table = lake.table(BRONZE, "plain").replace(load)
    with pytest.raises(JOB_FAILURES, match="broken on purpose"):
        table.replace(with_injected_failure(load))
    assert_rows(table.read(), load)
    assert_rows(
        table.replace(table.read().where("id = 3")).read(), load.where("id = 3")
    )


def test_overwrite_partitions_clears_only_covered_partitions_without_new_rows(
    table, load
):
    wednesday_df = load.where("id = 4")
    monday_files = {path for path in table.read().inputFiles() if str(MONDAY) in path}
    table.overwrite_partitions(wednesday_df, covering=[TUESDAY, WEDNESDAY])
    assert_rows(table.read(), [INITIAL_ROWS[0], *wednesday_df.collect()])
    assert_rows(
        table.overwrite_partitions(load.limit(0), covering=[WEDNESDAY]).read(),
        INITIAL_ROWS[:1],
    )
    assert monday_files <= set(table.read().inputFiles())


def test_partial_rewrite_reuses_files_of_other_partitions(table, load):
    initial_location = table.layout().location
    day_col = col("day")
    monday_files = {path for path in table.read().inputFiles() if str(MONDAY) in path}
    table.rewrite(load.where(day_col == TUESDAY), only=day_col == TUESDAY)
    table.rewrite(load.where(day_col == WEDNESDAY), only=day_col == WEDNESDAY)
    assert_rows(table.read(), [INITIAL_ROWS[0], *load.collect()])
    assert monday_files < set(table.read().inputFiles())
    assert table.superseded_folders() == [f"{initial_location}/day={TUESDAY}"]

    table.overwrite_partitions(
        load.where("id = 3").withColumn("day", lit(MONDAY)), covering=[TUESDAY]
    ).append(load)
    assert_rows(
        table.read().select("id", "day"),
        [(3, MONDAY), (3, TUESDAY), (4, WEDNESDAY), (4, WEDNESDAY)],
    )
    assert_rows(table.replace(load).read(), load)


def test_reads_during_table_swap_are_consistent_and_do_not_disrupt_writer(
    spark, table, load, monkeypatch
):
    table.rewrite(table.read().where("id = 2"), only=col("day") == TUESDAY)
    original_sql, snapshots = spark.sql, []

    def run_and_capture_snapshot(statement: str):
        result = original_sql(statement)
        if "RENAME" in statement:
            snapshots.append(
                (table.exists(), sorted(table.read().collect()), table.read())
            )
        return result

    monkeypatch.setattr(spark, "sql", run_and_capture_snapshot)
    table.rewrite(load)
    assert [snapshot[:2] for snapshot in snapshots] == [
        (True, INITIAL_ROWS),
        (True, load.collect()),
    ]
    assert_rows(snapshots[0][2], INITIAL_ROWS)


def test_concurrent_readers_always_see_consistent_snapshot(spark, lake):
    table = lake.table(BRONZE, "plain").append(
        spark.range(10).withColumn("version", lit(0))
    )

    def rewrite_repeatedly() -> None:
        for version in range(1, 6):
            table.rewrite(table.read().withColumn("version", lit(version)))

    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(rewrite_repeatedly)
        while not write_future.done():
            assert_rows(
                spark.sql(f"SELECT count(*) FROM {table.name} GROUP BY version"),
                [(10,)],
            )
    write_future.result()
    assert_rows(table.read().select("version").distinct(), [(5,)])


def test_rewrite_can_read_from_target_table(table):
    initial_location = table.layout().location
    moved_df = (
        table.read()
        .where("id = 1")
        .withColumns({"day": lit(WEDNESDAY), "action": lit("moved")})
    )
    assert_rows(
        table.rewrite(moved_df, {"loaded_through": "it's done"}),
        [(1, WEDNESDAY, "a", "moved")],
    )
    table.rewrite(table.read())
    assert_rows(table.read(), [(1, WEDNESDAY, "a")])
    assert (table.days(), table.layout().properties) == (
        {WEDNESDAY},
        {"loaded_through": "it's done"},
    )
    assert table.superseded_folders() == [initial_location, f"{initial_location}.v1"]


def test_rewrite_interrupted_between_renames_is_rolled_back_by_next_writer(
    spark, table, load
):
    spark.sql(f"ALTER TABLE {table.name} RENAME TO {table.name}__outgoing")
    assert_rows(table.read(), INITIAL_ROWS)
    assert not spark.catalog.tableExists(table.name)
    assert_rows(table.append(load).read(), [*INITIAL_ROWS, *load.collect()])


def test_rebuild_allows_schema_changes(table, load):
    new_schema_df = load.selectExpr("day", "string(id) AS id")
    assert table.rebuild(new_schema_df).read().dtypes == new_schema_df.dtypes
    assert_rows(table.read(), new_schema_df)


def test_varchar_lengths_are_enforced_across_table_versions(spark, lake):
    table = lake.table(BRONZE, "codes").create("code varchar(3)")
    table.rewrite(create_df(spark, "code string", [("USD",)]))
    assert table.max_lengths() == {"code": 3}
    for write in (table.append, table.rewrite):
        with pytest.raises(
            JOB_FAILURES, match="EXCEED_LIMIT_LENGTH|at most 3 characters"
        ):
            write(create_df(spark, "code string", [("EURO",)]))
    assert_rows(table.read(), [("USD",)])


def test_drop_is_idempotent_and_preserves_data_files(spark, table):
    location = table.layout().location
    table.drop()
    table.drop()
    assert not table.exists()
    assert_rows(spark.read.parquet(location).select("id", "day", "name"), INITIAL_ROWS)


def test_table_recreated_after_drop_has_no_rows_from_previous_versions(table, load):
    table.rewrite(load)
    table.drop()
    assert table.create(COLUMNS).read().isEmpty()
    assert_rows(table.append(load).read(), load)


def test_registered_external_files_are_never_modified(lake, load, tmp_path):
    load.write.parquet(str(tmp_path / "given"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    }
    table = lake.table(BRONZE, "items", ["day"]).register(str(tmp_path / "given"))
    for write in (
        table.append,
        table.insert_by_position,
        table.overwrite_partitions,
        table.replace,
    ):
        with pytest.raises(ValueError, match="files that it doesn't own"):
            write(load)

    table.rewrite(table.read().where("id = 3"), carried=table.read().where("id = 4"))
    assert_rows(table.append(load).read(), load.union(load))
    assert table.days() == {TUESDAY, WEDNESDAY}
    table.drop()
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == original_contents
