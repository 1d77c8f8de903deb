from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows
from varve import Lakehouse
from varve.storage import files, scratch
from varve.storage.lakehouse import BRONZE, LAYERS
from varve.storage.progress import Run, get_completed_steps


def test_each_layer_has_its_own_location(spark, lake):
    assert lake.databases() == sorted(LAYERS)
    for layer in LAYERS:
        assert (
            spark.catalog.getDatabase(lake.database(layer)).locationUri
            == f"{lake.base}/{layer}"
        )


def test_sql_resolves_layer_placeholders_per_environment(spark, lake):
    lake.sql(
        "CREATE TABLE {bronze_db}.notes USING parquet AS SELECT :note AS note",
        note="it's {gold_db}.",
    )
    assert_rows(lake.sql("SELECT * FROM {bronze_db}.notes"), [("it's {gold_db}.",)])
    assert not Lakehouse.temporary(spark).table(BRONZE, "notes").exists()


def test_empty_catalog_recovers_tables_at_last_committed_state(spark, lake):
    df = spark.range(4).selectExpr("id % 2 AS part", "string(id) AS code")
    original_table = (
        lake.table(BRONZE, "kept", ["part"])
        .create("part bigint, code varchar(3)")
        .append(df)
    )
    original_table.rewrite(
        df.where("code = '1'"), {"loaded": "yes"}, only=col("part") == 1
    )
    original_table.append(
        df.where("code = '0'").withColumn("note", lit("new")), add_columns=True
    )
    original_table.stage(original_table.read().limit(0))
    lake.table(BRONZE, "dropped").append(df).drop()

    for _ in range(2):
        reopened_lake = Lakehouse(spark, lake.base, f"{lake.prefix}again_")
    recovered_table = reopened_lake.table(BRONZE, "kept")
    assert (recovered_table.layout(), recovered_table.max_lengths()) == (
        original_table.layout(),
        {"code": 3},
    )
    assert_rows(
        recovered_table.read(),
        [(0, "0", None), (0, "2", None), (1, "1", None), (0, "0", "new")],
    )
    assert not reopened_lake.table(BRONZE, "dropped").exists()


def test_temporary_lakehouse_is_dropped_on_scope_exit(spark):
    with scratch.scope():
        lake = Lakehouse.temporary(spark)
        lake.table(BRONZE, "numbers").append(spark.range(3))
    assert lake.databases() == [] and not files.exists(spark, lake.base)


def test_run_restores_completed_steps_from_storage(lake):
    Run(lake, "load").finish("a", "b")
    Run(lake, "other").finish("c")
    Run(lake, "load")
    third_run = Run(lake, "load")
    assert (third_run.number, third_run.finished) == (3, {"a", "b"})
    third_run.finish("c")
    assert_rows(get_completed_steps(lake, "load"), [("a", 1), ("b", 1), ("c", 3)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, even_count = scratch.materialize_and_count(
        spark.range(5), col("id") % 2 == 0
    )
    assert (materialized_df.count(), even_count) == (5, 3)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_spark)


def test_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = scratch.new_folder(spark)
    with scratch.scope():
        inner_dir = scratch.new_folder(spark)
        with pytest.raises(FileExistsError):
            files.make_temp_folder(spark, outer_dir)
    assert (files.exists(spark, outer_dir), files.exists(spark, inner_dir)) == (
        True,
        False,
    )
