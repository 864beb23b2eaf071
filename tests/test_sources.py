"""Tests for CSV reading, table directories and shared storage. All data is synthetic; some is deliberately malformed."""

import csv
import logging
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from cartlens.concurrency import run_concurrently
from cartlens.sources import batch_table, storage
from cartlens.sources.batch_table import BatchTable
from cartlens.sources.catalog import (
    FILE_NAME_AFFIXES,
    CsvOptions,
    discover_tables,
    read_tables,
    save_tables,
)
from cartlens.sources.csv_files import read_csv, read_written_csv
from cartlens.sources.local import local_table
from cartlens.sources.schemas import SHOP_SCHEMAS
from tests.checks import assert_same_rows, settings


def write_files(data_dir, files):
    for name, text in files.items():
        (data_dir / name).parent.mkdir(exist_ok=True)
        (data_dir / name).write_bytes(text.encode())
    return str(data_dir)


def test_infers_schema_from_messy_csv(spark, tmp_path):
    text = '﻿zip,gaps,note,at\r\n01003,NA,"a ""b""\nc",2021-01-01 10:00:00\r\n\r\n7,2, x\\,soon\r\n8,1.5'
    df = read_csv(spark, write_files(tmp_path, {"t.csv": text}), time_columns=["at"])
    assert df.dtypes == [
        ("zip", "bigint"),
        ("gaps", "double"),
        ("note", "string"),
        ("at", "timestamp_ntz"),
    ]
    expected = [
        (1003, None, 'a "b"\nc', datetime(2021, 1, 1, 10)),
        (7, 2.0, " x\\", None),
        (8, 1.5, None, None),
    ]
    assert_same_rows(df.collect(), expected)


def test_bare_quotes_and_quoted_newlines_are_not_treated_as_unclosed_quotes(
    spark, tmp_path
):
    data_dir = write_files(
        tmp_path, {"t.csv": 'a,b\n1,5" nail\n2,"x\n""y"",\n"\n3,"""\n"""\n'}
    )
    assert [row.b for row in read_csv(spark, data_dir).orderBy("a").collect()] == [
        '5" nail',
        'x\n"y",\n',
        '"\n"',
    ]


def test_schema_is_matched_by_column_name(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"t.csv": "extra,review_score,review_id\n007,5.0,1\n1,4.5,2\n"}
    )
    df = read_csv(spark, data_dir, SHOP_SCHEMAS["order_reviews"])
    assert_same_rows(df.collect(), [("007", 5, "1"), ("1", None, "2")])


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(AnalysisException):
        read_written_csv(
            spark, str(tmp_path / "absent.csv"), SHOP_SCHEMAS["order_reviews"]
        )
    with pytest.raises(FileNotFoundError, match="products"):
        read_tables(spark, str(tmp_path), ["products"])
    with pytest.raises(FileNotFoundError):
        discover_tables(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("note", "multi_line"),
    [('"two\nlines"', True), ('"one, line"', True), ("plain", False)],
)
def test_row_numbers_preserve_file_order_across_partitions(
    spark, tmp_path, note, multi_line
):
    ranges = {
        "a 1.csv": range(50),
        "b%20.csv": range(50, 3000),
        "cé.csv": range(3000, 3500),
    }
    files = {
        name: "n,note\n" + "".join(f"{n},{note}\n" for n in row_ids)
        for name, row_ids in ranges.items()
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = read_csv(
            spark,
            write_files(tmp_path, files),
            row_number="place",
            multi_line=multi_line,
        )
        rows = sorted(df.withColumn("task", spark_partition_id()).collect())
    assert len({row.task for row in rows}) > len(files)
    assert [row.n for row in rows] == list(range(3500)) and len(
        {row.place for row in rows}
    ) == 3500


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_at_record_boundaries(spark, tmp_path, line_end):
    rng = random.Random(0)
    tokens = ['"', ",", "\n", "\r\n", "\r", "a", " ", "é", "\\"]
    notes = ["".join(rng.choices(tokens, k=rng.randrange(1, 12))) for _ in range(600)]
    notes[300] = "longer than several splits\n" * 200
    records = [(str(i), note, notes[-i]) for i, note in enumerate(notes)]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "note", "reply"), *records]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(
            spark, str(tmp_path / "notes.csv"), StructType(), row_number="place"
        )
        assert [tuple(row[1:]) for row in sorted(df.collect())] == records and len(
            df.inputFiles()
        ) > 20
        with open(tmp_path / "notes.csv", "a") as file:
            file.write('600,"never closed\n' + "601,more,text\n" * 200)
        with pytest.raises(ValueError, match="ends inside quotes"):
            read_csv(spark, str(tmp_path / "notes.csv"))


def test_discovery_derives_table_names_and_skips_malformed_files(
    spark, tmp_path, caplog
):
    malformed_files = {
        "empty.csv": "",
        "wide.csv": "a,b\n1,2\n1,2,3\n",
        "unclosed.csv": 'a,b\n"1,2\n3,4\n',
        "unclosed_last.csv": 'a,b\n1,"2\n3,4\n',
        "products.parquet": "not parquet",
    }
    valid_files = {
        "acme_orders_dataset.csv": "order_id,order_purchase_timestamp\n1,2021-01-01 00:00:00\n",
        "shop_geolocation_dataset_compressed.csv": "geolocation_lat\nNaN\n",
        "product_category_name_translation.csv": "product_category_name,product_category_name_english\n",
    }
    data_dir = write_files(
        tmp_path,
        malformed_files
        | valid_files
        | {"notes.txt": "x", "old/sellers.csv": "seller_id\n1\n"},
    )
    with caplog.at_level(logging.WARNING):
        tables = discover_tables(
            spark, data_dir, csv=CsvOptions(affixes=(*FILE_NAME_AFFIXES, "acme_"))
        )
    assert set(tables) == {"shop_orders", "geolocation", "category_translation"}
    assert tuple(tables["shop_orders"].first()) == ("1", datetime(2021, 1, 1))
    assert tables["category_translation"].columns[0] == "source_row"
    assert all(name in caplog.text for name in malformed_files)


def test_save_tables_continues_after_failure_and_output_is_discoverable(
    spark, tmp_path
):
    valid_df = local_table(spark, [(1, "a,b")], "n bigint, s string")
    unwritable_df = local_table(spark, [([1],)], "list array<int>")
    assert save_tables(
        spark, {"bad": unwritable_df, "good": valid_df}, str(tmp_path)
    ) == {"bad": False, "good": True}
    assert discover_tables(spark, str(tmp_path))["good"].collect() == valid_df.collect()


def test_materialize_writes_to_shared_storage(spark):
    shared_dir = (
        spark.conf.get(storage.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_path_requires_shared_storage_on_cluster(master):
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.new_temp_path(spark_stub, "anything")


def test_rejects_input_dir_as_output_dir(spark, tmp_path):
    with pytest.raises(ValueError):
        storage.resolve_output_folder(
            spark, f"file:{tmp_path}/", "anything", apart_from=str(tmp_path)
        )


def test_batch_table_reads_only_committed_batches(spark, tmp_path):
    ddl = "key string, value int"
    table = BatchTable(spark, str(tmp_path), ddl)
    assert table.upserted("key").isEmpty()
    batches = [
        [("a", 0), ("b", 0), (None, 0)],
        [("a", 1), (None, 1)],
        [("a", 2), ("c", 2)],
        [("b", 3)],
    ]
    for batch_id, rows in [(1, [("lost", 1)]), *enumerate(batches)]:
        table.write(local_table(spark, rows, ddl), batch_id)
    (tmp_path / "batch=3" / "_SUCCESS").unlink()
    assert table.appended().count() == 7
    assert_same_rows(
        table.upserted("key").collect(), [("a", 2), ("b", 0), ("c", 2), (None, 1)]
    )
    assert_same_rows(
        table.upserted("key", before=2).collect(), [("a", 1), ("b", 0), (None, 1)]
    )


def test_upsert_reads_start_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "_SNAPSHOT_INTERVAL", 3)
    table = BatchTable(spark, str(tmp_path), "key string, value int")
    expected = {}
    for batch_id, keys in enumerate(["abc", "a", ["b", None], "ad", [None]]):
        table.upsert(
            local_table(spark, [(key, batch_id) for key in keys], table.ddl),
            "key",
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert_same_rows(table.upserted("key").collect(), expected.items())
    assert {path.split("/")[-2] for path in table.upserted("key").inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "_SNAPSHOT_INTERVAL", 3)
    table = BatchTable(spark, str(tmp_path), "value int")
    for batch_id in [*range(9), *range(8, 13)]:
        table.append(local_table(spark, [(batch_id,)], table.ddl), batch_id)
        assert table.batch_count() == batch_id + 1
    assert sorted(row.value for row in table.appended().collect()) == list(range(13))
    assert {path.split("/")[-2] for path in table.appended().inputFiles()} == {
        "batch=8",
        "batch=11",
        "batch=12",
    }


def test_intermediate_results_are_deleted_on_scope_exit(spark):
    def files_exist(files):
        return storage.exists(spark, files[0])

    unscoped_files = storage.materialize(spark.range(1)).inputFiles()
    with storage.releasing_intermediates():
        (thread_files,) = run_concurrently(
            spark, lambda: storage.materialize(spark.range(1)).inputFiles()
        )
        with storage.Workspace() as workspace:
            temp_files = workspace.store(spark.range(1)).inputFiles()
            retained_files = workspace.keep(
                workspace.store(spark.range(1))
            ).inputFiles()
        assert (
            files_exist(thread_files)
            and files_exist(retained_files)
            and not files_exist(temp_files)
        )
    assert (
        files_exist(unscoped_files)
        and not files_exist(thread_files)
        and not files_exist(retained_files)
    )
