"""Test export archive parsing against Python's CSV reader. All files are synthetic; many are deliberately malformed."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartlens.queries.exports import (
    csv_infer_schema,
    csv_load_report,
    csv_missing_matrix,
    csv_read_reviews,
    csv_write_round_trip,
)
from cartlens.sources import storage
from cartlens.sources.catalog import read_table
from cartlens.sources.csv_files import read_csv
from cartlens.sources.exports import Exports
from cartlens.sources.local import local_table
from cartlens.sources.schemas import SHOP_SCHEMAS
from cartlens.streaming.ingest import ExportStore, stream_ingest_exports
from tests import shop
from tests.checks import assert_same_rows

REVIEWS = "shop_order_reviews_dataset.csv"
EDGE_CASE_FILES = {
    f"a/{REVIEWS}": '﻿review_score,review_id,extra,review_comment_message\r\n05,r1,x," a,""b""\r\nc\\"\r\n\r\n4.0,"NA"',
    f"b/{REVIEWS}": "\n\nreview_id,review_creation_date\nr2,2021-02-30 00:00:00\n r3 ,2021-02-28 00:00:00\n",
    f"c/{REVIEWS}": 'review_id,review_comment_message\nr4,"never closed\nr5,x\n',
    f"d/{REVIEWS}": "review_id\nr6\nr7,\n",
    f"e/{REVIEWS}": 'review_id,review_comment_message\nr8,"'
    + 'long, ""quoted""\n' * 6000
    + '"\nr9,5" nail\n',
    f"a/old/{REVIEWS}": "review_id\nstray\n",
    f"a/{REVIEWS}.tmp": "review_id\nstray\n",
    "a/UPPER.CSV": "x\n1\n",
    "a/empty.csv": "",
    "a/blank.csv": "﻿\r\n\n",
    "a/header_only_compressed.csv": "x,y",
    "a/types.csv": "whole,gaps,wide,real,padded,nothing\n-007,1,1234567890123456789,.5e-3, 1,NULL\n+8,N/A,1,2.,2\n",
    "b/types.csv": "whole,unseen\n",
    "a/shop__dataset.csv": "batch,Batch,a.`b,\n1,2,3,4\n",
    f"a/{'long' * 80}.csv": "x\n1\n",
    "a/sellers.csv": "seller_id,seller_zip_code_prefix\ns1,NA\ns1,1\n,2\nNULL,3\n",
    "b/sellers.csv": "seller_zip_code_prefix,seller_id,late\n4,s1,x\n5.0,s2,y\n",
    "a/shop_orders.csv": "order_id,order_approved_at\no,2021-01-01 00:00:00\no,pending\no\n",
    "a/order_items.csv": "price,order_item_id\n1.50,01\n15e-1,+1\nInfinity, 1\n",
}


def parse(text):
    """Parse CSV text into its header and records, or return None if it is malformed."""
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(text.removeprefix("﻿") + "\nend", newline=""))
    )
    return (
        rows
        if last_row == ["end"] and rows and max(map(len, rows)) == len(rows[0])
        else None
    )


def read_source_files(data_dir):
    for file in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist():
        if match := re.fullmatch(
            r"[^/]*/(?:shop_)?([^/]*?)(?:_dataset)?(?:_compressed)?\.csv",
            file["file_path"],
        ):
            yield file["file_path"], match[1], parse(file["file_text"])


def get_non_null_fields(header, record):
    return {
        name: text
        for name, text in zip(header, record)
        if text not in ("", "NA", "N/A", "NULL", "NaN")
    }


@pytest.fixture(params=["odd", "supplied"])
def archive_dir(request, tmp_path, medium_dir):
    if request.param == "supplied":
        return medium_dir
    files = pa.table(
        {
            "file_path": list(EDGE_CASE_FILES),
            "file_text": list(EDGE_CASE_FILES.values()),
        }
    )
    pq.write_table(files, tmp_path / "export_files.parquet")
    return str(tmp_path)


def test_parser_matches_csv_module_on_random_input(spark):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\"]
    texts = [
        "h,h,h,h\n" * (i % 2) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for i in range(3000)
    ]
    files = [(f"{i}/t.csv", text) for i, text in enumerate(texts)]
    parsed_df = Exports.parse(
        local_table(spark, files, "file_path string, file_text string").repartition(4)
    ).files
    actual = {
        file.file_path: None if file.failure else [file.header, *file.records]
        for file in parsed_df.collect()
    }
    assert actual == {path: parse(text) for path, text in files}


def test_load_report(spark, archive_dir):
    expected = [
        (
            path,
            table,
            *(
                ("loaded", len(rows) - 1, len(rows[0]))
                if rows
                else ("failed", None, None)
            ),
        )
        for path, table, rows in read_source_files(archive_dir)
    ]
    assert_same_rows(csv_load_report(spark, archive_dir).collect(), expected)


def test_schema_inference(spark, archive_dir):
    columns = defaultdict(list)
    for _, table, rows in read_source_files(archive_dir):
        for name in rows[0] if rows else ():
            columns[table, name] += [
                get_non_null_fields(rows[0], record).get(name) for record in rows[1:]
            ]
    expected = []
    for column, cells in columns.items():
        values = [cell for cell in cells if cell is not None]
        is_integer = values == cells and all(
            re.fullmatch(r"[+-]?[0-9]{1,18}", value) for value in values
        )
        is_numeric = all(
            re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
            for value in values
        )
        type_name = (
            "string"
            if not (cells and is_numeric)
            else "bigint" if is_integer else "double"
        )
        expected.append((*column, type_name, len(values), len(cells) - len(values)))
    assert_same_rows(csv_infer_schema(spark, archive_dir).collect(), expected)


def test_reviews_are_cast_to_schema(spark, archive_dir):
    def cast_field(name, text):
        try:
            if name.endswith(("_date", "_timestamp")):
                return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return int(text) if name == "review_score" else text
        except (TypeError, ValueError):
            return None

    column_names = SHOP_SCHEMAS["order_reviews"].names
    expected = [
        (
            path,
            row_number,
            *(
                cast_field(name, get_non_null_fields(rows[0], record).get(name))
                for name in column_names
            ),
        )
        for path, _, rows in read_source_files(archive_dir)
        if rows and path.endswith(REVIEWS)
        for row_number, record in enumerate(rows[1:], start=1)
    ]
    assert_same_rows(csv_read_reviews(spark, archive_dir).collect(), expected)


@pytest.mark.parametrize("archive_dir", ["odd"], indirect=True)
def test_load_writes_records_by_table_and_reports_skip_reasons(
    spark, archive_dir, tmp_path
):
    output_dir = str(tmp_path / "loaded")
    csv_load_report(spark, archive_dir, output_dir)
    reviews_df = Exports.load(spark, output_dir).table(
        "order_reviews", SHOP_SCHEMAS["order_reviews"]
    )
    assert {row.review_id for row in reviews_df.collect()} == {
        "r1",
        None,
        "r2",
        " r3 ",
        "r8",
        "r9",
    }
    assert dict(
        read_csv(spark, f"{output_dir}/skipped_files.csv")
        .select("file_path", "failure")
        .collect()
    ) == {
        "a/empty.csv": "no header",
        "a/blank.csv": "no header",
        f"c/{REVIEWS}": "ends inside quotes",
        f"d/{REVIEWS}": "a record has too many fields",
    }


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir", "empty_dir"])
def test_csv_round_trip_preserves_reviews_and_is_idempotent(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    original = read_table(spark, data_dir, "order_reviews").collect()
    csv_write_round_trip(spark, data_dir, str(tmp_path))
    actual = csv_write_round_trip(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        actual, [[None if value == "" else value for value in row] for row in original]
    )


def read_source_tables(data_dir):
    """Return each table's column types and the non-null fields of its records, in file order."""
    tables = defaultdict(lambda: ({}, []))
    for _, table, rows in sorted(read_source_files(data_dir)):
        if rows:
            schema = SHOP_SCHEMAS.get("shop_orders" if table == "orders" else table, [])
            types = {
                field.name: field.dataType.simpleString().removesuffix("_ntz")
                for field in schema
            }
            tables[table][0].update(
                {name: types.get(name, "string") for name in rows[0]}
            )
            tables[table][1].extend(
                get_non_null_fields(rows[0], record) for record in rows[1:]
            )
    return tables


def try_cast(text, dtype):
    pattern, convert = {
        "bigint": (r"[+-]?[0-9]{1,18}", int),
        "double": (r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", float),
        "timestamp": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
        "string": (r"(?s).*", str),
    }[dtype]
    try:
        return (
            convert(text) if text is not None and re.fullmatch(pattern, text) else None
        )
    except ValueError:
        return None


def build_expected_profile(data_dir):
    for table, (types, records) in read_source_tables(data_dir).items():
        key, unique_rows = (
            f"{table[:-1]}_id"
            if table in ("customers", "sellers", "products")
            else None
        ), {}
        for record in records:
            row = tuple(
                try_cast(record.get(name), dtype) for name, dtype in types.items()
            )
            unique_rows.setdefault(record.get(key) if key else row, row)
        for column_index, (name, dtype) in enumerate(types.items()):
            values = [row[column_index] for row in unique_rows.values()]
            yield table, name, dtype, len(records), len(values), values.count(
                None
            ), len(set(values) - {None})


def test_missing_matrix_of_every_exported_table(spark, archive_dir):
    null_flags = defaultdict(list)
    for table, (types, records) in read_source_tables(archive_dir).items():
        for row_index, record in enumerate(records):
            for name, dtype in types.items():
                value = try_cast(
                    record.get(name), dtype if dtype == "timestamp" else "string"
                )
                null_flags[table, 100 * row_index // len(records), name].append(
                    value is None
                )
    expected = [
        (*cell, len(flags), sum(flags), sum(flags) / len(flags))
        for cell, flags in null_flags.items()
    ]
    assert_same_rows(csv_missing_matrix(spark, archive_dir).collect(), expected)


def test_single_archive_file_is_ingested_in_multiple_batches(
    spark, medium_dir, tmp_path
):
    assert_same_rows(
        stream_ingest_exports(spark, medium_dir, str(tmp_path)).collect(),
        build_expected_profile(medium_dir),
    )
    assert len(list(tmp_path.glob("commits/*.json"))) == 2


@pytest.mark.parametrize("archive_dir", ["odd"], indirect=True)
def test_ingestion_handles_out_of_order_files_schema_evolution_and_restarts(
    spark, archive_dir, tmp_path, monkeypatch
):
    def write_input_batch(file_name, in_dir_a):
        files = [
            file
            for file in EDGE_CASE_FILES.items()
            if file[0].startswith("a/") == in_dir_a
        ]
        shop.write_table(
            tmp_path / "in" / "export_files.parquet" / file_name, "export_files", files
        )

    def run_ingestion():
        return stream_ingest_exports(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), batches_per_arrival=1
        )

    write_input_batch("0.parquet", in_dir_a=False)
    run_ingestion()
    write_input_batch("1.parquet", in_dir_a=True)
    for commit in (lambda *_: None, storage.publish_text):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(storage, "publish_text", lambda *args: commit(*args) or 1 / 0)
            run_ingestion()
    assert_same_rows(run_ingestion().collect(), build_expected_profile(archive_dir))
    store = ExportStore(spark, str(tmp_path / "out"))
    sellers_df = store.tables()["sellers"].select(
        "seller_id", "seller_zip_code_prefix", "late"
    )
    assert_same_rows(
        sellers_df.collect(), [("s1", None, None), (None, 2, None), ("s2", None, "y")]
    )
    assert store.skipped_files().count() == 4
