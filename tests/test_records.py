"""Tests for meter lookups in the record store."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.tables import at, collect_sorted_rows, write_table
from tests.work import measured
from wattwarden import cli
from wattwarden.catalog import equivalent_sql
from wattwarden.plans.desk import records
from wattwarden.sources import buckets
from wattwarden.sources.tables import FAULTS, LOGS, METERS, STATEMENTS

SOURCES = METERS, LOGS, FAULTS, STATEMENTS


def test_store_preserves_all_records_and_point_lookup_matches_full_query(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2000)
    store = records.run_record_store(
        spark, *(table.path_in(awkward_dir) for table in SOURCES), str(tmp_path)
    )
    for kind in records.RECORD_KINDS.values():
        assert ".in" in Path(store.folders(kind.table)[0]).name
        assert repr(collect_sorted_rows(store.read(kind.table))) == repr(
            collect_sorted_rows(kind.source.load(spark, awkward_dir))
        )
    all_records_df = records.meter_record_lookup(spark, awkward_dir)
    assert_matches_sql(
        all_records_df, equivalent_sql(records.meter_record_lookup), awkward_dir
    )
    expected = [
        *collect_sorted_rows(all_records_df.where("meter_id = 'A-hot'")),
        ("nobody", "not_found", 1, None, None, None),
    ]
    assert (
        collect_sorted_rows(
            records.run_lookup(spark, store.path, [" A-hot", "A-hot", "nobody", ""])
        )
        == expected
    )


def test_point_lookup_prunes_most_buckets_and_row_groups(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1 << 20)
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 16 << 10)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rng = random.Random(4)
    logs = [
        {
            "log_id": n,
            "meter_id": f"m{n % 4999}" if n % 3 else "hot",
            "ts": at(seconds=n),
            "load_value": rng.random(),
        }
        for n in range(120_000)
    ]
    input_paths = [
        write_table(tmp_path, table, logs if table is LOGS else []) for table in SOURCES
    ]
    store = records.run_record_store(spark, *input_paths, str(tmp_path / "store"))
    file_metadata = [
        pq.read_metadata(path) for path in Path(store.path, "logs").rglob("*.parquet")
    ]
    assert sum(metadata.num_row_groups for metadata in file_metadata) > 100

    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(
            records.run_lookup(spark, store.path, ["m77"]).where("record_kind = 'log'"),
            "record_id",
        )
    assert actual == [(row["log_id"],) for row in logs if row["meter_id"] == "m77"]
    assert metrics.rows_read < len(logs) / 50

    assert (
        cli.main(
            [
                "look-up",
                "--store-path",
                store.path,
                "--meter-ids",
                "m77",
                "m78",
                "--kind",
                "log",
            ]
        )
        == 0
    )
    assert "load_value" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError, match="No logs found"):
        records.run_lookup(spark, str(tmp_path / "nothing"), ["m77"])
