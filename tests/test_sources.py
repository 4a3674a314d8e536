"""Tests for reading exports, writing outputs and managing scratch storage."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.tables import collect_sorted_rows
from wattwarden import session
from wattwarden.plans.consumption.features import ENRICHED_EXPORT, run_features
from wattwarden.sources import files, outputs
from wattwarden.sources.exports import read_export
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import METERS

PLAIN = Table("plain")
OTHER = Table("other")
KEYED = Table("keyed", key=("name", "part"))


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "an output, with blanks"))


@pytest.fixture
def values(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "name string, part int, value int"
    ).coalesce(1)


def test_replace_and_append(output, values):
    for mode, value in [("append", 1), ("replace", 2), ("append", 3)]:
        with output.commit() as commit:
            getattr(commit, mode)(PLAIN, values(("a", 0, value)))
    assert collect_sorted_rows(output.read(PLAIN), "value") == [(2,), (3,)]


@pytest.mark.parametrize("bulk_rows", [1, 5000])
def test_upserts_keep_latest_row_per_key_across_compaction(
    output, values, monkeypatch, bulk_rows
):
    monkeypatch.setattr(outputs, "MAX_UPSERTS", 3)
    expected = {("once", part): ("once", part, -1) for part in range(bulk_rows)}
    output.start_with(KEYED, values(*expected.values()))
    (base_folder,) = output.folders(KEYED)
    for step in range(8):
        rows = [
            ("always", 0, step),
            ("sometimes", step % 3, step),
            ("once", step, step),
        ]
        expected |= {row[:2]: row for row in rows}
        with output.commit() as commit:
            commit.upsert(KEYED, values(*rows))
        assert collect_sorted_rows(output.read(Table(KEYED.name))) == sorted(
            expected.values()
        )
        assert len(output.folders(KEYED)) <= 3
    assert (base_folder in output.folders(KEYED)) == (
        bulk_rows > 1
    ), "only a small table is rewritten for so few changes"


def test_appends_use_tiered_compaction(output, values, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_APPENDS", 3)
    folder_counts = []
    for step in range(11):
        with output.commit(f"job-{step}") as commit:
            assert collect_sorted_rows(
                commit.append(PLAIN, values(("a", 0, step))), "value"
            ) == [(step,)]
        folder_counts.append(len(output.folders(PLAIN)))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert collect_sorted_rows(output.read(PLAIN), "value") == [
        (step,) for step in range(11)
    ]


def test_commit_cost_is_independent_of_history_length(
    spark, output, values, monkeypatch
):
    output.start_with(PLAIN, values(("a", 0, 1)))
    # Simulate a long commit history by copying the first manifest under later commit numbers.
    commits_dir = Path(output.path, "_commits")
    manifest = json.loads((commits_dir / "00000000.json").read_text())
    for number in range(1, 20_000):
        (commits_dir / f"{number:08d}.json").write_text(
            json.dumps({**manifest, "number": number})
        )
    accessed_paths, resolve = [], files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda session, path: accessed_paths.append(path) or resolve(session, path),
    )

    restarted = Output(spark, output.path)
    assert restarted.last_commit() == 19_999 and len(accessed_paths) <= 2 * 15 + 1
    accessed_paths.clear()
    with restarted.commit("job-0") as commit:
        commit.append(PLAIN, values(("a", 0, 2)))
    assert collect_sorted_rows(restarted.read(PLAIN), "value") == [(1,), (2,)]
    assert len(accessed_paths) < 20 and not any("*" in path for path in accessed_paths)


def test_failed_commit_leaves_tables_unchanged(output, values):
    output.start_with(PLAIN, values(("a", 0, 1)))
    with pytest.raises(ZeroDivisionError), output.commit() as commit:
        commit.replace(PLAIN, values(("a", 0, 2)))
        commit.replace(OTHER, values(("a", 0, 2)))
        raise ZeroDivisionError
    assert collect_sorted_rows(output.read(PLAIN), "value") == [
        (1,)
    ] and not output.has(OTHER)
    with output.commit() as commit:
        commit.append(PLAIN, values(("a", 0, 3)))
    assert collect_sorted_rows(output.read(PLAIN), "value") == [
        (1,),
        (3,),
    ] and not output.has(OTHER)


def test_detects_concurrent_writer(output, values):
    with pytest.raises(RuntimeError, match="Another job"), output.commit() as commit:
        commit.replace(PLAIN, values(("slow", 0, 1)))
        output.start_with(PLAIN, values(("fast", 0, 1)))
    assert collect_sorted_rows(output.read(PLAIN), "name") == [("fast",)]


def test_replace_preserves_unmanaged_files(spark, tmp_path, values):
    (tmp_path / "plain").mkdir()
    unmanaged_file = tmp_path / "plain" / "note.txt"
    unmanaged_file.write_text("keep me")
    for _ in range(2):
        with Output(spark, str(tmp_path)).commit() as commit:
            commit.replace(PLAIN, values(("a", 0, 1)))
    assert unmanaged_file.read_text() == "keep me"


def test_reads_csv_export_with_alternate_headers_and_variants(spark, tmp_path):
    path = tmp_path / "my export.csv"
    header = "2014/1/10,CONS_NO,1/2/2014,FLAG,theft_type,Peak_Usage"
    path.write_text(
        f'{header}\n"3,75",c,2,Theft,Normal,9\n 4 ,c,NaN,0.4,Total_Bypass,9\n'
    )
    export = read_export(spark, str(path))
    assert export.days == (date(2014, 1, 2), date(2014, 1, 10))
    assert collect_sorted_rows(export.series()) == [
        ("c/Normal", 1, [2.0, None]),
        ("c/Total_Bypass", 0, [None, 4.0]),
    ]


def test_unknown_columns_are_ignored_logged_and_passed_through(spark, tmp_path, caplog):
    path = tmp_path / "export.csv"
    path.write_text(
        "cons_no,region,d_2024_01_01,kwh,a.b,d_2024_13_45,flag\nc,north,2,x,y,z,1\n"
    )
    assert collect_sorted_rows(read_export(spark, str(path)).series()) == [
        ("c", 1, [2.0])
    ]
    assert "region, kwh, a.b, d_2024_13_45" in caplog.text
    enriched_paths = run_features(spark, str(path), str(tmp_path / "out")).folders(
        ENRICHED_EXPORT
    )
    assert spark.read.csv(enriched_paths, header=True).first()[:8] == (
        "c",
        "north",
        "2",
        "x",
        "y",
        "z",
        "1",
        "2.0",
    )


def test_generates_consumer_ids_when_column_is_missing(spark, tmp_path):
    path = tmp_path / "anonymous.csv"
    path.write_text("d_2024_01_01,flag\n1,0\n1,0\n")
    assert (
        len(
            {
                consumer_id
                for consumer_id, _ in collect_sorted_rows(
                    read_export(spark, str(path)).labels()
                )
            }
        )
        == 2
    )


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("cons_no,d_2024_01_01", "no flag column"),
        ("cons_no,flag", "no day columns"),
        ("cons_no,flag,remark", "no day columns"),
        ("cons_no,flag,d_2024_01_01,2024/1/1", "two columns for the same day"),
    ],
)
def test_invalid_header_raises_descriptive_error(spark, tmp_path, header, complaint):
    (tmp_path / "export.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match=complaint):
        read_export(spark, str(tmp_path / "export.csv"))


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cons_no,flag,d_2024_01_01,d_2024_01_02\na,0,1,2\n")
    (tmp_path / "b.csv").write_text("cons_no,flag,d_2024_01_02,d_2024_01_01\nb,0,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).series().collect()


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="No consumption export found at"):
        read_export(spark, str(tmp_path / "nothing.csv"))
    with pytest.raises(FileNotFoundError, match="No meters table found at"):
        METERS.load(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No plain found at"):
        output.read(PLAIN)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = session.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(session.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = session.create_scratch_folder(spark, "test")
    with session.short_lived_scratch():
        inner_folder = session.create_scratch_folder(spark, "test")
        assert files.exists(spark, inner_folder)
    assert files.exists(spark, outer_folder) and not files.exists(spark, inner_folder)


def test_materialize_steps_deletes_intermediate_results(spark):
    paths = []

    def duplicate_rows(df):
        materialized_df = session.materialize(df)
        paths.extend([df.inputFiles()[0], materialized_df.inputFiles()[0]])
        return materialized_df.union(materialized_df)

    assert (
        session.materialize_steps(
            session.materialize(spark.range(3)), [duplicate_rows] * 2
        ).count()
        == 12
    )
    assert [files.exists(spark, path) for path in paths] == [True, False, False, False]


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.create_scratch_folder(cluster, "test")
