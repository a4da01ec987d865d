"""Test CSV and JSON Lines I/O. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip

import pytest
from pyspark.sql.functions import raise_error
from starcast.sources import files, schemas
from starcast.sources.lines import parse_business_lines
from starcast.storage import versions
from tests.awkward_data import EDGE_CASE_IDS
from tests.comparison import assert_same_rows

NUMBERED_PREDICTIONS_SCHEMA = f"request_no BIGINT, {schemas.PREDICTIONS}"


def list_non_empty_part_files(directory):
    return [part for part in sorted(directory.glob("part-*")) if part.stat().st_size]


def make_prediction_rows(n_rows, prediction):
    return [(n, f"u{n}", "b", prediction) for n in range(n_rows)]


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("single_file", [False, True])
def test_predictions_round_trip_in_order_and_overwrite_previous_output(
    spark, table, tmp_path, single_file
):
    scores = [1 / 3, -1e-300, None, 4.0]
    rows = [
        (n, entity_id, entity_id, scores[n % 4])
        for n, entity_id in enumerate([*EDGE_CASE_IDS, "x", None] * 5)
    ]
    output = tmp_path / "out.csv"
    files.write_predictions(
        table([(0, "old", "old", 1.0)], NUMBERED_PREDICTIONS_SCHEMA),
        str(output),
        single_file,
    )
    files.write_predictions(
        table(rows[::-1], NUMBERED_PREDICTIONS_SCHEMA), str(output), single_file
    )

    output_files = [output] if single_file else list_non_empty_part_files(output)
    parts = [
        list(csv.reader(part.read_text("utf-8").splitlines())) for part in output_files
    ]
    assert (len(parts) == 1) == single_file
    assert all(part[0] == ["user_id", "business_id", "prediction"] for part in parts)
    assert [record[0] for part in parts for record in part[1:]] == [
        row[1] or "" for row in rows
    ]
    assert sorted(map(tuple, files.read_scores(spark, str(output)).collect())) == rows


@pytest.mark.usefixtures("many_partitions")
def test_overwrite_replaces_all_rows_without_deleting_files(spark, table, tmp_path):
    output, previous_files = tmp_path / "out", set()
    for n_rows in (3, 40, 2, 0, 25):
        rows = [(n, f"u{n}", "b", float(n_rows)) for n in range(n_rows)]
        files.write_predictions(table(rows, NUMBERED_PREDICTIONS_SCHEMA), str(output))
        assert_same_rows(files.read_scores(spark, str(output)), rows)
        assert previous_files <= set(output.iterdir())
        previous_files = set(output.iterdir())


@pytest.mark.parametrize("single_file", [False, True])
def test_part_files_are_committed_without_copying(
    table, tmp_path, monkeypatch, single_file
):
    def write_csv_spy(df, path):
        original_write_csv(df, path)
        inodes[:] = [part.stat().st_ino for part in tmp_path.rglob("parts/part-*")]

    output = tmp_path / "my output"
    original_write_csv = files.write_csv
    inodes = []
    monkeypatch.setattr(files, "write_csv", write_csv_spy)
    for prediction in (1.0, 2.0, 3.0):
        files.write_predictions(
            table(make_prediction_rows(5, prediction), NUMBERED_PREDICTIONS_SCHEMA),
            str(output),
            single_file,
        )
        assert [
            part.stat().st_ino
            for part in ([output] if single_file else list_non_empty_part_files(output))
        ] == inodes
    assert not list(tmp_path.rglob("*scratch*"))


def test_failed_job_preserves_existing_predictions(spark, table, tmp_path):
    output = str(tmp_path / "out")
    rows = [(0, "u", "b", 1.0)]
    predictions_df = table(rows, NUMBERED_PREDICTIONS_SCHEMA)
    files.write_predictions(predictions_df, output)
    with pytest.raises(Exception, match="no score"):
        files.write_predictions(
            predictions_df.withColumn(
                "prediction", raise_error("no score").cast("double")
            ),
            output,
        )
    assert_same_rows(files.read_scores(spark, output), rows)


def test_temporary_files_from_interrupted_write_are_not_committed(
    spark, table, tmp_path
):
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_1_m_000000"
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-00000.csv").write_text(
        "user_id,business_id,prediction\nold,old,1.0\n"
    )
    rows = [(0, "u", "b", 2.0)]
    files.write_predictions(table(rows, NUMBERED_PREDICTIONS_SCHEMA), str(tmp_path))
    assert_same_rows(files.read_scores(spark, str(tmp_path)), rows)


def test_does_not_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "train.csv").write_text("precious")
    for path in (tmp_path, tmp_path / "train.csv"):
        with pytest.raises(FileExistsError):
            files.write_predictions(table([], NUMBERED_PREDICTIONS_SCHEMA), str(path))
        with pytest.raises((FileExistsError, IsADirectoryError)):
            files.write_predictions(
                table([], NUMBERED_PREDICTIONS_SCHEMA), str(path), single_file=True
            )
    assert (tmp_path / "train.csv").read_text() == "precious"


@pytest.mark.parametrize("name", [".settings", "_notes"])
def test_does_not_overwrite_output_containing_unrelated_hidden_files(
    table, tmp_path, name
):
    output = tmp_path / "out"
    predictions_df = table([(0, "u", "b", 1.0)], NUMBERED_PREDICTIONS_SCHEMA)
    files.write_predictions(predictions_df, str(output))
    (output / name).write_text("precious")
    with pytest.raises(FileExistsError):
        files.write_predictions(predictions_df, str(output))
    assert (output / name).read_text() == "precious"


def test_overwrites_existing_predictions_in_regular_file(spark, table, tmp_path):
    output = tmp_path / "out.csv"
    output.write_text("user_id,business_id,prediction\nold,old,1.0\n")
    rows = [(0, "two\nlines", "b", 2.0)]
    files.write_predictions(table(rows, NUMBERED_PREDICTIONS_SCHEMA), str(output))
    assert_same_rows(files.read_scores(spark, str(output), multiline=True), rows)


def test_repeated_headers_are_dropped(spark, tmp_path):
    header = "user_id, business_id, stars"
    (tmp_path / "train.csv").write_text(
        f"{header}\r\nu,a,4\r\n{header}\r\nu,b,four\r\nuser_id,business_id,2\r\n"
    )
    expected = [("u", "a", 4.0), ("u", "b", None), ("user_id", "business_id", 2.0)]
    assert_same_rows(files.read_ratings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("multiline", [False, True])
def test_repeated_headers_are_dropped_regardless_of_column_names_or_bom(
    spark, tmp_path, multiline
):
    (tmp_path / "1.csv").write_text("\ufeffuser_id,business_id\nu,a\n" * 2, "utf-8")
    (tmp_path / "2.csv").write_text(
        "user,business\nv,b\nuser,business\n\ufeffuser,business\n,\nw,c\n", "utf-8"
    )
    expected = [
        (0, "u", "a"),
        (1, "u", "a"),
        (2, "v", "b"),
        (3, None, None),
        (4, "w", "c"),
    ]
    assert_same_rows(
        files.read_requests(spark, str(tmp_path), multiline).drop("stars"), expected
    )


@pytest.mark.parametrize(
    ("number", "complaint"),
    [("", "blank request_no"), ("1", "request_no 1 more than once")],
)
def test_rejects_blank_or_duplicate_request_numbers(spark, tmp_path, number, complaint):
    (tmp_path / "requests.csv").write_text(
        f"user_id,business_id,stars,request_no\nu,a,4,1\nv,a,4,{number}\n"
    )
    with pytest.raises(ValueError, match=complaint):
        files.read_requests(spark, str(tmp_path))


def test_logs_when_glob_matches_multiple_files(spark, tmp_path, caplog):
    for name in ("train.csv", "old_train.csv"):
        (tmp_path / name).write_text("user_id,business_id,stars\nu,a,4\n")
    assert (
        files.read_ratings(spark, files.InputFolder(str(tmp_path)).ratings).count() == 2
    )
    assert "matches 2 paths" in caplog.text and "old_train.csv" in caplog.text


@pytest.mark.usefixtures("small_splits", "many_partitions")
def test_requests_are_numbered_across_files_and_splits(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "user_id,business_id\n" + "".join(f"u{n},b\n" for n in range(100))
    )
    (tmp_path / "2.csv").write_text(
        "user_id,business_id,stars\n" + "".join(f"u{n},b,4\n" for n in range(100, 500))
    )
    (tmp_path / "3 empty.csv").touch()
    (tmp_path / "4 packed.csv.gz").write_bytes(
        gzip.compress(b"\nwho,what\nu500,b,4\nwho,what\n")
    )
    expected = [(n, f"u{n}", "b", 4.0 if n >= 100 else None) for n in range(501)]
    assert_same_rows(files.read_requests(spark, str(tmp_path)), expected)


def test_read_profiles_keeps_last_record_per_id_and_logs_invalid_lines(
    spark, tmp_path, caplog
):
    (tmp_path / "user.json").write_text(
        '{"user_id": "u", "fans": 1}\n{"user_id": "u", "fans": 2}\n{"fans": 3}\n{"us\n'
    )
    (tmp_path / "business.json").write_text(
        '{"business_id": "b", "attributes": {"HasTV": true, "BikeRack": null}}\n'
    )
    profiles = files.read_profiles(spark, files.InputFolder(str(tmp_path)))
    assert_same_rows(
        profiles.users.select("user_id", "fans", "useful"), [("u", 2, None)]
    )
    assert profiles.businesses.first().attributes == {"HasTV": "true", "BikeRack": None}
    assert (
        f"2 lines of {tmp_path}/user.json" in caplog.text
        and "business.json" not in caplog.text
    )


def test_json_lines_are_parsed_strictly(table):
    malformed = ("malformed", None, None, None)
    cases = {
        ' {"business_id": "a", "\\u0062usiness_id": "b", "is_open": 1} ': (
            "ok",
            "b",
            1,
            None,
        ),
        '{"business_id": "b", "is_open": 1, "is_open": "1"}': ("ok", "b", None, None),
        '{"business_id": "b", "is_open": 1.0, "attributes": {"k": 1}, "attributes": 2}': (
            "ok",
            "b",
            None,
            None,
        ),
        '{"business_id": "b", "attributes": {"k": 1, "j": null, "k": [2]}}': (
            "ok",
            "b",
            None,
            {"k": "[2]", "j": None},
        ),
        '{"is_open": {"k": 1, "k": 2}, "attributes": [], "business_id": "b"}': (
            "ok",
            "b",
            None,
            None,
        ),
        '{"business_id": "b", "_seal": "x"}': ("ok", "b", None, None),
        '{"business_id": "b", "business_id": null}': ("no_id", None, None, None),
        '{"business_id": "b"}{"business_id": "c"}': malformed,
        '{"business_id": "b"},{"_seal": 1}]': malformed,
        '{"business_id": "b", "stars": NaN}': malformed,
        '{"business_id": "b",}': malformed,
        '[{"business_id": "b"}]': malformed,
        '""': malformed,
    }
    parsed_df = parse_business_lines(
        table([(n, "f", text) for n, text in enumerate(cases)], schemas.LINES)
    )
    rows = (
        parsed_df.orderBy("line_id")
        .select("status", "business_id", "is_open", "attributes")
        .collect()
    )
    assert dict(zip(cases, map(tuple, rows))) == cases
