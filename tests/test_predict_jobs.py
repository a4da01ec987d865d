"""End-to-end tests for the prediction jobs and the CLI. Corrupt input lines are synthetic."""

from __future__ import annotations

import csv
import json
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from starcast import cli
from starcast.settings import HybridSettings, NeighbourSettings, TreeSettings
from tests.brute_force import ReferenceRatingMatrix

SETTINGS = HybridSettings(model=TreeSettings(trees=2, depth=2))
CONSTANT_SIMILARITY_SETTINGS = replace(
    SETTINGS, neighbours=NeighbourSettings(similarity="constant")
)

_rng = random.Random(3)
RATINGS = [
    (f"u{u}", f"b{b}", 1.0 + u % 2 + 2 * (b % 2) + _rng.randint(0, 1))
    for u in range(14)
    for b in range(5)
]
REQUESTS = [
    ("u3", "b1", 4.5),
    ("u0", "b0", 1.5),
    ("nobody", "b1", 4.0),
    ("u3", "b1", 4.5),
    ("u1", "nowhere", 3.0),
]


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))


def to_csv_lines(rows):
    return ["user_id,business_id,stars", *(",".join(map(str, row)) for row in rows)]


@pytest.fixture
def job(tmp_path):
    input_dir = tmp_path / "input"
    requests = tmp_path / "requests.csv"
    output = tmp_path / "predictions.csv"
    input_dir.mkdir()
    write_lines(
        input_dir / "city_train.csv",
        to_csv_lines(RATINGS[:30]) + to_csv_lines(RATINGS[30:]),
    )
    write_lines(
        input_dir / "user.json",
        [
            json.dumps({"user_id": f"u{u}", "average_stars": 3 + u % 2})
            for u in range(14)
        ],
    )
    write_lines(
        input_dir / "business.json",
        [json.dumps({"business_id": f"b{b}", "stars": 2 + b % 2}) for b in range(5)],
    )
    write_lines(requests, to_csv_lines(REQUESTS))
    paths = (str(input_dir), str(requests), str(output))
    return SimpleNamespace(
        folder=input_dir,
        requests=requests,
        output=output,
        paths=paths,
        work=tmp_path / "work",
    )


def read_predictions(path):
    part_files = [path] if path.is_file() else sorted(path.glob("part-*"))
    records = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [(row["user_id"], row["business_id"]) for row in records] == [
        request[:2] for request in REQUESTS
    ]
    return [float(row["prediction"]) if row["prediction"] else None for row in records]


def assert_hybrid_predictions(result, output_path):
    rows = sorted(result.collect())
    assert [row.cf_score for row in rows] == pytest.approx(
        [ReferenceRatingMatrix(RATINGS).predict(*r[:2]) for r in REQUESTS]
    )
    assert [row.model_score for row in rows[:2]] == pytest.approx([4.5, 1.5], abs=0.3)
    blended_scores = [
        model if cf is None else 0.001 * cf + 0.999 * model for *_, cf, model, _ in rows
    ]
    assert (
        read_predictions(output_path)
        == [row.prediction for row in rows]
        == pytest.approx(blended_scores)
    )


@pytest.mark.usefixtures("spark")
def test_cli_blend_of_cf_and_model_scores_matches_predict(job, tmp_path, capsys):
    options = [
        "--similarity",
        "constant",
        "--trees",
        "2",
        "--depth",
        "2",
        "--single-file",
    ]
    cf_path, model_path, blend_path = (
        str(tmp_path / name) for name in ("cf", "model", "blend")
    )
    cli.main(["predict", *job.paths, *options])
    score_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()[:2]
    )
    cli.main(["predict-cf", *job.paths[:2], cf_path, *options])
    cli.main(["predict-model", *job.paths[:2], model_path, *options])
    cli.main(
        ["blend", cf_path, model_path, str(job.requests), blend_path, "--multiline"]
    )
    assert read_predictions(tmp_path / "blend") == read_predictions(job.output)
    assert job.output.is_file()
    assert read_predictions(
        Path(score_paths["Neighbourhood scores"])
    ) == read_predictions(Path(cf_path))
    assert read_predictions(Path(score_paths["Model scores"])) == read_predictions(
        Path(model_path)
    )
    cli.main(["evaluate", blend_path, str(job.requests)])
    assert "n|5\n" in capsys.readouterr().out.replace(" ", "")
