"""I/O for rating, request and score files (CSV with a header) and profile files (JSON Lines).

CSV fields are mapped by position and quoted as in RFC 4180. Ids are never trimmed. An unquoted empty
field is null, and a quoted one is the empty string. With `multiline`, quoted fields may contain line
breaks, but each file is then read by a single task. For exports with malformed rows, see `sources.lines`.
"""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatch
from functools import partial, reduce
from operator import and_
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, btrim, col, count_if, lit

from starcast.operators.features import Profiles
from starcast.operators.ordering import get_latest_per_key, with_split_index
from starcast.session import run_concurrently
from starcast.sources import schemas
from starcast.sources.lines import file_split, file_position
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.filesystem import (
    expand_glob,
    is_folder,
    list_entries,
    read_head_bytes,
)
from starcast.storage.outputs import MANIFESTS, PartFolder, replace_single_file
from starcast.storage.scratch import materialize

_log = logging.getLogger(__name__)

_MAX_HEADER_BYTES = 16_384
_MAX_HEADER_SPELLINGS = 100
_PADDING = " \ufeff"
_PREDICTION_HEADER = (*PAIR_KEY, "prediction")

# Metadata and temporary files that a completed or interrupted write leaves next to its part files.
_WRITER_FILES = ("_SUCCESS", "_temporary", ".*.crc", MANIFESTS)

_CSV_FORMAT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class InputFolder:
    """A folder of training inputs. Each name is a file, a folder of part files or a glob.

    `multiline` applies to the ratings and to the accompanying request file.
    """

    path: str
    ratings_name: str = "*train.csv"
    users_name: str = "user.json"
    businesses_name: str = "business.json"
    multiline: bool = False

    @classmethod
    def of(cls, folder: InputFolder | str) -> InputFolder:
        return folder if isinstance(folder, InputFolder) else cls(folder)

    @property
    def ratings(self) -> str:
        return f"{self.path}/{self.ratings_name}"

    @property
    def users(self) -> str:
        return f"{self.path}/{self.users_name}"

    @property
    def businesses(self) -> str:
        return f"{self.path}/{self.businesses_name}"


def _normalize_header_ids() -> Column:
    return array(*(btrim(column, lit(_PADDING)) for column in PAIR_KEY))


def drop_header_rows(
    rows: DataFrame, headers: Sequence[Sequence[str]] = (PAIR_KEY,)
) -> DataFrame:
    """Drop headers that were read as data: rows whose numeric columns are all null and whose ids are in `headers`.

    Spaces and byte-order marks around a name are ignored.
    """
    null_checks = [
        col(name).isNull()
        for name, dtype in rows.dtypes
        if dtype in ("double", "bigint")
    ]
    matches_header = _normalize_header_ids().isin(
        *(lit(list(names)).cast("array<string>") for names in headers)
    )
    return rows.filter(~reduce(and_, [*null_checks, matches_header]))


class _CsvFiles:
    """A set of CSV files with headers. Only the headers are read on construction."""

    def __init__(
        self, spark: SparkSession, paths: list[str], multiline: bool = False
    ) -> None:
        self._spark = spark
        self._paths = paths
        self._multiline = multiline
        header_readers = (
            partial(self._first_record, file)
            for file in sorted(spark.read.text(paths).inputFiles())
        )
        headers = [
            record
            for record in run_concurrently(spark, *header_readers, limit=16)
            if record
        ]
        self.header = headers[0] if headers else ()
        self._spellings = {
            tuple(name.strip(_PADDING) or None for name in (*names, "")[:2])
            for names in headers
        }
        if len(self._spellings) > _MAX_HEADER_SPELLINGS:
            raise ValueError(
                f"the files of {paths[0]} have too many different first lines for those to be headers"
            )

    @classmethod
    def matching(
        cls, spark: SparkSession, path: str, multiline: bool = False
    ) -> _CsvFiles:
        matches = expand_glob(spark, path)
        if len(matches) > 1:
            _log.warning(
                "%s matches %d paths, and all are read: %s",
                path,
                len(matches),
                ", ".join(matches[:10]),
            )
        return cls(spark, matches, multiline)

    def _first_record(self, file: str) -> tuple[str, ...]:
        head_text = read_head_bytes(self._spark, file, _MAX_HEADER_BYTES).decode(
            "utf-8-sig", errors="replace"
        )
        return tuple(next(csv.reader(io.StringIO(head_text.lstrip(), newline="")), ()))

    def records(self, schema: str, *extra_cols: Column) -> DataFrame:
        """Read the data rows, dropping every occurrence of any file's header."""
        # Any null marker other than "" distinguishes a quoted empty id from a missing one.
        reader = self._spark.read.schema(schema).options(
            **_CSV_FORMAT, nullValue="\0", multiLine=self._multiline
        )
        return drop_header_rows(
            reader.csv(self._paths).select("*", *extra_cols),
            [*self._spellings | {tuple(PAIR_KEY)}],
        )

    def states(self, number: str) -> bool:
        return self.header[3:] == (number,)

    def numbered(self, schema: str, number: str) -> DataFrame:
        """Read the data rows with a leading sequence column named `number`.

        Uses the fourth CSV column if it has that name; otherwise numbers the rows from 0 in input order.
        """
        if self.states(number):
            rows = materialize(self.records(f"{schema}, {number} BIGINT"))
        else:
            rows = with_split_index(
                self.records(schema, file_split().alias("_block")), "_block", number
            )
        return rows.select(number, *rows.drop(number).columns)


def read_ratings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ratings from CSV files with the columns `user_id,business_id,stars`."""
    return _CsvFiles.matching(spark, path, multiline).records(schemas.RATINGS)


def read_requests(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read requests from CSV files with the columns `user_id,business_id[,stars[,request_no]]`.

    `request_no` distinguishes repeated requests, so a null or duplicate value raises `ValueError`.
    """
    csv_files = _CsvFiles.matching(spark, path, multiline)
    requests = csv_files.numbered(schemas.RATINGS, "request_no")
    invalid_keys = (
        requests.groupBy("request_no").count().filter("count > 1 OR request_no IS NULL")
    )
    if csv_files.states("request_no") and (row := invalid_keys.head()):
        problem = (
            "a blank request_no"
            if row.request_no is None
            else f"request_no {row.request_no} more than once"
        )
        raise ValueError(
            f"{path} has {problem}; leave that column out to number the requests by position"
        )
    return requests


def read_scores(
    spark: SparkSession, path: str, number: str = "score_no", multiline: bool = False
) -> DataFrame:
    """Read scores from CSV files with the columns `user_id,business_id,prediction[,<number>]`.

    For a folder written by `write_predictions`, returns only the rows of the last committed write. Raises
    `IncompleteOutputError` if there is none, if a part file is corrupt, or if another write commits during the read.
    """
    folder = PartFolder(spark, path)
    if not folder.uses_manifests():
        return _CsvFiles.matching(spark, path, multiline).numbered(
            schemas.PREDICTIONS, number
        )
    with folder.live_parts() as parts:
        return _CsvFiles(spark, parts, multiline).numbered(schemas.PREDICTIONS, number)


def _read_profile_file(
    spark: SparkSession, path: str, schema: str, key: str
) -> DataFrame:
    rows = (
        spark.read.schema(schema)
        .json(expand_glob(spark, path))
        .withColumn("_position", file_position(file_split()))
    )
    dropped = Observation()
    rows = materialize(
        rows.observe(dropped, count_if(col(key).isNull()).alias("n")).filter(
            col(key).isNotNull()
        )
    )
    if dropped.get["n"]:
        _log.warning(
            "%d lines of %s are malformed or have no %s, and are left out.",
            dropped.get["n"],
            path,
            key,
        )
    return materialize(get_latest_per_key(rows, [key], ["_position"]).drop("_position"))


def read_profiles(spark: SparkSession, folder: InputFolder) -> Profiles:
    """Read and materialize both profile files, keeping the last record per id and logging the invalid line count."""
    return Profiles(
        _read_profile_file(spark, folder.users, schemas.USERS, "user_id"),
        _read_profile_file(spark, folder.businesses, schemas.BUSINESSES, "business_id"),
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of CSV part files with headers; fails if the path already exists."""
    rows.write.options(**_CSV_FORMAT).csv(path, header=True)


def _list_non_output_files(spark: SparkSession, path: str) -> list[str]:
    entries = list_entries(spark, path)
    return [
        entry.name
        for entry in entries
        if not any(fnmatch(entry.name, pattern) for pattern in _WRITER_FILES)
    ]


def check_replaceable(
    spark: SparkSession, path: str, single_file: bool = False
) -> None:
    """Raise if the output path contains anything but previous predictions, so a typo cannot cause data loss."""
    is_dir = is_folder(spark, path)
    if single_file and is_dir:
        raise IsADirectoryError(
            f"{path} is a folder, which a single file does not replace"
        )
    names = _list_non_output_files(spark, path)
    has_csv_layout = all(
        fnmatch(name, "part-*.csv") if is_dir else name == PurePosixPath(path).name
        for name in names
    )
    uses_manifests = PartFolder(spark, path).uses_manifests()
    if names and not (
        has_csv_layout
        and (uses_manifests or _CsvFiles(spark, [path]).header == _PREDICTION_HEADER)
    ):
        raise FileExistsError(f"{path} holds something other than earlier predictions")


def write_predictions(
    predictions: DataFrame,
    path: str,
    single_file: bool = False,
    order_col: str = "request_no",
) -> None:
    """Write `user_id,business_id,prediction` in request order, overwriting any previous predictions.

    The output is a `PartFolder` of CSV files with headers, ordered by file name. If `single_file` is set or the path
    is already a file, the output is a single file, at the cost of passing every row through one task. In both cases
    `read_scores` returns the previous predictions until the new write is committed.
    """
    spark = predictions.sparkSession
    check_replaceable(spark, path, single_file)
    rows = predictions.select(order_col, *_PREDICTION_HEADER)
    if single_file or (not is_folder(spark, path) and list_entries(spark, path)):
        single_partition = rows.repartition(1).sortWithinPartitions(order_col)
        replace_single_file(
            spark, path, partial(write_csv, single_partition.drop(order_col))
        )
    else:
        PartFolder(spark, path).replace(
            partial(write_csv, rows.orderBy(order_col).drop(order_col))
        )
