"""Tests for loading from a drop folder. The malformed files are synthetic."""

from datetime import date

import pytest
from spanbook.schemas import TEMPLATE_HEADERS
from spanbook.sources.inbox import Inbox
from spanbook.sources.store import TableStore
from spanbook.sources.task_files import move_file
from tests.support import collect_tuples
from tests.workbook_builder import build_workbook

YEAR = (date(2024, 1, 1), date(2024, 12, 31))
VALID_FILES = {
    "plantilla saldos 1% [a].xlsx": build_workbook(
        [TEMPLATE_HEADERS, ["ana", *YEAR, 15, 4, 11, True]]
    ),
    "north/SALDOS_PLANTILLA.xlsx": build_workbook([TEMPLATE_HEADERS, ["bo", *YEAR]]),
    "south/SALDOS_PLANTILLA.xlsx": build_workbook(
        [TEMPLATE_HEADERS, ["bo", "2024-06", "2025-06"]]
    ),
    "_plantilla_saldos.xlsx": build_workbook([TEMPLATE_HEADERS, ["di", *YEAR]]),
    "north/.plantilla_saldos.xlsx": build_workbook([TEMPLATE_HEADERS, ["ed", *YEAR]]),
}
INVALID_FILES = {
    "plantilla_saldos_text.xlsx": b"plain text",
    "plantilla saldos #0.xlsx": b"",
    ".~lock.plantilla_saldos.xlsx#": b"",
    "plantilla_saldos_short.xlsx": build_workbook([TEMPLATE_HEADERS[:-1]]),
}
UNRELATED_FILES = {
    "plantilla_saldos/report.xlsx": build_workbook([TEMPLATE_HEADERS, ["cy", *YEAR]])
}


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def names(folder):
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "drop folder"


@pytest.fixture
def inbox(spark, folder, tmp_path):
    return Inbox(spark, str(folder), str(tmp_path / "archive"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_move_file_is_idempotent_and_never_overwrites(folder):
    write_files(folder, {"a": b"first", ".a.crc": b"sum", "b": b"second"})
    for _ in range(2):
        move_file(str(folder / "a"), str(folder / "done/a"))
    with pytest.raises(FileExistsError):
        move_file(str(folder / "b"), str(folder / "done/a"))
    assert names(folder) == {"done/a", "done/.a.crc", "b"}


def test_rejects_archive_inside_inbox(spark, folder):
    with pytest.raises(ValueError, match="lies inside"):
        Inbox(spark, str(folder), str(folder / "done"))
