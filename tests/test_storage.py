"""Tests for file system and Spark session helpers."""

from pathlib import Path

import pytest

from lakesluice.session import clone_session
from lakesluice.storage import Location, to_safe_dir_name, write_if_absent


@pytest.mark.parametrize(
    "text", ["", ".", "..", "a/b", "_hidden", "a b", "é", "x" * 300, "~0"]
)
def test_unsafe_dir_name_is_hashed(text):
    assert len(to_safe_dir_name(text)) == 65 and to_safe_dir_name(text)[1:].isalnum()
    assert to_safe_dir_name(text) != to_safe_dir_name(text + "?")


def test_safe_dir_name_is_unchanged():
    assert to_safe_dir_name("land-logs_2.0") == "land-logs_2.0"


def test_glob_treats_base_path_as_literal(spark, tmp_path):
    for name in ("[ab]*/day=1", "a/day=2"):
        (tmp_path / name).mkdir(parents=True)
    assert Location(spark, f"{tmp_path}/[ab]*").glob("day=*") == ["day=1"]
    assert Location(spark, f"{tmp_path}/absent").glob("day=*") == []


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    source, target = (
        Location(spark, tmp_path.as_uri()) / name for name in ("first", "second")
    )
    source.write_text("größe")
    target.write_text("kept")
    with pytest.raises(FileExistsError):
        source.move_to(target)
    assert (source.read_text(), target.read_text()) == ("größe", "kept")


def test_failed_write_leaves_no_target_or_staging_dir(spark, tmp_path):
    def fail_mid_write(path: str) -> None:
        Path(path).mkdir()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        write_if_absent(
            spark.range(1), Location(spark, str(tmp_path / "target")), fail_mid_write
        )
    assert not list(tmp_path.iterdir())


def test_cloned_session_inherits_conf_without_modifying_original(spark):
    spark.conf.set("spark.sql.pivotMaxValues", "7")
    cloned_session = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    spark.conf.unset("spark.sql.pivotMaxValues")

    assert cloned_session.conf.get("spark.sql.pivotMaxValues") == "7"
    assert cloned_session.conf.get("spark.sql.caseSensitive") == "true"
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
