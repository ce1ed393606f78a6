"""Listing a real folder tree and summing its sizes."""

from __future__ import annotations

import pytest

from rivulet.plans.storage_reports import folder_tree_usage
from rivulet.sources import files


def test_every_path_has_its_size(spark, tmp_path):
    for name, text in {"a/b/_log/0": "xy", "a/b/.hidden": "abc", "a/b c%20.txt": "é", "top": ""}.items():
        file = tmp_path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8")
    (tmp_path / "empty").mkdir()
    rows = [tuple(r) for r in folder_tree_usage(spark, str(tmp_path)).collect()]
    assert sorted(rows) == [
        ("a", "dir", 7, 3),
        ("a/b", "dir", 5, 2),
        ("a/b c%20.txt", "file", 2, 1),
        ("a/b/.hidden", "file", 3, 1),
        ("a/b/_log", "dir", 2, 1),
        ("a/b/_log/0", "file", 2, 1),
        ("empty", "dir", 0, 0),
        ("top", "file", 0, 1),
    ]


def test_an_empty_folder_gives_no_rows_and_a_missing_one_an_error(spark, tmp_path):
    assert folder_tree_usage(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="missing"):
        folder_tree_usage(spark, str(tmp_path / "missing"))


def test_tasks_list_a_mounted_folder(spark, tmp_path, monkeypatch):
    (tmp_path / "a/b").mkdir(parents=True)
    for name in ("a/part", "a/.part.crc", "a/b/x"):
        (tmp_path / name).write_text("ab")
    (tmp_path / "a/nothing").symlink_to(tmp_path / "gone")
    by_client = sorted(files._entries(spark, str(tmp_path)))
    monkeypatch.setattr(files, "_entries", None)
    by_tasks = sorted(tuple(r) for r in files.file_metadata(spark, f"file://{tmp_path}").collect())
    assert by_tasks == by_client == [("a", "dir", None), ("a/b", "dir", None), ("a/b/x", "file", 2), ("a/part", "file", 2)]


def test_a_folder_on_other_storage_has_the_same_sizes(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/x").write_text("ab")
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tree.link./data", f"file://{tmp_path}")
    rows = sorted(tuple(r) for r in folder_tree_usage(spark, "viewfs://tree/data").collect())
    assert rows == [("a", "dir", 2, 1), ("a/x", "file", 2, 1)]
