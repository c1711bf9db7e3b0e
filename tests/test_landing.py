import pytest

from inktrail.sources import landing
from tests.helpers import collect_tuples, write_files

EDGE_CASE_FILE_NAMES = [
    "top.json",
    "_under/.hidden.json",
    "deep/er/still/x (copy).json",
    "year=2024/10:30 [a]{b}*%20#?.json",
    "folder.json/\N{GRINNING FACE}.json",
]


def test_reads_every_json_file_in_full_regardless_of_name(spark, tmp_path):
    expected = {name: b"\xff\n" * n for n, name in enumerate(EDGE_CASE_FILE_NAMES)}
    landing_dir = tmp_path / "landing zone \N{GREEK SMALL LETTER PI} 100%"
    write_files(
        landing_dir, expected | {"x.JSON": "{}", "x.json.tmp": "{}", "x.txt": "{}"}
    )
    actual = collect_tuples(
        landing.read_event_files(spark, str(landing_dir)), "source_file", "file_bytes"
    )
    assert sorted(actual) == sorted(expected.items())


def test_missing_folder_returns_no_files(spark, tmp_path):
    assert landing.read_event_files(spark, str(tmp_path / "missing")).isEmpty()


def test_lists_all_files_when_directory_tree_spans_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "FOLDERS_PER_TASK", 2)
    names = [f"{n % 5}/{n % 7}/{n % 3}/{n}.json" for n in range(120)] + [
        "1/shallow.json"
    ]
    write_files(tmp_path, dict.fromkeys(names, "{}"))
    actual = collect_tuples(
        landing.list_event_files(spark, str(tmp_path)), "source_file", "n_bytes"
    )
    assert sorted(actual) == sorted((name, 2) for name in names)


def test_file_contents_match_paths_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_BYTES_PER_BATCH", 25)
    expected = {f"{n}.json": str(n).encode() * 5 for n in range(100)}
    write_files(tmp_path, expected)
    actual = collect_tuples(
        landing.read_event_files(spark, str(tmp_path)), "source_file", "file_bytes"
    )
    assert sorted(actual) == sorted(expected.items())


def test_unreadable_listed_file_fails_job(spark, tmp_path):
    write_files(tmp_path / "here", {"a.json": "{}"})
    listing_df = landing.list_event_files(spark, str(tmp_path / "here"))
    with pytest.raises(Exception, match="FileNotFoundError"):
        landing.read_listed_files(listing_df, str(tmp_path / "elsewhere")).collect()
