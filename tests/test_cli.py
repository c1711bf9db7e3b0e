import pyarrow.parquet as pq
import pytest

from inktrail import cli
from tests.helpers import write_files


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that fills in the path options and returns stdout without spaces."""
    events = [
        {
            "event_id": n,
            "event_type": "document_edit",
            "ts": "2024-06-01",
            "uid": n,
            "doc_id": "d",
        }
        for n in (1, 2)
    ]
    write_files(tmp_path / "input", {"events.json": events})

    def run(name, *args, status=0):
        supported_flags = cli.COMMANDS[getattr(cli, name)]
        path_args = [
            f"{flag}={tmp_path / flag[2:]}"
            for flag in cli.LOCATIONS
            if flag in supported_flags
        ]
        assert cli.main([name, *path_args, *map(str, args)]) == status
        return capsys.readouterr().out.replace(" ", "").strip()

    return run


def test_load_then_report_and_query(command, tmp_path):
    assert "|1|2|2|1|2|" in command("run")
    assert "|2024-06-01|2|" in command("report", "--as-of", "2024-06-30")
    assert "|2024-06-01|2|" not in command("report")

    command("report", "--output", tmp_path / "reports")
    assert len(list((tmp_path / "reports").iterdir())) == 7
    top_edited = pq.read_table(tmp_path / "reports" / "top_edited").to_pylist()
    assert top_edited == [{"document_id": "d", "edit_events": 2}]

    command("summarize")
    assert command("compact") == ""
    command("repair")
    command("rebuild")
    assert "/documents/segment=" in command("compact")
    statement = "SELECT dau * 21 FROM daily_users WHERE event_date = :day"
    assert "|42|" in command("sql", statement, "--param", "day=2024-06-01")


def test_load_runs_as_separate_tasks_with_shared_file_list(command):
    file_list = command("ingest", "--file-list", command("discover"))
    command("checkpoint", "--file-list", file_list, status=1)
    command("transform")
    command("checkpoint", "--file-list", file_list)
    assert "|0|2|2|1|2|" in command("run")


def test_stream_loads_tables_from_regular_and_hidden_files(command, tmp_path):
    names = ["_b.json", ".c.json", "_dir/d.json"]
    files = {name: {"event_id": name, "event_type": "t", "uid": 1} for name in names}
    write_files(tmp_path / "input", files)
    command("stream")
    assert "|5|" in command(
        "sql", "SELECT count(*) FROM events JOIN users USING (user_id)"
    )


def test_run_reports_skipped_input_and_supports_as_of_queries(command, tmp_path):
    write_files(
        tmp_path / "input", {"cut.json": "{", "lone.json": "7", "bare.json": "{}"}
    )
    output = command("run")
    assert "Skippedcut.json:invalid_json" in output
    assert "Skippedlone.json:not_object_or_array" in output
    assert "total_files|4" in output and "skipped_missing_event_id|1" in output

    command("extend", "day:string:ts", "uid:bigint")
    assert "|3|2024-06-01|" in command("sql", "SELECT sum(uid), max(day) FROM events")
    assert "|2024-06-01|2|" in command(
        "query", "daily_active_users", "--as-of", "2024-06-30"
    )
    assert "|2024-06-01|2|" not in command("query", "daily_active_users")
    assert "|2024-06-17|" in command(
        "query", "forecast_daily_active_users", "--as-of=2024-06-03"
    )


@pytest.mark.parametrize(
    "words", [["report"], ["sql", "SELECT 1"], ["query", "check_keys"]]
)
def test_command_fails_when_store_is_missing(command, words):
    assert command(*words, status=1) == ""


def test_strict_failure_persists_all_violating_rows(command, tmp_path):
    orphan = {"event_type": "document_created", "ownerUserId": "nobody"}
    orphans = [orphan | {"event_id": -n, "doc_id": n} for n in range(200)]
    write_files(tmp_path / "input", {"orphans.json": orphans})
    command("run", "--strict", status=1)
    (violations_path,) = (tmp_path / "store" / "refusals").iterdir()
    assert pq.read_table(violations_path).num_rows == 200


def test_strict_failure_reports_documents_and_leaves_store_unchanged(command, exports):
    command("adopt", "--export", exports["awkward"])
    counts_sql = (
        "SELECT count(*) FROM events UNION ALL SELECT count(*) FROM users ORDER BY 1"
    )
    counts_before = command("sql", counts_sql)
    assert "|stranger|" in command("transform", "--strict", status=1)
    assert command("sql", counts_sql) == counts_before


def test_replay_runs_named_query_on_export(command, exports):
    assert "|handbook|" in command(
        "replay", "top_edited_documents", "--export", exports["awkward"]
    )
