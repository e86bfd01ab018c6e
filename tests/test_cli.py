import tempfile

from loomline.__main__ import main
from loomline.entities import entity
from loomline.plans import loads
from loomline.sources.tables import CurrentTables
from tests.oracle import normalised


def test_full_load_then_backfill_from_the_command_line(spark, sf0001, capsys):
    dest = tempfile.mkdtemp(prefix="cli-")
    assert main(["full-load", "--landing", sf0001, "--dest", dest, "--as-of", "2026-12-19T22:00:00"]) == 0
    out = capsys.readouterr().out
    assert "table work_log" in out and "table users" in out
    assert main(
        ["backfill", "--landing", sf0001, "--dest", dest, "--entity", "work_log",
         "--from-day", "2026-12-20", "--to-day", "2026-12-24"]
    ) == 0
    stored = CurrentTables(spark, dest).current("work_log")
    landing = loads.landing_scan(spark, sf0001, entity("work_log"))
    prior = loads.current_state(landing, entity("work_log"), "2026-12-19T22:00:00")
    batch = loads.latest_per_key(
        loads.extract(loads.day_range(landing, "2026-12-20", "2026-12-24").where(loads.inserted_by("2026-12-24T22:00:00")), entity("work_log"))
    )
    assert normalised(stored.collect()) == normalised(loads.merge_upsert(prior, batch).collect())


def test_stream_upsert_from_the_command_line(spark, odd, capsys):
    dest = tempfile.mkdtemp(prefix="cli-stream-")
    args = ["stream-upsert", "--landing", odd, "--dest", dest, "--entity", "interruptions", "--checkpoint", f"{dest}/cp"]
    assert main(args) == 0
    stored = CurrentTables(spark, dest).current("interruptions")
    assert normalised(stored.collect()) == normalised(loads.load_interruptions(spark, odd).collect())
