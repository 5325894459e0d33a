"""Tests for ingesting collector files into a table. The index files and truncated lines are synthetic."""

from pathlib import Path

from bidweave.plans.ingest import load_logs, read_loaded_lines
from bidweave.sources.files import Files
from bidweave.sources.tables import BID_LOG, CONVERSION_LOG
from tests.comparing import row_multiset
from tests.rows import HOUR, make_log_df
from tests.stopping import stopped_at


def test_loads_completed_files_exactly_once_across_restart(spark, folders, tmp_path):
    table_path = str(tmp_path / "table")

    def run_ingest() -> int:
        return load_logs(spark, folders.conversion_root, folders.bid_root, table_path)

    folders.conversions.add(
        make_log_df(spark, [(HOUR, "cut"), (HOUR, "cut"), (HOUR, "")])
    )
    folders.bids.add(make_log_df(spark, [("2024022908", "late")]))
    (loaded_file,), (late_file,) = (
        Path(root).rglob("*.lzo")
        for root in (folders.conversion_root, folders.bid_root)
    )
    Path(f"{loaded_file}.index").write_text("offsets")
    in_progress_file = late_file.rename(f"{late_file}.tmp")
    assert run_ingest() == 1

    loaded_file.write_text("unreadable from now on")
    in_progress_file.rename(late_file)
    with stopped_at(Files, "write_note"):
        run_ingest()
    assert [run_ingest(), run_ingest()] == [2, 3]
    first_batch = [
        (CONVERSION_LOG, "20240301", "00", line, 1) for line in ("cut", "cut", "")
    ]
    assert row_multiset(read_loaded_lines(spark, table_path)) == row_multiset(
        [*first_batch, (BID_LOG, "20240229", "08", "late", 2)]
    )
    assert Files(spark, table_path).exists(f"log_name={BID_LOG}/pday=20240229")
