"""Test API requests, quarantining and database access. All responses are synthetic; some are deliberately corrupt."""

import os
from datetime import datetime

import pytest

from moodtape import schemas
from moodtape.sources import bar_files
from moodtape.sources.scratch import create_small_dataframe
from moodtape.sources.sentiment_answers import (
    get_latest_full_history,
    read_payload_files,
)
from tests.builders import day, collect_sorted_rows

NOON = datetime(2024, 1, 1, 12)


def test_payload_ids_follow_file_modification_time(spark, tmp_path):
    for name, mtime, score in [
        ("a", 1704110400, 40),
        ("b", 1704000000, 30),
        ("c", 1704200000, "null"),
    ]:
        path = tmp_path / f"{name}.json"
        path.write_text(
            f'{{"data": [\n{{"value": {score}, "timestamp": 1704067200}}\n]}}'
        )
        os.utime(path, (mtime, mtime))
    payloads = read_payload_files(spark, str(tmp_path))
    assert collect_sorted_rows(
        payloads.filter("payload_id = 2").select("fetched_at")
    ) == [(NOON,)]
    assert collect_sorted_rows(get_latest_full_history(payloads)) == [(day(1), 40)]


@pytest.mark.parametrize("file_format", bar_files.FORMAT_OPTIONS)
def test_bar_files_round_trip_in_every_format(awkward, tmp_path, file_format):
    folder = str(tmp_path / "landed")
    bar_files.write_bar_files(awkward.price_bars, {file_format: folder})
    loaded_df = bar_files.read_bar_files(awkward.spark, folder, file_format)
    assert loaded_df.count() == awkward.price_bars.count()
    assert loaded_df.exceptAll(awkward.price_bars).isEmpty()


def build_audit_log(spark, *days):
    return create_small_dataframe(
        spark,
        schemas.AUDIT_LOG.schema,
        [("Rule", 1, 1, datetime(2024, 1, n)) for n in days],
    )
