"""Tests that history version resolution returns the current facts with minimal reads."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.making import make_df, collect_sorted_rows
from txfeatures.functions.clock import DAY
from txfeatures.operators import skew
from txfeatures.schemas import HISTORY_SCHEMA, USER_TIME_KEYS
from txfeatures.sinks import history as stored
from txfeatures.sinks.folders import FileLayout
from txfeatures.sinks.history import BACKFILL, REPLAY, STREAM, History

EPOCH_DAY_RANGE = (date(1970, 1, 1), date(1970, 1, 1))


@pytest.fixture
def history(spark, out):
    return History(spark, out, FileLayout("day"), view="versioned")


@pytest.fixture
def facts(spark):
    return lambda *rows: make_df(spark, list(rows), HISTORY_SCHEMA)


def seen(history) -> list[tuple]:
    return collect_sorted_rows(history.spark.table(history.view))


def test_looks_up_only_corrections_that_can_supersede_others(history, facts):
    history.correct(facts((1, 5, 1), (1, DAY, 2)), "replay.0", REPLAY)
    history.correct(facts((1, 2 * DAY, 3)), "replay.1", REPLAY)
    history.replace_days(facts((1, 5, 7)), *EPOCH_DAY_RANGE)
    with patch.object(stored, "lookup_stored", wraps=skew.lookup_stored) as lookup_spy:
        history.correct(facts((1, DAY, 8)))
    assert collect_sorted_rows(lookup_spy.call_args.args[1], *USER_TIME_KEYS) == [
        (1, DAY)
    ]
    assert seen(history) == [
        (1, 5, 7, BACKFILL),
        (1, DAY, 8, BACKFILL),
        (1, 2 * DAY, 3, REPLAY),
    ]


def test_read_resolves_versions_with_single_left_join(history, facts):
    history.take_in(facts((1, 5, 99)))
    for count in (1, 2):
        history.correct(facts((1, 5, count)))
    plan = history.read()._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join LeftOuter") == 1
    assert seen(history) == [(1, 5, 2, BACKFILL)]


def test_first_replay_supersedes_compaction_between_its_batches(history, facts):
    history.correct(facts((1, 5, 1), (2, 5, 1)), "replay.0", REPLAY)
    history.fold()
    history.correct(facts((1, 5, 2)), "replay.1", REPLAY)
    assert seen(history) == [(1, 5, 2, REPLAY), (2, 5, 1, REPLAY)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_resolves_null_duplicate_and_out_of_range_rows_with_or_without_broadcast(
    history, facts, small_hot_keys, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    history.take_in(
        facts((None, DAY, 9), (1, None, 9), *[(1, DAY, 9)] * 4, *[(3, DAY, None)] * 2)
    )
    replayed_df = facts(
        (None, DAY, 1), (1, None, 1), (1, 5, 1), (2, 5, 1), *[(1, DAY, 1)] * 4
    )
    history.correct(replayed_df, "replay.0", REPLAY)
    # The last three rows fall outside the date range being replaced.
    history.replace_days(
        facts((1, 5, 2), (None, DAY, 2), *[(1, DAY, 2)] * 2), *EPOCH_DAY_RANGE
    )
    history.correct(facts())
    history.correct(facts(*[(1, 5, 3)] * 2))
    history.append(facts((1, 5, 9), (2, 5, 9)), "stream.0")
    assert seen(history) == [
        (None, DAY, 1, REPLAY),
        (None, DAY, 2, BACKFILL),
        (None, DAY, 9, STREAM),
        (1, None, 9, STREAM),
        *[(1, 5, 3, BACKFILL)] * 2,
        *[(1, DAY, 2, BACKFILL)] * 2,
        (2, 5, 9, STREAM),
        *[(3, DAY, None, STREAM)] * 2,
    ]
