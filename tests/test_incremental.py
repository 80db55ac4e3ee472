"""The stored final table after refreshes, against whole runs over the same responses."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from citescope.plans import incremental
from citescope.plans.incremental import WORK, refresh_final
from citescope.plans.study import Study
from citescope.schemas import FINAL
from citescope.sources.parts import PartedTable
from tests.conftest import ODD, TINY, rows

SINCE = {TINY: dt.datetime(2026, 2, 12, tzinfo=dt.timezone.utc), ODD: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)}


def by_work(df):
    found = defaultdict(Counter)
    for r in df.select(*FINAL.names).collect():
        found[r.source_issn, r.doi][tuple(r)] += 1
    return found


@pytest.mark.parametrize("folder", [TINY, ODD], ids=["sf0.001", "odd"])
def test_refreshed_table_equals_a_whole_run(spark, scratch, folder, monkeypatch):
    now = Study(spark, folder, persist=False)
    past = Study(spark, folder, now.params, persist=False, before=SINCE[folder])
    table = PartedTable(spark, f"{scratch}/final", FINAL, WORK)
    before, after = by_work(past.final), by_work(now.final)
    assert refresh_final(past, scratch).count() == len(before) and by_work(table.read()) == before
    old = table.versions()

    replace, calls = PartedTable.replace, []
    def stopped(self, *args):
        calls.append(self.path)
        if len(calls) == 1:
            raise InterruptedError
        replace(self, *args)
    monkeypatch.setattr(PartedTable, "replace", stopped)
    with pytest.raises(InterruptedError):
        refresh_final(now, scratch)
    assert table.versions() == old
    changes = refresh_final(now, scratch)
    assert by_work(table.read()) == after
    want = [(*work, "added" if work not in before else "removed" if work not in after else "changed",
             before[work].total() if work in before else 0, after[work].total() if work in after else 0)
            for work in before.keys() | after.keys() if before.get(work) != after.get(work)]
    assert want and rows(changes) == sorted(want, key=repr)

    touched = {r[0] for r in changes.select(table.part()).collect()}
    new = table.versions()
    assert {p for p in old.keys() | new.keys() if old.get(p) != new.get(p)} == touched
    calls.clear()
    calls.append("")
    assert refresh_final(now, scratch).count() == 0 and len(calls) == 1 and table.versions() == new


def test_nothing_new(spark):
    assert incremental.incremental_final_database(spark, TINY, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
