"""Updating stored members from staging: what changes, what stays, and that a second run finds nothing to do."""

from __future__ import annotations

import os

from kibble.plans.member_updates import DESCRIBED, update_members
from kibble.sources.snapshots import TableSet
from kibble.sources.tables import Warehouse, read_staging


def test_second_run_changes_nothing(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "odd")
    staging, stored = read_staging(spark, folder), dict(Warehouse.read(spark, folder).items())
    changed = update_members(spark, staging, stored, scratch_dir).collect()
    assert changed
    updated = {kind.table.name: TableSet(spark, scratch_dir).read(kind.table.name) for kind in DESCRIBED}
    for kind in DESCRIBED:
        name, key = kind.table.name, kind.table.primary_key
        before, after = ({r[key]: r.asDict() for r in t[name].collect()} for t in (stored, updated))
        differing = {(k, c) for k, row in before.items() for c, value in row.items() if after[k][c] != value}
        assert before.keys() == after.keys()
        assert differing == {(r.member_key, r.column_name) for r in changed if r.table_name == name}
    assert update_members(spark, staging, updated, scratch_dir).isEmpty()
