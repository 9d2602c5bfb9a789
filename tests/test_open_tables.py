"""Tables of undeclared fields: against plain Python, and loaded run after run (all records made up)."""

import json
import os

import pytest
from pagetide.functions.timestamps import ISO_DATETIME
from pagetide.operators import fields
from tests.test_inference_and_audits import landed_bodies

import datetime as dt
import re


def instant(text):
    if not isinstance(text, str) or not re.match(ISO_DATETIME, text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


RUNS = [
    [{"id": 1, "v": 7, "at": "2026-01-01T00:00:00+02:00", "tags": ["a", "b"]}, {"id": 2, "v": 8, "o": {"+1": 3}}],
    # A new field, a new array with an array inside, an emptied array.
    [{"id": 1, "v": 2.5, "tags": [], "files": [{"n": "x", "sizes": [{"w": 1}, {"w": 2}]}, {"n": "y", "sizes": []}]}, {"id": 3, "late": True}],
    # Retyped fields: numbers beside text, a day that doesn't exist, an object that was a number.
    [{"id": 4, "v": "1e5", "at": "2026-02-30T00:00:00Z", "late": {"deep": {"er": {"and": {"so": {"on": {"down": 1}}}}}}}, {"id": 5, "v": 1e5}],
    # An older version of a record changes nothing.
    [{"id": 1, "v": 99}],
]


def contents(loaded):
    return {t: sorted((tuple(sorted(r.asDict().items(), key=str)) for r in loaded.table(t).collect()), key=str) for t in loaded.tables()}


def test_paths_that_need_one_column_are_an_error():
    with pytest.raises(ValueError, match="both need column t.a_b"):
        fields.columns("t", {("A-b",): {fields.TEXT}, ("a b",): {fields.TEXT}})
