"""Label sets over time against going through all versions in order."""

import json
import os
from collections import defaultdict

import duckdb
import pytest

from pagetide.plans import quality
from tests.compare import normalize
from tests.test_api_loads import instant


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stretches_of_equal_label_sets(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    held = defaultdict(set)
    for root, label in con.execute(f"SELECT _root_id, id FROM '{folder}/issue_label_store.parquet'").fetchall():
        held[root].add(label)
    versions = defaultdict(dict)
    for i, at in con.execute(f"SELECT id, updated_at::TIMESTAMPTZ FROM '{folder}/issue_store.parquet'").fetchall():
        versions[i][at] = ((), held[i])
    for response, fetched, body in con.execute(
        f"SELECT response_id, fetched_at, body FROM '{folder}/issue_responses.parquet' WHERE status = 200"
    ).fetchall():
        try:
            page = json.loads(body)
        except (TypeError, ValueError):
            continue
        for pos, record in enumerate(page if isinstance(page, list) else []):
            at = instant(record.get("updated_at"))
            if at and type(record.get("id")) is int:
                labels = {label["id"] for label in record.get("labels") or [] if label.get("id") is not None}
                seen = versions[record["id"]].get(at, ((), None))
                versions[record["id"]][at] = max(seen, ((fetched, response, pos), labels), key=lambda v: v[0])
    expected = []
    for i, found in versions.items():
        rows = []
        for at, (_, labels) in sorted(found.items()):
            if not rows or rows[-1][1] != sorted(labels):
                rows.append((at, sorted(labels)))
        ends = [at for at, _ in rows[1:]] + [None]
        expected += [(i, at, end, labels, end is None) for (at, labels), end in zip(rows, ends)]
    assert normalize(map(tuple, quality.label_child_history(spark, folder).collect())) == normalize(expected)
    assert any(row[3] == [] for row in expected) and len(expected) > len(versions)
