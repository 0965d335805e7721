"""Large files are read in blocks; whatever the blocks, lines and records are the same."""

from __future__ import annotations

import csv
import io
import random

import pytest

from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.sinks import ParquetTable
from sparkingest.sources.csv_records import REJECTS, csv_records, load_csv_records


@pytest.fixture(params=["64", "1000", "134217728"])
def blocks(spark, request):
    """Sets how many bytes of a file a task reads."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield int(request.param)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_quoted_line_breaks(spark, blocks, tmp_path):
    rng = random.Random(7)
    rows = [(str(i), "".join(rng.choice('a",\n\r\\ é') for _ in range(rng.choice([0, 3, 30, 400]))), None if i % 5 == 0 else "x") for i in range(50)]
    quoted = ['"' + '","'.join(v.replace('"', '""') for v in r[:2]) + '",' + ("" if r[2] is None else '"x"') for r in rows]
    bad = ['"1","short"', '"word","text","x"', '"2",a"b"c,"x"', '"3","never closed\nto the end']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(quoted[:40] + bad) + "\n", newline="")
    (tmp_path / "in" / "b.csv").write_text("\r\n".join(quoted[40:]), newline="")
    schema = TableSchema("T", (("id", "INTEGER", "bigint"), ("text", "STRING", "string"), ("x", "STRING", "string")))
    table, rejects = ParquetTable(spark, str(tmp_path / "t"), schema.struct), ParquetTable(spark, str(tmp_path / "r"), REJECTS)
    load_csv_records(spark, str(tmp_path / "in"), schema, table, rejects)
    got = sorted((r.id, r.text, r.x) for r in table.read().collect())
    want = sorted([(int(a), b, c) for a, b, c in rows] + [(2, 'a"b"c', "x")])
    assert got == want
    assert sorted((r.record, r.reason) for r in rejects.read().collect()) == [(bad[0], "fields"), (bad[3], "malformed"), (bad[1], "type:id")]


def test_records_equal_the_csv_module(spark, blocks, tmp_path):
    rng = random.Random(blocks)
    rows = [["".join(rng.choice('ab",\n') for _ in range(rng.randint(0, 40))) for _ in range(3)] for _ in range(80)]
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    (tmp_path / "a.csv").write_text(out.getvalue(), newline="")
    got = [next(csv.reader(io.StringIO(r.record, newline=""))) for r in csv_records(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(rows)


class PlanOnly:
    """Stands for a table and keeps the plan of what would be appended."""

    def append(self, rows):
        self.plan = rows._jdf.queryExecution().optimizedPlan().toString()


def test_records_are_split_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"1","x\ny","2"\n')
    schema = TableSchema("T", (("id", "INTEGER", "bigint"), ("text", "STRING", "string"), ("n", "INTEGER", "bigint")))
    table, rejects = PlanOnly(), PlanOnly()
    load_csv_records(spark, str(tmp_path), schema, table, rejects)
    assert [t.plan.count("regexp_extract_all") for t in (table, rejects)] == [1, 1]
    assert all("InMemoryRelation" in t.plan for t in (table, rejects)), "both are written from one pass over the files"
