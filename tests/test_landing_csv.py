"""The CSV landing area: positional fields, quotes, ragged rows, header-only files."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from reelhouse.plans import bronze

# Made-up feed files for the test.
AWKWARD = (
    'id,date,title,revenue,theaters,distributor\n'
    'a1,2024-03-01,"He said ""Hi"", then left",100,2,Acme\n'
    'a2,2024-03-01,Short Row,50\n'
    'a3,2024-03-01,Long Row,60,3,Zeta,extra,fields\n'
    'a4,2024-03-01,Bad Money,"1,234",3,Zeta\n'
    'a5,2024-03-01,,,,\n'
)
MULTI_LINE = (
    'id,date,title,revenue,theaters,distributor\n'
    'm1,2024-03-02,"Two\nLines",70,1,Acme\n'
)


def write(root, name, text):
    with open(os.path.join(root, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_awkward_records(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write(root, "a.csv", AWKWARD)
    write(root, "empty.csv", "id,date,title,revenue,theaters,distributor\n")
    rows, ledger, rejected = bronze.load_landing_area(spark, root)
    got = {r.id: (r.title, r.revenue, r.theaters, r.distributor) for r in rows.collect()}
    assert got == {
        "a1": ('He said "Hi", then left', Decimal(100), Decimal(2), "Acme"),
        "a2": ("Short Row", Decimal(50), None, None),
        "a3": ("Long Row", Decimal(60), Decimal(3), "Zeta"),
        "a5": (None, None, None, None),
    }
    assert all(r.source_file.endswith("a.csv") for r in rows.collect())
    assert ledger.count() == 2
    assert [(r.id, r.revenue, r.reason) for r in rejected.collect()] == [("a4", "1,234", "revenue")]
    again, new_ledger, _ = bronze.load_landing_area(spark, root, ledger)
    assert again.count() == 0 and new_ledger.count() == 0


def test_multi_line_titles_are_opt_in(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write(root, "m.csv", MULTI_LINE)
    rows, _, _ = bronze.load_landing_area(spark, root, multi_line=True)
    assert [(r.id, r.title) for r in rows.collect()] == [("m1", "Two\nLines")]


def test_odd_file_names_load_whole(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    names = ["a+b.csv", "x[1].csv", "100%.csv", "50%25.csv", "sp ace.csv", "{c}#é.csv"]
    for k, name in enumerate(names):
        write(root, name, f"id,date,title,revenue,theaters,distributor\nn{k},2024-03-01,Title,1,1,Acme\n")
    rows, ledger, _ = bronze.load_landing_area(spark, root)
    assert {r.source_file.rpartition("/")[2] for r in rows.collect()} == set(names)
    assert ledger.count() == len(names)
