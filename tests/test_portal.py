import re

import pytest

from urbanpulse.operators import portal as PO
from urbanpulse.plans import portal as P


def test_links_match_python_findall(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/portal_pages.parquet").collect()
    expected = []
    for p in pages:
        for i, m in enumerate(re.findall(PO.ARCHIVE_LINK_PATTERN, p.html)):
            y, mo = re.search(r"/trips_([0-9]+)_([0-9]+)_", m).groups()
            expected.append((p.page_id, i, m, int(y), int(mo)))
    got = sorted(tuple(r) for r in P.extract_archive_links(spark, tables_dir).collect())
    assert got == sorted(expected) and got


def test_first_link_per_month(spark, tables_dir):
    links = [tuple(r) for r in P.extract_archive_links(spark, tables_dir).collect()]
    got = {(r.year, r.month): r.link for r in P.archives_for_months(spark, tables_dir).collect()}
    assert len(got) == 48
    for (y, m), link in got.items():
        cands = sorted((p, pos, lk) for p, pos, lk, _, _ in links if f"trips_{y}_{m:02d}" in lk)
        assert link == (cands[0][2] if cands else None)


def test_bad_month_is_refused(spark, tables_dir):
    links = P.extract_archive_links(spark, tables_dir)
    with pytest.raises(ValueError):
        PO.archives_for_months(links, PO.month_requests(spark, [23], [13])).collect()
