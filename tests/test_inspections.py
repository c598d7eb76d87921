"""RED violations per business, the export round trip, and table shape."""

from __future__ import annotations

import os

from tidemill.plans import inspections as ins
from tidemill.sources.tables import read_source
from tests.oracle import assert_matches_sql


def test_counts_match_expected_sql(spark, sf001):
    df = ins.red_violations(read_source(spark, sf001, "inspection_rows"))
    assert_matches_sql(df, sf001, ins.RED_VIOLATIONS_SQL)


def test_table_shape(spark, sf001):
    assert_matches_sql(ins.inspection_table_shape_query(spark, sf001), sf001, ins.INSPECTION_TABLE_SHAPE_SQL)


def test_name_variants(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(ins.inspection_name_variants_query(spark, d), d, ins.NAME_VARIANTS_SQL)
    # Names made up for the test.
    df = spark.createDataFrame([("Blue Fin",), ("blue fin ",), ("BLUE FIN",), ("Other",), (None,)], "name string")
    rows = ins.name_variants(df).collect()
    assert [(r.normalized_name, r.n_variants, r.variants, r.n_rows) for r in rows] == [
        ("blue fin", 3, ["BLUE FIN", "Blue Fin", "blue fin "], 3)
    ]
