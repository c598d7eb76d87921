"""Roster fallback decisions and the greeting fan-out."""

from __future__ import annotations

from tidemill.plans import roster as ro
from tests.oracle import assert_matches_sql


def _fetches(spark):
    # Response bodies made up for the test.
    return spark.createDataFrame(
        [
            (1, 200, '{"message": "success", "people": [{"craft": "Tern", "name": "Zoë Ár"}, "odd"], "number": 5}'),
            (2, 200, '{"people": [], "number": 0}'),
            (3, 503, "<html>unavailable</html>"),
            (4, 0, None),
            (5, 200, '{"people": [{"craft": "A", "name": "B"}]}'),
            (6, 200, '{"people": [{"craft": "A", "name": "B"}], "number": 1.0}'),
            (7, 200, '{"people": [{"craft": "A"'),
            (8, 204, '{"people": [{"name": "Solo"}], "number": 1}'),
        ],
        "fetch_id bigint, http_status int, body string",
    )


def test_decisions(spark):
    got = {r.fetch_id: (r.head_count, r.n_listed, r.used_default) for r in ro.roster_decisions(_fetches(spark)).collect()}
    fallback = (12, 12, True)
    assert got == {1: (5, 2, False), 2: (0, 0, False), 3: fallback, 4: fallback, 5: fallback, 6: fallback,
                   7: fallback, 8: (1, 1, False)}


def test_messages(spark):
    rows = ro.roster_messages(_fetches(spark)).collect()
    by_key = {(r.fetch_id, r.position): r for r in rows}
    assert by_key[(1, 0)].message == "Zoë Ár is currently in space flying on the Tern! Hello! :)"
    assert by_key[(1, 1)].craft is None and by_key[(1, 1)].message is None
    assert by_key[(8, 0)].message is None
    assert not any(r.fetch_id == 2 for r in rows)
    assert sum(1 for r in rows if r.fetch_id == 3) == 12
    assert by_key[(3, 11)].name == "Ye Guangfu"


def test_matches_expected_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(ro.roster_payload_or_default_query(spark, d), d, ro.ROSTER_DECISIONS_SQL)
        assert_matches_sql(ro.roster_messages_job_query(spark, d), d, ro.ROSTER_MESSAGES_SQL)
