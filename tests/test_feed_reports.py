"""Reports across both feeds, against reference SQL and a union-find."""

from keelson.plans import feed_reports
from tests.oracle import assert_same


def test_feed_drift_matches_sql(spark, data_dir, con):
    assert_same(feed_reports.feed_drift_report(spark, data_dir), con, feed_reports.FEED_DRIFT_REPORT_SQL)


def test_travel_parties_match_a_union_find(spark, data_dir, con):
    people = con.sql("SELECT DISTINCT PassengerId, Survived, Ticket, Cabin FROM passenger_train UNION ALL "
                     "SELECT DISTINCT PassengerId, NULL, Ticket, Cabin FROM passenger_test").fetchall()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for person, _, ticket, cabin in people:
        codes = [("cabin", c) for c in (cabin or "").split(" ") if len(c) > 1]
        for link in [("ticket", ticket)] * (ticket is not None) + codes:
            parent[root(link)] = root(("person", person))
    parties = {}
    for person, survived, _, _ in people:
        parties.setdefault(root(("person", person)), []).append((person, survived))
    expected = {}
    for party in parties.values():
        labels = [s for _, s in party if s is not None]
        for person, survived in party:
            known, lived = len(labels) - (survived is not None), sum(labels) - (survived or 0)
            expected[person] = (min(party)[0], len(party), known, lived, lived / known if known else None)
    rows = feed_reports.travel_parties(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {r.PassengerId: tuple(r)[1:] for r in rows} == expected
