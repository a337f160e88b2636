"""Profile and report jobs against their reference SQL, plus sketch bounds."""

import pytest
from pyspark.sql import functions as F

from keelson.plans import passenger_profiles as pp
from tests.oracle import assert_same

CASES = [
    (pp.survival_by_title_class, pp.SURVIVAL_BY_TITLE_CLASS_SQL),
    (pp.column_profile, pp.COLUMN_PROFILE_SQL),
    (pp.distinct_values, pp.DISTINCT_VALUES_SQL),
    (pp.value_frequencies, pp.VALUE_FREQUENCIES_SQL),
    (pp.survival_rate_by_group, pp.SURVIVAL_RATE_BY_GROUP_SQL),
    (pp.shared_cabins, pp.SHARED_CABINS_SQL),
    (pp.fare_quantile_survival, pp.FARE_QUANTILE_SURVIVAL_SQL),
    (pp.fare_class_crosstab, pp.FARE_CLASS_CROSSTAB_SQL),
    (pp.title_class_pivot, pp.TITLE_CLASS_PIVOT_SQL),
    (pp.correlation_matrix, pp.CORRELATION_MATRIX_SQL),
    (pp.survival_rate_interval, pp.SURVIVAL_RATE_INTERVAL_SQL),
    (pp.fare_box_summary, pp.FARE_BOX_SUMMARY_SQL),
    (pp.pair_histograms, pp.PAIR_HISTOGRAMS_SQL),
    (pp.class_mean_fare, pp.CLASS_MEAN_FARE_SQL),
    (pp.repeated_tickets, pp.REPEATED_TICKETS_SQL),
    (pp.first_per_ticket, pp.FIRST_PER_TICKET_SQL),
    (pp.top_fares, pp.TOP_FARES_SQL),
    (pp.most_common_surnames, pp.MOST_COMMON_SURNAMES_SQL),
    (pp.frequent_surname_passengers, pp.FREQUENT_SURNAME_PASSENGERS_SQL),
    (pp.rare_surname_passengers, pp.RARE_SURNAME_PASSENGERS_SQL),
    (pp.name_pattern_search, pp.NAME_PATTERN_SEARCH_SQL),
    (pp.passenger_filter, pp.PASSENGER_FILTER_SQL),
    (pp.stratified_folds, pp.STRATIFIED_FOLDS_SQL),
    (pp.test_with_baseline, pp.TEST_WITH_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, con, job, sql):
    assert_same(job(spark, data_dir), con, sql)


def test_folds_bucketed_equal_global(spark, sf_dir, con):
    """Ranking in many id buckets gives the same folds as one global ranking."""
    from keelson.operators import folds
    df = pp.train_passengers(spark, sf_dir).select("PassengerId", "Survived")
    ranked = folds.class_rank(df, "Survived", "PassengerId", rows_per_bucket=500)
    got = {r[0]: r[1] for r in ranked.select("PassengerId", "__rank").collect()}
    want = dict(con.sql("SELECT PassengerId, row_number() OVER (PARTITION BY Survived ORDER BY PassengerId) - 1 "
                        "FROM (SELECT DISTINCT * FROM passenger_train)").fetchall())
    assert got == want


def test_approx_quantile_rank_bound(spark, data_dir, con):
    out = pp.approx_fare_quantiles(spark, data_dir).collect()
    assert len(out) == 9
    for r in out:
        lo, hi = con.sql(f"SELECT count(*) FILTER (WHERE Fare < {r.fare}), count(*) FILTER (WHERE Fare <= {r.fare}) "
                         f"FROM (SELECT DISTINCT * FROM passenger_train) WHERE Pclass = {r.Pclass} "
                         "AND Fare IS NOT NULL").fetchall()[0]
        # some position r in [lo + 1, hi] must lie within 1% of q * n
        target = r.q * r.n
        assert lo + 1 - 0.01 * r.n <= target <= hi + 0.01 * r.n


def test_approx_distinct_surnames_bound(spark, data_dir, con):
    out = {r.split: r for r in pp.approx_distinct_surnames(spark, data_dir).collect()}
    truth = dict(con.sql("""
        WITH p AS (SELECT 'train' s, Name FROM (SELECT DISTINCT * FROM passenger_train)
                   UNION ALL SELECT 'test', Name FROM (SELECT DISTINCT * FROM passenger_test))
        SELECT s, count(DISTINCT split_part(Name, ',', 1)) FROM p GROUP BY s
        UNION ALL SELECT 'all', count(DISTINCT split_part(Name, ',', 1)) FROM p""").fetchall())
    assert set(out) == {"train", "test", "all"}
    for s, n in truth.items():
        assert abs(out[s].surnames - n) <= 0.05 * n
