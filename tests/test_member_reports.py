"""Member-score reports against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from keelson.plans import member_reports as mr
from tests.oracle import assert_same

CASES = [
    (mr.member_accuracy, mr.MEMBER_ACCURACY_SQL),
    (mr.member_log_loss, mr.MEMBER_LOG_LOSS_SQL),
    (mr.member_confusion, mr.MEMBER_CONFUSION_SQL),
    (mr.member_outcome_counts, mr.MEMBER_OUTCOME_COUNTS_SQL),
    (mr.member_error_slices, mr.MEMBER_ERROR_SLICES_SQL),
    (mr.member_soft_vote, mr.MEMBER_SOFT_VOTE_SQL),
    (mr.member_hard_vote, mr.MEMBER_HARD_VOTE_SQL),
    (mr.member_fold_accuracy, mr.MEMBER_FOLD_ACCURACY_SQL),
    (mr.member_ranking, mr.MEMBER_RANKING_SQL),
    (mr.member_fold_box_summary, mr.MEMBER_FOLD_BOX_SUMMARY_SQL),
]


def test_more_scores_make_more_parts(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(mr, "ROWS_PER_PART", 1_000)
    scores = mr.member_scores(spark, sf_dir)
    assert scores.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, con, job, sql):
    assert_same(job(spark, data_dir), con, sql)
