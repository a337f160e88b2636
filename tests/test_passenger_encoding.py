"""Encoding, scaling and binning jobs against their reference SQL."""

import pytest

from keelson.plans import passenger_encoding as pe
from tests.oracle import assert_same

CASES = [
    (pe.features_ordinal, pe.FEATURES_ORDINAL_SQL),
    (pe.shared_level_vocabulary, pe.SHARED_LEVEL_VOCABULARY_SQL),
    (pe.one_hot_encode, pe.ONE_HOT_ENCODE_SQL),
    (pe.title_label_encode, pe.TITLE_LABEL_ENCODE_SQL),
    (pe.standard_scale, pe.STANDARD_SCALE_SQL),
    (pe.min_max_scale, pe.MIN_MAX_SCALE_SQL),
    (pe.fare_quantile_bins, pe.FARE_QUANTILE_BINS_SQL),
    (pe.age_equal_width_bins, pe.AGE_EQUAL_WIDTH_BINS_SQL),
    (pe.age_band_edges, pe.AGE_BAND_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, con, job, sql):
    assert_same(job(spark, data_dir), con, sql)


def test_one_hot_drop_first(spark, sf_dir):
    cols = pe.one_hot_encode(spark, sf_dir, drop_first=True).columns
    assert "Pclass_1" not in cols and "Sex_female" not in cols and "Embarked_C" not in cols
    assert "Pclass_2" in cols and "Sex_male" in cols and "Embarked_S" in cols
