"""End-to-end tests for encoding scoring requests as random forest feature vectors."""

from ridetide.queries.models import request_features_encoded
from tests.support import read_pandas, make_hourly_row, values, write_table


def test_imputes_missing_features_and_deduplicates_requests(spark, tmp_path):
    training_rows = [
        make_hourly_row(f"2016-01-0{day}", temp=float(day)) for day in range(4, 9)
    ]
    write_table(tmp_path, "hourly_history", training_rows)
    write_table(tmp_path, "score_requests", [{"request_id": 1}] * 2)
    encoded_df = request_features_encoded(spark, str(tmp_path))
    assert values(encoded_df) == [(1, [5.5, 6, 60, 8, 0, 1.5, 0, 0, 1, 1, 1])]


def test_every_request_has_17_non_null_features(spark, medium_dir):
    features_by_request = dict(values(request_features_encoded(spark, medium_dir)))
    assert set(features_by_request) == set(
        read_pandas(medium_dir, "score_requests").request_id
    )
    assert all(
        len(features) == 17 and None not in features
        for features in features_by_request.values()
    )
