"""A provider's type scores are compared within the partition that holds its features."""

from carewalk.models.provider_types import predict_types
from tests.test_physical_plans import get_shuffle_keys


def test_scores_are_not_shuffled_by_provider_and_type(graph, frame):
    types_df = frame(
        [("a", "x"), ("b", "y")], "provider_id string, provider_type string"
    )
    predictions_df = predict_types(graph(["ab", "bc", "ca"]), types_df)
    assert "provider_id, type" not in get_shuffle_keys(predictions_df)
