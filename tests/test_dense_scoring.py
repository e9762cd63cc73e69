"""Check that short feature vectors are dense and match the output of the saved pipeline stages."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import lit

from doorstep.models.features import FeatureEncoder
from tests.test_large_fits import FEATURES, generate_synthetic_orders


def test_short_vectors_are_dense_and_match_pipeline_output(spark):
    orders_df = generate_synthetic_orders(spark, 300)
    encoder = FeatureEncoder.learn(orders_df.filter("zone != 'zone 3'"), FEATURES)
    expected = dict(
        PipelineModel(encoder.stages())
        .transform(orders_df)
        .select("order_id", "features")
        .collect()
    )
    actual = dict(encoder.transform(orders_df).select("order_id", "features").collect())
    assert actual == expected and all(
        isinstance(vector, DenseVector) for vector in actual.values()
    )
    with pytest.raises(Exception, match="Encountered NaN"):
        encoder.transform(orders_df.withColumn("amount", lit(float("nan")))).collect()
