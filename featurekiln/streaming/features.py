"""Feature encoding of listing lines as they arrive, with models fitted beforehand.

Each micro-batch (one delivery or several) is deduplicated against the stream
state, encoded exactly as the batch job encodes later deliveries (infinity caps
of each delivery, rates valid at its arrival) and written to its own epoch
folder.  A replay after a crash rewrites the same folder, so every line
lands in the feature table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.operators.models import load_model
from featurekiln.plans.features import FEATURE_COLUMNS, FeatureModels, encode
from featurekiln.streaming.listings import drop_stream_repeats, listing_stream, run_until_done, sized_shuffles


def stream_listing_features(
    spark: SparkSession, landing: str, fetches: DataFrame, models: FeatureModels, output: str, checkpoint: str
) -> DataFrame:
    """Encode arriving listing files with ``models`` and append each line once to ``output``.

    The ids of a micro-batch follow the largest id of all earlier ones.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        written = load_model(spark, output)
        last = None if written is None else written.where(F.col("epoch") < epoch_id).agg(F.max("id")).first()[0]
        batch = batch.persist()
        try:
            # Counting fills the cache in one pass; the encoding's steps run side by side and would each deduplicate.
            # A micro-batch without lines only clears old state.
            if batch.count() == 0 and written is not None:
                return
            features = encode(batch, models, "arrival", fetches, id_offset=0 if last is None else last + 1)
            features.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")
        finally:
            batch.unpersist()

    with sized_shuffles(spark, landing):
        query = (
            drop_stream_repeats(listing_stream(spark, landing))
            .writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_until_done(query)
    table = spark.read.parquet(output)
    return table.select(*[F.col(c) for c in FEATURE_COLUMNS if c in table.columns])
