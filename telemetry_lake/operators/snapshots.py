"""Camera images: out of the traffic rows and into a table that holds each image once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE = "image_sha256"


def holds_image(snapshot: Column) -> Column:
    """True for non-empty standard Base64 text, padded to a multiple of four characters."""
    return F.coalesce((F.length(snapshot) % 4 == 0) & snapshot.rlike(r"^[A-Za-z0-9+/]+={0,2}\z"), F.lit(False))


def extract_images(spark: SparkSession, traffic: DataFrame, root: str) -> DataFrame:
    """Write ``<root>/images`` (image_sha256, n_bytes, image) and ``<root>/traffic``: every
    traffic record once, with ``image_sha256`` in place of its image and any other snapshot
    text as it was. Both folders must be new. Returns, per image, image_sha256, n_bytes,
    n_records, first_seen and last_seen.

    Images are the same when their bytes are, however they were encoded. Copies of a record are
    dropped after its image has given way to the key, so images are not compared or moved for
    that; each task passes on an image once.
    """
    image = F.when(holds_image(F.col("snapshot")), F.unbase64("snapshot"))
    keyed = traffic.withColumn("_image", image).withColumn(IMAGE, F.sha2("_image", 256))
    slim = keyed.withColumn("snapshot", F.when(F.col(IMAGE).isNull(), F.col("snapshot"))).drop("_image")
    slim.distinct().write.parquet(f"{root}/traffic")
    images = keyed.where(F.col(IMAGE).isNotNull()).groupBy(IMAGE).agg(F.first("_image").alias("image"))
    images.select(IMAGE, F.length("image").cast("long").alias("n_bytes"), "image").write.parquet(f"{root}/images")
    seen = (spark.read.parquet(f"{root}/traffic").where(F.col(IMAGE).isNotNull()).groupBy(IMAGE)
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    return spark.read.parquet(f"{root}/images").select(IMAGE, "n_bytes").join(seen, IMAGE)
