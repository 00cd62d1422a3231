"""Ordinary names with digits and random tokens. All names and tokens are made up for this test."""

from pyspark.sql import functions as F

from groundtrack.llm import secrets

ORDINARY = [
    "backup-2023-11-05-weekly", "/usr/local/lib/python3/site-packages", "station_report_20240131_final",
    "/home/data/archive2021/images-large", "release-notes-version-2-14-1",
]
RANDOM = ["q7Zp0KxW9vT3mB8sLr2NdY6f", "Zk3/9fQx+Lw7RtVb2HsYp0Ae", "X4J9QK2M7VT3B8ZR5WNC", "hT5xPq9LmZ2vKc8RwY4b"]


def test_names_with_digits_are_no_secrets(spark):
    plain = "the readings of each station were written to the archive and checked by the people on duty " * 50
    docs = spark.createDataFrame([(i, f"{plain} see {t} here") for i, t in enumerate(ORDINARY + RANDOM)], "doc_id long, text string")
    samples = secrets.random_strings(spark).withColumn("is_random", F.lit(1)).unionByName(
        secrets.ordinary_identifiers(docs.selectExpr("doc_id", f"'{plain}' AS text")).withColumn("is_random", F.lit(0))
    )
    model = secrets.train(samples)
    tokens = spark.createDataFrame([(t,) for t in ORDINARY + RANDOM], "token string")
    ratios = {r.token: r.ratio for r in tokens.select("token", secrets.log_ratio(F.col("token"), model).alias("ratio")).collect()}
    found = {r.doc_id for r in secrets.find_secrets(docs, model).where("size(added) > 0").collect()}
    assert found == set(range(len(ORDINARY), len(ORDINARY + RANDOM))), ratios
