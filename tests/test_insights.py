import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tvpulse.plans import search


def test_genre_classifier_beats_chance_on_held_out_keywords(spark, mid_root):
    from tvpulse.operators import genre_model

    cur = spark.read.parquet(f"{mid_root}/keyword_genres.parquet").where(F.col("genre").isin("C-DRAMA", "K-DRAMA", "Action", "Horror"))
    train, test = cur.randomSplit([0.8, 0.2], seed=11)
    model = genre_model.train_genre_model(train)
    pred = genre_model.predict_genres(model, test.select("keyword")).join(test.select("keyword", F.col("genre").alias("truth")), "keyword")
    acc = pred.agg(F.avg((F.col("genre") == F.col("truth")).cast("double"))).first()[0]
    assert acc > 0.4
