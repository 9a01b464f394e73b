"""A text classifier for keyword genres, trained on the curated keyword list with Spark ML."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.config import ALLOWED_GENRES
from tvpulse.functions.text import fold_keyword
from tvpulse.sources.lake import checkpointed

def with_words(df: DataFrame, column: str = "keyword") -> DataFrame:
    """Add ``words``: the folded keyword split on spaces."""
    return df.withColumn("words", F.filter(F.split(fold_keyword(F.col(column)), " "), lambda w: w != ""))


@dataclass
class GenreModel:
    """A fitted feature pipeline and classifier with its genre labels."""

    pipeline: PipelineModel
    labels: list[str]


def train_genre_model(curated: DataFrame, allowed: tuple[str, ...] = ALLOWED_GENRES, features: int = 1 << 16) -> GenreModel:
    """Fit term counts of folded words and word pairs, then multinomial naive Bayes.

    Naive Bayes trains in one aggregation pass over the examples, so the cost is
    a single distributed job whatever the size of the curated list. The
    examples are materialised once, since the label index and the model each
    read them.

    Training rows are curated keywords whose genre is exactly one of ``allowed``.
    """
    train = checkpointed(with_words(curated.where(F.col("genre").isin(list(allowed))).select("keyword", "genre")))
    indexer = StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=features),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=features),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
        NaiveBayes(smoothing=0.5, modelType="multinomial"),
    ]
    pipeline = Pipeline(stages=stages).fit(indexer.transform(train))
    return GenreModel(pipeline, list(indexer.labels))


def predict_genres(model: GenreModel, keywords: DataFrame) -> DataFrame:
    """``keyword, genre, probability`` for each keyword: the most likely genre and its probability."""
    scored = model.pipeline.transform(with_words(keywords.select("keyword")))
    labels = F.array(*[F.lit(x) for x in model.labels])
    return scored.select(
        "keyword",
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("genre"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )
