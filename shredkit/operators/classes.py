"""A goods and services class model learned from class-term documents.

The features are the term texts of each document, read straight from the parsed
document (no shuffle), tokenized and hashed into a fixed-size TF-IDF vector; a
multinomial naive Bayes model is fitted on the documents that carry a class and predicts
the class of those that do not.  Training and scoring are Spark ML jobs, so both scale
with the number of documents.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def term_text(doc: Column, terms_field: str = "terms", text_field: str = "text") -> Column:
    """All term texts of a plain document joined by spaces ('' when it has none)."""
    terms = F.try_variant_get(doc, f'$["{terms_field}"]', "variant").try_cast("array<variant>")
    texts = F.transform(terms, lambda t: F.try_variant_get(t, f'$["{text_field}"]', "string"))
    return F.coalesce(F.array_join(texts, " "), F.lit(""))


def fit_classes(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit on ``text, class_no`` rows; class numbers map to label indices explicitly."""
    train = labelled.select("text", F.col("class_no").cast("string").alias("class_label"))
    indexer = StringIndexer(inputCol="class_label", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted_class", labels=indexer.labels),
        ]
    )
    return pipeline.fit(train)


def predict_classes(model: PipelineModel, docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the predicted ``class_no`` and its probability."""
    scored = model.transform(docs.withColumn("class_label", F.lit(None).cast("string")))
    prob = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(*keep, F.col("predicted_class").cast("int").alias("class_no"), prob.alias("probability"))
