"""Text models on Spark ML: label classifiers and topic discovery.

Features are computed inside the JVM: words and word pairs of the cleaned
text are hashed into one fixed-size count vector (no vocabulary pass), and
a multinomial naive Bayes model is fitted in a single aggregation pass over
the training rows, which scales with the data like a grouped count.  Topics
come from LDA over a vocabulary of frequent words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (CountVectorizer, HashingTF, IndexToString, NGram,
                                RegexTokenizer, SQLTransformer, StopWordsRemover,
                                StringIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.stopwords import word_cloud_stop_words
from feedlens.session import fresh_path
from feedlens.sources.documents import write_table

FEATURE_BITS = 18


def _features() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern="\\s+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << FEATURE_BITS),
    ]


@dataclass
class TrainedClassifier:
    model: PipelineModel
    path: str

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``predicted`` (a training label) and ``score`` (its probability)."""
        scored = self.model.transform(df.withColumn("text", F.coalesce("text", F.lit(""))))
        return scored.withColumn(
            "score", F.array_max(vector_to_array("probability"))).drop(
            "words", "pairs", "terms", "features", "rawPrediction", "probability",
            "prediction")


def train_text_classifier(train: DataFrame, label: str, path: str,
                          smoothing: float = 1.0) -> TrainedClassifier:
    """Fit text features and a multinomial naive Bayes model; store it."""
    indexer = StringIndexer(inputCol=label, outputCol="label_index", handleInvalid="skip")
    bayes = NaiveBayes(featuresCol="features", labelCol="label_index",
                       modelType="multinomial", smoothing=smoothing)
    stages = _features() + [indexer, bayes]
    model = Pipeline(stages=stages).fit(
        train.select(F.coalesce("text", F.lit("")).alias("text"), label))
    *features, indexer_model, bayes_model = model.stages
    to_label = IndexToString(inputCol="prediction", outputCol="predicted",
                             labels=indexer_model.labels)
    # The stored model needs only the text: features, model, label names.
    full = PipelineModel(stages=features + [bayes_model, to_label])
    full.write().overwrite().save(path)
    return TrainedClassifier(PipelineModel.load(path), path)


def accuracy(predictions: DataFrame, truth: DataFrame, key: str, label: str) -> float | None:
    """Share of ``truth`` rows whose label equals the prediction for their key."""
    row = (truth.select(key, label).join(predictions.select(key, "predicted"), key)
           .agg(F.avg((F.col(label) == F.col("predicted")).cast("double")).alias("acc"))
           .first())
    return row["acc"]


def fit_topics(docs: DataFrame, k: int = 8, vocab_size: int = 5000, min_df: int = 5,
               max_iter: int = 20, seed: int = 7) -> PipelineModel:
    """LDA topics over word counts of ``docs.text`` (stop words removed).

    The counts are stored first, since every iteration reads them again.
    """
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="\\s+", minTokenLength=2),
        StopWordsRemover(inputCol="words", outputCol="kept",
                         stopWords=list(word_cloud_stop_words())),
        CountVectorizer(inputCol="kept", outputCol="counts", vocabSize=vocab_size,
                        minDF=min_df),
    ]).fit(docs.select("text"))
    counts = write_table(words.transform(docs.select("text")).select("counts"),
                         fresh_path(docs.sparkSession, "word-counts"))
    topics = LDA(featuresCol="counts", k=k, maxIter=max_iter, seed=seed,
                 optimizer="online", topicDistributionCol="topics").fit(counts)
    return PipelineModel(stages=[*words.stages, topics])


def topic_terms(model: PipelineModel, top: int = 8) -> DataFrame:
    """``(topic, terms)``: the heaviest words of each topic (``k`` rows)."""
    vocab = model.stages[2].vocabulary
    described = model.stages[3].describeTopics(top)
    rows = [(r["topic"], [vocab[i] for i in r["termIndices"]]) for r in described.collect()]
    return described.sparkSession.createDataFrame(rows, "topic int, terms array<string>")


def assign_topics(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Each document's most likely topic and that topic's weight."""
    scored = model.transform(docs)
    # one generated row per document, so that its topics are inferred only once
    heaviest = F.transform(F.array(vector_to_array("topics")), lambda d: F.struct(
        F.array_max(d).alias("weight"), (F.array_position(d, F.array_max(d)) - 1).cast("int").alias("topic")))
    return scored.select(*docs.columns, F.inline(heaviest))
