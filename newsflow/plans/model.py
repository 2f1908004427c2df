"""Topic-model jobs: preparing training rows, features, fitting, scoring,
saving and labelling stored and streamed articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsflow.functions.text import glue_paragraphs
from newsflow.operators import topic_model as tm
from newsflow.operators import training
from newsflow.plans.common import parsed_messages
from newsflow.session import scratch_path
from newsflow.sources import store as article_store
from newsflow.sources.tables import read_table

SPLIT_SEED = 42
_FITTED: dict = {}


def prepared_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.fill_missing(read_table(spark, base_dir, "training_rows"))


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with a label; missing text becomes one space."""
    return prepared_rows(spark, base_dir)


def train_sample(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly 80 % of the prepared rows, repeatably for a seed."""
    return training.train_ids(prepared_rows(spark, base_dir), seed)


def holdout_complement(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The prepared rows not drawn for training."""
    return training.split(prepared_rows(spark, base_dir), seed)[1]


def training_csv_scan(spark: SparkSession, base_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Export the training rows as headered CSV and load them back."""
    csv_dir = csv_dir or scratch_path(spark, "training-csv")
    rows = read_table(spark, base_dir, "training_rows").select("row_id", "text", "label")
    (rows.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "").csv(csv_dir))
    return (spark.read.schema("row_id bigint, text string, label int")
            .option("header", "true").option("multiLine", "true").option("quote", '"')
            .option("escape", '"').csv(csv_dir))


def label_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic names for every training row's label (null when unknown)."""
    rows = read_table(spark, base_dir, "training_rows")
    topics = read_table(spark, base_dir, "topics").select(F.col("label_id"), F.col("label").alias("name"))
    # the topic list has one row per class: a broadcast side of fixed size
    out = rows.join(F.broadcast(topics), rows["label"] == topics["label_id"], "left")
    return out.select("row_id", rows["label"].alias("label_id"), F.col("name").alias("label"))


def tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus-wide unit-length TF-IDF of the prepared rows, long form."""
    rows = prepared_rows(spark, base_dir)
    tf = tm.row_terms(rows)
    idf = tm.idf_table(tf, rows.count())
    return tm.tfidf(tf, idf).select("row_id", "term", "weight")


def svd_features(spark: SparkSession, base_dir: str, k: int = tm.DEFAULT_K) -> DataFrame:
    """Prepared rows projected on the top-k right singular vectors of their
    TF-IDF matrix (all terms)."""
    rows = prepared_rows(spark, base_dir).cache()
    n = rows.count()
    tf = tm.row_terms(rows).cache()
    vocab = tm.vocabulary(tm.idf_table(tf, n)).cache()
    n_terms = vocab.count()
    sparse = tm.sparse_rows(tm.tfidf(tf, vocab)).cache()
    _, v = tm.fit_svd(sparse, n_terms, k)
    proj = tm.project(sparse, v)
    zeros = F.array_repeat(F.lit(0.0), v.shape[1])
    return (rows.select("row_id").join(proj, "row_id", "left")
            .select("row_id", F.coalesce("features", zeros).alias("features")))


def fitted_model(spark: SparkSession, base_dir: str, k: int = 100, depth: int = 4, trees: int = 20,
                 seed: int = SPLIT_SEED):
    """``(model, train, held_out)``, fitted once per application and content of the training rows."""
    rows = prepared_rows(spark, base_dir)
    content = tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("row_id", "text", "label"))).first())
    key = (spark.sparkContext.applicationId, base_dir, content, k, depth, trees, seed)
    if key not in _FITTED:
        train, held = training.split(rows, seed)
        train, held = train.cache(), held.cache()
        _FITTED[key] = (tm.fit(train, k=k, depth=depth, trees=trees), train, held)
    return _FITTED[key]


def _held_out_predictions(spark, base_dir, **params):
    model, _, held = fitted_model(spark, base_dir, **params)
    pred = model.predict(held)
    return held.join(pred, "row_id").select("row_id", "label", "prediction")


def train_topic_model(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Held-out predictions of the model fitted on the training share."""
    return _held_out_predictions(spark, base_dir, **params)


def boosted_classifier(spark: SparkSession, base_dir: str, k: int = tm.DEFAULT_K, depth: int = tm.DEFAULT_DEPTH,
                       trees: int = tm.DEFAULT_TREES) -> DataFrame:
    """Held-out predictions of the boosted trees on the SVD features."""
    return _held_out_predictions(spark, base_dir, k=k, depth=depth, trees=trees)


def model_accuracy(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Held-out size, correct predictions and their share."""
    pred = _held_out_predictions(spark, base_dir, **params)
    agg = pred.agg(F.count(F.lit(1)).alias("n"),
                   F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
    return agg.select("n", F.coalesce("correct", F.lit(0)).alias("correct"),
                      (F.coalesce("correct", F.lit(0)) / F.col("n")).cast("double").alias("accuracy"))


def model_roundtrip(spark: SparkSession, base_dir: str, model_dir: str | None = None, **params) -> DataFrame:
    """Predictions before saving and after loading the model in a fresh
    session."""
    model, _, held = fitted_model(spark, base_dir, **params)
    model_dir = model_dir or scratch_path(spark, "topic-model")
    model.save(model_dir)
    fresh = spark.newSession()
    loaded = tm.TopicModel.load(fresh, model_dir)
    before = model.predict(held).withColumnRenamed("prediction", "before")
    after = loaded.predict(held).withColumnRenamed("prediction", "after")
    return before.join(after, "row_id").select("row_id", "before", "after")


def predict_topic(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """A predicted topic id and name for every decodable parsed message."""
    model, _, _ = fitted_model(spark, base_dir, **params)
    msgs = parsed_messages(spark, base_dir).where("decoded")
    text = F.coalesce(F.nullif(glue_paragraphs(F.col("content")), F.lit("")), F.lit(" "))
    rows = msgs.select(F.col("msg_offset").alias("row_id"), text.alias("text"))
    pred = model.predict(rows)
    topics = read_table(spark, base_dir, "topics")
    out = pred.join(F.broadcast(topics), pred["prediction"] == topics["label_id"], "left")
    return out.select(F.col("row_id").alias("msg_offset"), F.col("prediction").alias("label_id"), "label")


def backfill_labels(spark: SparkSession, base_dir: str, store_dir: str | None = None, **params) -> DataFrame:
    """Predicted topics for unlabelled stored articles; labelled ones keep
    theirs.  The store is rewritten with the labels, partitioned by date."""
    model, _, _ = fitted_model(spark, base_dir, **params)
    store = read_table(spark, base_dir, "news_store")
    missing = store.where(F.col("label").isNull())
    labelled = tm.label_articles(model, missing, read_table(spark, base_dir, "topics"))
    rewritten = store.where(F.col("label").isNotNull()).unionByName(labelled.select(*store.columns))
    store_dir = store_dir or scratch_path(spark, "store-backfilled")
    article_store.append(rewritten, store_dir, "backfill")
    out = article_store.read(spark, store_dir)
    flags = store.select("article_id", F.col("label").isNull().alias("predicted"))
    return out.join(flags, "article_id").select("article_id", "label", "predicted")


# DuckDB statements of the same results, over the tables as views.
FILL_MISSING_SQL = """
    SELECT row_id, CASE WHEN text IS NULL OR text = '' THEN ' ' ELSE text END AS text, label
    FROM training_rows WHERE label IS NOT NULL
"""

LABEL_NAMES_SQL = """
    SELECT r.row_id, r.label AS label_id, t.label AS label
    FROM training_rows r LEFT JOIN topics t ON r.label = t.label_id
"""


def grid_search(spark: SparkSession, base_dir: str, grid=None, model_dir: str | None = None) -> DataFrame:
    """Cross-validated accuracy of every (k, depth, trees) setting of ``grid`` on
    the training share; the best is refitted there and saved under ``model_dir``."""
    from newsflow.operators import grid as grid_ops
    train, _ = training.split(prepared_rows(spark, base_dir), SPLIT_SEED)
    model_dir = model_dir or scratch_path(spark, "topic-model-best")
    results, _ = grid_ops.grid_search(train, grid or grid_ops.DEFAULT_GRID, model_dir=model_dir)
    return results


def topic_model_training(spark: SparkSession, base_dir: str, grid=None, model_dir: str | None = None) -> DataFrame:
    """Grid-searched model trained on the training share, scored on the
    held-out fifth and saved: sizes, accuracy and the majority share."""
    from newsflow.operators import grid as grid_ops
    train, held = training.split(prepared_rows(spark, base_dir), SPLIT_SEED)
    model_dir = model_dir or scratch_path(spark, "topic-model")
    _, model = grid_ops.grid_search(train.cache(), grid or grid_ops.DEFAULT_GRID, model_dir=model_dir)
    pred = model.predict(held).join(held.select("row_id", "label"), "row_id")
    n_test = held.count()
    majority = held.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    return spark.createDataFrame([(train.count(), n_test, float(acc), float(majority) / n_test if n_test else 0.0)],
                                 "n_train bigint, n_test bigint, accuracy double, majority_share double")
