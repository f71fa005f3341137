"""Jobs over short public messages with a hand label (``messages``).

Texts carry URLs, retweet markers, mentions, accents and some mojibake.  The
token pipeline (mask URLs, lower-case, blank out non-alphanumerics, split,
drop stop words) is one chain of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as tx
from quarry.sources.tables import table

# Verbs that, opening a sentence, mark a call to action.
ACTION_VERBS = ["join", "read", "watch", "learn", "check", "see", "find", "get", "help", "discover",
                "register", "download", "meet", "try", "share"]


def tokenized(spark: SparkSession, root: str) -> DataFrame:
    """(message_id, tokens) for every message."""
    return table(spark, root, "messages").select("message_id", tx.message_tokens("text").alias("tokens"))


def message_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tokens of every message, in order, stop words removed."""
    return tokenized(spark, root)


_STOP_SQL = ", ".join(f"'{w}'" for w in tx.MESSAGE_STOP_WORDS)
_TOKENS_SQL = (r"list_filter(string_split(regexp_replace(lower(regexp_replace(text, '(?i)https?://\S*', "
               r"'urlplaceholder', 'g')), '[^\p{L}\p{Nd}]', ' ', 'g'), ' '), "
               f"lambda t: t <> '' AND t NOT IN ({_STOP_SQL}))")
_TOKENS_CTE = f"m AS (SELECT message_id, {_TOKENS_SQL} AS tokens FROM messages)"

MESSAGE_TOKENS_SQL = f"WITH {_TOKENS_CTE} SELECT message_id, tokens FROM m"


def message_stems(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct token with its Porter stem and number of occurrences."""
    counts = (tokenized(spark, root).select(F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return tx.stem_vocabulary(counts, "token").select("token", "stem", "n")


def message_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """Tokens replaced by their dictionary form, noun reading first, then verb.

    The lexicon lists common English forms; all other tokens stay as they are.
    """
    docs = tokenized(spark, root)
    lemmas = tx.lemmatize(docs, "message_id", "tokens", tx.english_lexicon(spark))
    return docs.join(lemmas, "message_id", "left").select(
        "message_id", "tokens", F.coalesce("lemmas", F.array().cast("array<string>")).alias("lemmas"))


def message_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Term counts and plain, smooth and raw TF-IDF weights per (message, term)."""
    return tx.tf_idf(tokenized(spark, root), "message_id", "tokens")


_TFIDF_CTE = f"""{_TOKENS_CTE},
t AS (SELECT message_id, unnest(tokens) AS term FROM m),
tf AS (SELECT message_id, term, COUNT(*) AS tf FROM t GROUP BY ALL),
d AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM messages),
w AS (
  SELECT tf.message_id, tf.term, tf.tf, d.df, tf.tf * (ln(n.n / d.df) + 1) AS p,
         tf.tf * (ln((n.n + 1) / (d.df + 1)) + 1) AS s, tf.tf * ln((n.n + 1) / (d.df + 1)) AS raw
  FROM tf JOIN d USING (term), n
), tfidf AS (
  SELECT message_id, term, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df,
         p / sqrt(SUM(p * p) OVER (PARTITION BY message_id)) AS plain,
         s / sqrt(SUM(s * s) OVER (PARTITION BY message_id)) AS smooth, raw
  FROM w
)"""

MESSAGE_TFIDF_SQL = f"WITH {_TFIDF_CTE} SELECT * FROM tfidf"


def message_vocabulary(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    """The 1000 most frequent terms, skipping terms found in over half of the messages."""
    return tx.vocabulary(tokenized(spark, root), "message_id", "tokens", size=size, max_df=0.5)


MESSAGE_VOCABULARY_SQL = f"""
WITH {_TOKENS_CTE},
t AS (SELECT message_id, unnest(tokens) AS term FROM m),
s AS (SELECT term, COUNT(*) AS occurrences, COUNT(DISTINCT message_id) AS df FROM t GROUP BY term),
k AS (SELECT * FROM s WHERE df <= (SELECT COUNT(*) FROM messages) * 0.5),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY occurrences DESC, term ASC) - 1 AS index FROM k)
SELECT CAST(index AS INTEGER) AS index, term, CAST(occurrences AS BIGINT) AS occurrences, CAST(df AS BIGINT) AS df
FROM r WHERE index < 1000
"""


def message_bigrams(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The 50 most frequent adjacent token pairs, ties by the pair text."""
    pairs = tokenized(spark, root).select(F.explode(tx.ngrams("tokens", 2)).alias("bigram"))
    counts = pairs.groupBy("bigram").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("bigram").asc()]
    from quarry.operators.recommend import attach_rank
    return attach_rank(counts.orderBy(*order).limit(k), order).select("rank", "bigram", "count")


MESSAGE_BIGRAMS_SQL = f"""
WITH {_TOKENS_CTE},
b AS (SELECT unnest(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS bigram
      FROM m WHERE len(tokens) >= 2),
c AS (SELECT bigram, COUNT(*) AS count FROM b GROUP BY bigram),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY count DESC, bigram ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, bigram, CAST(count AS BIGINT) AS count FROM r WHERE rank <= 50
"""


def message_verb_openers(spark: SparkSession, root: str) -> DataFrame:
    """Whether some sentence of the message opens with an action verb or the retweet marker."""
    m = table(spark, root, "messages")
    return m.select("message_id", tx.starts_with_verb("text", ACTION_VERBS).alias("starts_with_verb"))


_VERBS_SQL = ", ".join(f"'{v}'" for v in ACTION_VERBS)
_VERB_CTE = rf"""
vb AS (
  SELECT message_id, len(list_filter(string_split_regex(text, '[.!?]'),
           lambda p: regexp_extract(p, '[\p{{L}}\p{{Nd}}@]+', 0) = 'RT'
                     OR lower(regexp_extract(p, '[\p{{L}}\p{{Nd}}@]+', 0)) IN ({_VERBS_SQL}))) > 0 AS starts_with_verb
  FROM messages
)"""

MESSAGE_VERB_OPENERS_SQL = f"WITH {_VERB_CTE} SELECT message_id, starts_with_verb FROM vb"


def message_feature_union(spark: SparkSession, root: str, tfidf_weight: float = 1.0,
                          verb_weight: float = 0.5) -> DataFrame:
    """One weighted sparse feature vector per message, in long form: smooth TF-IDF terms and the
    verb-opener flag."""
    weights = message_tfidf(spark, root).select(
        "message_id", F.concat(F.lit("tfidf:"), "term").alias("feature"),
        (F.col("smooth") * tfidf_weight).alias("value"))
    verbs = message_verb_openers(spark, root).where("starts_with_verb").select(
        "message_id", F.lit("verb").alias("feature"), F.lit(verb_weight).alias("value"))
    return weights.unionByName(verbs).where(F.col("value") != 0)


MESSAGE_FEATURE_UNION_SQL = f"""
WITH {_TFIDF_CTE}, {_VERB_CTE}
SELECT message_id, 'tfidf:' || term AS feature, smooth AS value FROM tfidf WHERE smooth <> 0
UNION ALL
SELECT message_id, 'verb' AS feature, 0.5 AS value FROM vb WHERE starts_with_verb
"""


# -- classifiers -----------------------------------------------------------------------------------

SEED = 42


def classifier_input(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its tokens, verb flag and hand label, if it has one."""
    return table(spark, root, "messages").select(
        "message_id", "text", "category", "category_confidence", tx.message_tokens("text").alias("tokens"),
        tx.starts_with_verb("text", ACTION_VERBS).cast("double").alias("verb"))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Confidently labelled messages with tokens, verb flag and a seeded 75/25 split."""
    from quarry.operators.models import split_random, spread
    rows = classifier_input(spark, root).where("category IS NOT NULL AND category_confidence = 1.0").drop("category_confidence")
    return split_random(spread(rows, "message_id"), "message_id", {"train": 0.75, "test": 0.25}, SEED)


def message_features(train: DataFrame, vocab_size: int | None = None, max_df: float = 1.0, min_df: int = 1,
                     with_verb: bool = True):
    """Fit the feature pipeline on training rows: smooth TF-IDF over the training vocabulary (plus the
    verb flag) and the label index.  Returns the fitted PipelineModel.

    Every term of the training rows counts, however rare, unless ``vocab_size``
    asks for the most frequent ones only.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from quarry.operators.models import fit_smooth_tfidf, top_terms
    vocab = top_terms(train, "tokens", size=vocab_size, max_df=max_df, min_df=min_df)
    tfidf = fit_smooth_tfidf(train, "tokens", vocab, out="tfidf")
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc",
                           handleInvalid="keep").fit(train)
    inputs = ["tfidf", "verb"] if with_verb else ["tfidf"]
    return PipelineModel(stages=[*tfidf.stages, labels, VectorAssembler(inputCols=inputs, outputCol="features")])


def text_pipeline(classifier):
    """Unfitted pipeline from a raw message text and its category to a prediction."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from quarry.operators.text_stages import HashedTfIdf, Terms, VerbOpener
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        Terms(inputCol="text", outputCol="terms"),
        VerbOpener(inputCol="text", outputCol="opener", verbs=list(ACTION_VERBS)),
        HashedTfIdf(inputCol="terms", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "opener"], outputCol="features"), classifier])


def fit_text_classifier(train: DataFrame, classifier):
    """Fitted pipeline that takes raw ``text`` alone and adds the ``predicted`` category."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import IndexToString
    labels, *stages = text_pipeline(classifier).fit(train).stages
    return PipelineModel(stages=[*stages, IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)])


def _classify(spark: SparkSession, root: str, save: bool = False):
    from pyspark.ml.classification import RandomForestClassifier
    rows = labelled(spark, root).select("message_id", "text", "category", "split").cache()
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=12, seed=SEED)
    model = fit_text_classifier(rows.where(F.col("split") == "train"), forest)
    if save:
        from quarry.session import work_dir
        model.write().overwrite().save(f"{work_dir(spark, 'message_classifier')}/model")
    test = model.transform(rows.where(F.col("split") == "test"))
    return test, rows


def message_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of message category on smooth TF-IDF and the verb flag; per-class test quality."""
    from quarry.operators.models import classification_report
    test, _ = _classify(spark, root, save=True)
    rep = classification_report(test, "category", "predicted")
    return rep.select(F.col("class").alias("category"), "support", "precision", "recall", "f1")


def message_auto_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every message with a classifier that was saved whole and loaded again.

    It learns from three quarters of the confidently labelled messages
    (``role`` train; the rest are test, all further messages other) and needs
    nothing but the raw text.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from quarry.operators.models import split_random
    from quarry.session import work_dir
    rows = split_random(table(spark, root, "messages"), "message_id", {"train": 0.75, "test": 0.25}, SEED)
    sure = F.coalesce(F.col("category").isNotNull() & (F.col("category_confidence") == 1), F.lit(False))
    rows = rows.select("message_id", "text", "category", F.when(sure, F.col("split")).otherwise("other").alias("role"))
    path = f"{work_dir(spark, 'message_auto_labels')}/model"
    linear = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    fit_text_classifier(rows.where("role = 'train'"), linear).write().save(path)
    return PipelineModel.load(path).transform(rows.drop("category")).select("message_id", "role", "predicted")


def message_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted category on test rows, every pair of classes included."""
    from quarry.operators.models import confusion_matrix
    test, rows = _classify(spark, root)
    classes = rows.select("category").distinct()
    return confusion_matrix(test, "category", "predicted", classes)


def cross_validate(train: DataFrame, pipeline, grid: list, folds: int = 3) -> list[float]:
    """Mean macro F1 on the held-out fold for each setting; the whole pipeline is fitted on the other folds."""
    from pyspark.ml.tuning import CrossValidator
    from quarry.operators.models import MacroF1Evaluator, unit_hash
    rows = train.select("message_id", "text", "category", F.floor(unit_hash(F.col("message_id"), SEED + 1) * folds).cast("int").alias("fold")).cache()
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=MacroF1Evaluator(), foldCol="fold",
                            numFolds=folds, parallelism=4, seed=SEED)
    scores = [float(m) for m in search.fit(rows).avgMetrics]
    rows.unpersist()
    return scores


def message_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """3-fold cross-validated macro F1 of four forest settings (trees x minimum rows per leaf)."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.tuning import ParamGridBuilder
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", maxDepth=12, seed=SEED)
    grid = ParamGridBuilder().addGrid(rf.numTrees, [10, 50]).addGrid(rf.minInstancesPerNode, [1, 5]).build()
    scores = cross_validate(labelled(spark, root).where(F.col("split") == "train"), text_pipeline(rf), grid)
    rows = [(int(pm[rf.numTrees]), int(pm[rf.minInstancesPerNode]), f1) for pm, f1 in zip(grid, scores)]
    best = max(rows, key=lambda r: (r[2], -r[0], r[1]))
    return spark.createDataFrame([(t, leaf, f1, (t, leaf) == best[:2]) for t, leaf, f1 in rows],
                                 "trees int, min_leaf int, f1 double, chosen boolean")


def message_pipeline_search(spark: SparkSession, root: str) -> DataFrame:
    """Which text features suit a linear message classifier: 3-fold macro F1 by longest term, largest
    share of messages with a term, and weight of the verb-opener flag."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.tuning import ParamGridBuilder
    pipeline = text_pipeline(LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01))
    _, terms, opener, tfidf, *_ = pipeline.getStages()
    grid = (ParamGridBuilder().addGrid(terms.longest, [1, 2]).addGrid(tfidf.maxDf, [0.5, 1.0]).addGrid(opener.weight, [0.5, 1.0]).build())
    scores = cross_validate(labelled(spark, root).where(F.col("split") == "train"), pipeline, grid)
    rows = [(int(pm[terms.longest]), float(pm[tfidf.maxDf]), float(pm[opener.weight]), f1) for pm, f1 in zip(grid, scores)]
    best = max(rows, key=lambda r: (r[3], -r[0], -r[1], -r[2]))
    return spark.createDataFrame([(*r, r == best) for r in rows],
                                 "longest_term int, max_df double, verb_weight double, f1 double, chosen boolean")


def message_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes of category on smooth TF-IDF over the 1000-term training vocabulary."""
    from pyspark.ml.classification import NaiveBayes
    rows = labelled(spark, root).cache()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    feats = message_features(train, vocab_size=1000, max_df=0.5, min_df=1, with_verb=False)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian").fit(feats.transform(train))
    pred = nb.transform(feats.transform(test))
    acc = pred.agg(F.avg(F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0))).first()[0]
    return spark.createDataFrame([(train.count(), test.count(), acc)], "n_train bigint, n_test bigint, accuracy double")


def message_bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    """Presence (0/1 as count 1) of each vocabulary term per message, over the 1000-term vocabulary."""
    return tx.bag_of_words(tokenized(spark, root), "message_id", "tokens", size=1000, max_df=0.5, binary=True)


MESSAGE_BAG_OF_WORDS_SQL = f"""
WITH v AS ({MESSAGE_VOCABULARY_SQL}), {_TOKENS_CTE},
t AS (SELECT DISTINCT message_id, unnest(tokens) AS term FROM m)
SELECT t.message_id, t.term, CAST(1 AS BIGINT) AS count FROM t JOIN v USING (term)
"""
