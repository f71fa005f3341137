"""Jobs over the developer survey (``survey_responses``) and its dictionary.

Answers have heavy, uneven gaps; several questions are multi-select and
packed into one text with "; " between the choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import aggregates as ag
from quarry.operators import reshape as rs
from quarry.operators.relational import with_scalars
from quarry.operators.similarity import correlations
from quarry.sources.tables import table

# The suggested routes to a first developer job offered by the multi-select question.
EDUCATION_OPTIONS = [
    "Take online courses",
    "Buy books and work through the exercises",
    "Part-time/evening courses",
    "Contribute to open source",
    "Bootcamp",
    "Conferences/meet-ups",
    "Return to college",
    "Participate in online coding competitions",
    "Master's degree",
    "Get a job as a QA tester",
    "Participate in hackathons",
    "Other",
]

# Formal-education answers counted as higher education.
HIGHER_EDUCATION = ["Master's degree", "Doctoral degree", "Professional degree"]

NUMERIC = ["career_satisfaction", "job_satisfaction", "hours_per_week", "overflow_satisfaction", "salary",
           "expected_salary"]
DUMMY_COLUMNS = ["professional", "employment_status", "formal_education", "company_size"]


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "survey_responses")


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _options_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS option_no, '{o.replace(chr(39), chr(39) * 2)}' AS option" for i, o in enumerate(EDUCATION_OPTIONS))


def survey_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count, share and band of every survey column, with the question it came from."""
    prof = ag.missing_profile(_survey(spark, root))
    questions = table(spark, root, "survey_questions")
    return (prof.join(F.broadcast(questions), on="column_name", how="left")
            .select("column_name", "question", "missing", "share", "band"))


def _missing_profile_sql() -> str:
    cols = ["respondent", "professional", "program_hobby", "country", "employment_status", "formal_education",
            "major_undergrad", "home_remote", "company_size", "years_program", "cousin_education", "gender",
            *NUMERIC, "bootcamp_outcome"]
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
        f"COUNT(*) AS total FROM survey_responses" for c in cols)
    return f"""
WITH m AS ({parts})
SELECT m.column_name, q.question, m.missing, m.missing * 1.0 / m.total AS share,
       CASE WHEN m.missing = 0 THEN 'none' WHEN m.missing * 1.0 / m.total > 0.75 THEN 'over_75'
            WHEN m.missing * 1.0 / m.total > 0.5 THEN 'over_50' ELSE 'some' END AS band
FROM m LEFT JOIN survey_questions q ON q.column_name = m.column_name
"""


SURVEY_MISSING_PROFILE_SQL = _missing_profile_sql()


def professional_shares(spark: SparkSession, root: str) -> DataFrame:
    """Respondents per professional-status answer and their share of all respondents."""
    shares = ag.value_shares(_survey(spark, root), "professional", "respondents", "share")
    return shares.select("professional", F.col("respondents").cast("long").alias("respondents"), "share")


PROFESSIONAL_SHARES_SQL = """
SELECT professional, CAST(COUNT(*) AS BIGINT) AS respondents,
       COUNT(*) * 1.0 / (SELECT COUNT(*) FROM survey_responses) AS share
FROM survey_responses WHERE professional IS NOT NULL GROUP BY professional
"""


def education_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each suggested route in the multi-select answer and its share of all mentions."""
    out = ag.multiselect_counts(_survey(spark, root), "cousin_education", EDUCATION_OPTIONS)
    return out.select("option", "mentions", "share")


EDUCATION_SUGGESTIONS_SQL = f"""
WITH o AS ({_options_sql()}),
c AS (
  SELECT o.option, CAST(COUNT(s.respondent) AS BIGINT) AS mentions
  FROM o LEFT JOIN survey_responses s ON contains(s.cousin_education, o.option)
  GROUP BY o.option
)
SELECT option, mentions, CASE WHEN SUM(mentions) OVER () > 0 THEN mentions * 1.0 / SUM(mentions) OVER () END AS share
FROM c
"""


def education_suggestions_by_degree(spark: SparkSession, root: str) -> DataFrame:
    """Mention shares of each route among respondents with and without higher education."""
    higher = F.col("formal_education").isin(HIGHER_EDUCATION)
    out = ag.cohort_share_diff(_survey(spark, root), "cousin_education", higher, EDUCATION_OPTIONS)
    return out.select("option", "share_higher", "share_other", "diff")


EDUCATION_SUGGESTIONS_BY_DEGREE_SQL = f"""
WITH o AS ({_options_sql()}),
s AS (
  SELECT cousin_education, coalesce(formal_education IN ({_sql_list(HIGHER_EDUCATION)}), false) AS higher
  FROM survey_responses WHERE cousin_education IS NOT NULL
), c AS (
  SELECT o.option, COUNT(*) FILTER (WHERE s.higher) AS m1, COUNT(*) FILTER (WHERE NOT s.higher) AS m0
  FROM o LEFT JOIN s ON contains(s.cousin_education, o.option) GROUP BY o.option
), t AS (SELECT *, SUM(m1) OVER () AS t1, SUM(m0) OVER () AS t0 FROM c)
SELECT option, CASE WHEN t1 > 0 THEN m1 * 1.0 / t1 END AS share_higher,
       CASE WHEN t0 > 0 THEN m0 * 1.0 / t0 END AS share_other,
       CASE WHEN t1 > 0 THEN m1 * 1.0 / t1 END - CASE WHEN t0 > 0 THEN m0 * 1.0 / t0 END AS diff
FROM t
"""


def satisfaction_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Respondents and mean job and career satisfaction per employment status."""
    s = _survey(spark, root).where(F.col("employment_status").isNotNull())
    return s.groupBy("employment_status").agg(
        F.count(F.lit(1)).alias("respondents"), F.avg("job_satisfaction").alias("job_satisfaction"),
        F.avg("career_satisfaction").alias("career_satisfaction"))


SATISFACTION_BY_GROUP_SQL = """
SELECT employment_status, CAST(COUNT(*) AS BIGINT) AS respondents, AVG(job_satisfaction) AS job_satisfaction,
       AVG(career_satisfaction) AS career_satisfaction
FROM survey_responses WHERE employment_status IS NOT NULL GROUP BY employment_status
"""


def salary_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Salary count, mean, sample sd, min, quartiles and max per country."""
    return ag.summary_stats(_survey(spark, root), "salary", by=["country"])


SALARY_QUANTILES_BY_COUNTRY_SQL = """
SELECT country, CAST(COUNT(*) AS BIGINT) AS n, AVG(salary) AS mean,
       CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(salary) END AS stddev, MIN(salary) AS min,
       QUANTILE_CONT(salary, 0.25) AS p25, QUANTILE_CONT(salary, 0.5) AS p50, QUANTILE_CONT(salary, 0.75) AS p75,
       MAX(salary) AS max
FROM survey_responses WHERE salary IS NOT NULL GROUP BY country
"""


def salary_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width salary histogram with 20 bins between the smallest and largest salary."""
    return ag.histogram(_survey(spark, root), "salary", bins)


SALARY_HISTOGRAM_SQL = """
WITH v AS (SELECT salary FROM survey_responses WHERE salary IS NOT NULL),
r AS (SELECT MIN(salary) AS lo, MAX(salary) AS hi, COUNT(*) AS n FROM v),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.salary - r.lo) / ((r.hi - r.lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
  FROM v, r
), c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / 20.0 AS lower, r.lo + g.bin * (r.hi - r.lo) / 20.0 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CASE WHEN r.hi > r.lo THEN coalesce(c.n, 0) / (r.n * (r.hi - r.lo) / 20.0) END AS density
FROM g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


def survey_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each ordered pair of numeric survey columns, pairwise complete."""
    return ag.correlation_matrix(_survey(spark, root), NUMERIC)


def _correlations_sql() -> str:
    parts = []
    for a in NUMERIC:
        for b in NUMERIC:
            parts.append(
                f"SELECT '{a}' AS x, '{b}' AS y, CAST(COUNT(*) AS BIGINT) AS n, "
                f"CASE WHEN COUNT(*) >= 2 AND VAR_POP({a}) > 0 AND VAR_POP({b}) > 0 THEN CORR({a}, {b}) END AS r "
                f"FROM survey_responses WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return " UNION ALL ".join(parts)


SURVEY_CORRELATIONS_SQL = _correlations_sql()


def satisfaction_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, Spearman and Kendall tau-a of job against career satisfaction per country."""
    return correlations(_survey(spark, root), "job_satisfaction", "career_satisfaction", ["country"])


SATISFACTION_RANK_CORRELATION_SQL = """
WITH d AS (
  SELECT respondent, country, job_satisfaction AS x, career_satisfaction AS y FROM survey_responses
  WHERE job_satisfaction IS NOT NULL AND career_satisfaction IS NOT NULL
), r AS (
  SELECT *, RANK() OVER (PARTITION BY country ORDER BY x) + (COUNT(*) OVER (PARTITION BY country, x) - 1) / 2.0 AS rx,
            RANK() OVER (PARTITION BY country ORDER BY y) + (COUNT(*) OVER (PARTITION BY country, y) - 1) / 2.0 AS ry
  FROM d
), k AS (
  SELECT a.country, SUM(sign(a.x - b.x) * sign(a.y - b.y)) AS s
  FROM d a JOIN d b ON a.country = b.country AND a.respondent < b.respondent GROUP BY a.country
), g AS (
  SELECT country, COUNT(*) AS n, VAR_POP(x) > 0 AND VAR_POP(y) > 0 AS ok, CORR(x, y) AS pearson, CORR(rx, ry) AS spearman
  FROM r GROUP BY country
)
SELECT g.country, CAST(g.n AS BIGINT) AS n,
       CASE WHEN g.n >= 2 AND g.ok THEN g.pearson END AS pearson,
       CASE WHEN g.n >= 2 AND g.ok THEN g.spearman END AS spearman,
       CASE WHEN g.n >= 2 AND g.ok THEN coalesce(k.s, 0) / (g.n * (g.n - 1) / 2.0) END AS kendall
FROM g LEFT JOIN k ON k.country = g.country
"""


def impute_survey(survey: DataFrame) -> DataFrame:
    """Drop all-empty columns, fill numeric gaps with the mean and text gaps with the mode."""
    counts = survey.agg(*[F.count(c).alias(c) for c in survey.columns]).first()
    keep = [c for c in survey.columns if counts[c] > 0 or c == "respondent"]
    df = survey.select(*keep)
    doubles = [c for c in keep if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    strings = [c for c in keep if isinstance(df.schema[c].dataType, T.StringType)]
    return rs.impute_mode(rs.impute_mean(df, doubles), strings).select(*keep)


def survey_imputed(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows with gaps filled: numeric by mean, text by commonest value; empty columns dropped."""
    return impute_survey(_survey(spark, root))


def _imputed_sql() -> str:
    strings = ["professional", "program_hobby", "country", "employment_status", "formal_education",
               "major_undergrad", "home_remote", "company_size", "years_program", "cousin_education", "gender"]
    exprs = ["respondent"]
    for c in strings:
        exprs.append(f"coalesce({c}, (SELECT v FROM (SELECT {c} AS v, COUNT(*) AS n FROM survey_responses "
                     f"WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) AS {c}")
    for c in NUMERIC:
        exprs.append(f"coalesce({c}, (SELECT AVG({c}) FROM survey_responses)) AS {c}")
    exprs.append("coalesce(bootcamp_outcome, (SELECT v FROM (SELECT bootcamp_outcome AS v, COUNT(*) AS n "
                 "FROM survey_responses WHERE bootcamp_outcome IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)) "
                 "AS bootcamp_outcome")
    return "SELECT " + ", ".join(exprs) + " FROM survey_responses"


SURVEY_IMPUTED_SQL = _imputed_sql()


def survey_dummies(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of the categorical answers in long form, the first sorted level of each dropped."""
    return rs.one_hot_long(_survey(spark, root), "respondent", DUMMY_COLUMNS, drop_first=True)


def _dummies_sql() -> str:
    parts = []
    for c in DUMMY_COLUMNS:
        parts.append(
            f"SELECT s.respondent, '{c}_' || l.level AS feature, CAST(coalesce(s.{c} = l.level, false) AS INTEGER) AS value "
            f"FROM survey_responses s CROSS JOIN (SELECT level FROM (SELECT DISTINCT {c} AS level FROM survey_responses "
            f"WHERE {c} IS NOT NULL) ORDER BY level OFFSET 1) l")
    return " UNION ALL ".join(parts)


SURVEY_DUMMIES_SQL = _dummies_sql()


def salary_by_suggestion(spark: SparkSession, root: str) -> DataFrame:
    """Salary statistics of respondents mentioning each route, with a 95% interval for the mean."""
    out = ag.multiselect_stats(_survey(spark, root), "cousin_education", "salary", EDUCATION_OPTIONS)
    return out.select("option", "n", "total", "mean", "variance", "low", "high")


SALARY_BY_SUGGESTION_SQL = f"""
WITH o AS ({_options_sql()}),
s AS (SELECT cousin_education, salary FROM survey_responses WHERE cousin_education IS NOT NULL AND salary > 0),
g AS (
  SELECT o.option, COUNT(s.salary) AS n, SUM(s.salary) AS total, AVG(s.salary) AS mean, VAR_POP(s.salary) AS variance
  FROM o LEFT JOIN s ON contains(s.cousin_education, o.option) GROUP BY o.option
)
SELECT option, CAST(n AS BIGINT) AS n, CAST(coalesce(total, 0) AS DOUBLE) AS total, mean, variance,
       mean - 1.96 * sqrt(variance) / sqrt(n) AS low, mean + 1.96 * sqrt(variance) / sqrt(n) AS high
FROM g
"""


def response_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Respondents kept under each row-dropping rule (any, all, salary, salary_job, max_5_gaps)."""
    s = _survey(spark, root)
    others = [c for c in s.columns if c != "respondent"]
    gaps = sum((F.col(c).isNull().cast("int") for c in s.columns), F.lit(0))
    all_missing = sum((F.col(c).isNull().cast("int") for c in others), F.lit(0)) == len(others)
    row = s.agg(
        F.count(F.when(gaps == 0, 1)).alias("any"), F.count(F.when(~all_missing, 1)).alias("all"),
        F.count(F.when(F.col("salary").isNotNull(), 1)).alias("salary"),
        F.count(F.when(F.col("salary").isNotNull() & F.col("job_satisfaction").isNotNull(), 1)).alias("salary_job"),
        F.count(F.when(gaps <= 5, 1)).alias("max_5_gaps"))
    rules = ["any", "all", "salary", "salary_job", "max_5_gaps"]
    return row.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("kept"))
                                         for r in rules])))


def _gaps_sql() -> str:
    cols = ["respondent", "professional", "program_hobby", "country", "employment_status", "formal_education",
            "major_undergrad", "home_remote", "company_size", "years_program", "cousin_education", "gender",
            *NUMERIC, "bootcamp_outcome"]
    gaps = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in cols)
    other = " AND ".join(f"{c} IS NULL" for c in cols if c != "respondent")
    return f"""
WITH g AS (SELECT *, {gaps} AS gaps, {other} AS all_missing FROM survey_responses)
SELECT 'any' AS rule, CAST(COUNT(*) FILTER (WHERE gaps = 0) AS BIGINT) AS kept FROM g
UNION ALL SELECT 'all', COUNT(*) FILTER (WHERE NOT all_missing) FROM g
UNION ALL SELECT 'salary', COUNT(*) FILTER (WHERE salary IS NOT NULL) FROM g
UNION ALL SELECT 'salary_job', COUNT(*) FILTER (WHERE salary IS NOT NULL AND job_satisfaction IS NOT NULL) FROM g
UNION ALL SELECT 'max_5_gaps', COUNT(*) FILTER (WHERE gaps <= 5) FROM g
"""


RESPONSE_GAPS_SQL = _gaps_sql()


def survey_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each survey column (but the respondent id) as numeric or categorical, with its distinct values."""
    s = _survey(spark, root)
    cols = [c for c in s.columns if c != "respondent"]
    numeric = set(rs.numeric_columns(s))
    row = s.agg(*[F.count_distinct(c).alias(c) for c in cols])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit("numeric" if c in numeric else "categorical").alias("kind"),
                 F.col(c).cast("long").alias("distinct_values")) for c in cols])))


def _numeric_columns_sql() -> str:
    cols = ["professional", "program_hobby", "country", "employment_status", "formal_education",
            "major_undergrad", "home_remote", "company_size", "years_program", "cousin_education", "gender",
            *NUMERIC, "bootcamp_outcome"]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{'numeric' if c in NUMERIC else 'categorical'}' AS kind, "
        f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values FROM survey_responses" for c in cols)


SURVEY_NUMERIC_COLUMNS_SQL = _numeric_columns_sql()


# -- salary models --------------------------------------------------------------------------------

SALARY_STRINGS = ["professional", "program_hobby", "country", "employment_status", "formal_education",
                  "major_undergrad", "home_remote", "company_size", "years_program", "gender", "bootcamp_outcome"]
SALARY_NUMERIC = ["career_satisfaction", "job_satisfaction", "hours_per_week", "overflow_satisfaction"]
SALARY_SEED = 42
CUTOFFS = [5000, 3500, 2500, 1000, 100, 50, 30, 25]


def _salary_split(spark: SparkSession, root: str) -> DataFrame:
    from quarry.operators.models import split_random
    rows = _survey(spark, root).where(F.col("salary").isNotNull())
    return split_random(rows, "respondent", {"train": 0.7, "test": 0.3}, SALARY_SEED)


def fit_salary(train: DataFrame, strings=SALARY_STRINGS, numeric=SALARY_NUMERIC):
    """Features (means and levels from ``train``) and ordinary least squares with an intercept."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.regression import LinearRegression
    from quarry.operators.models import fit_features
    feats, names = fit_features(train, strings, numeric)
    lr = LinearRegression(featuresCol="features", labelCol="salary", regParam=0.0, fitIntercept=True,
                          solver="auto").fit(feats.transform(train))
    return PipelineModel(stages=[*feats.stages, lr]), names


def salary_model(spark: SparkSession, root: str) -> DataFrame:
    """Linear salary model from the survey answers: train and held-out R-squared; the model is saved."""
    from quarry.operators.models import r2_table
    from quarry.session import work_dir
    rows = _salary_split(spark, root).cache()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    model, _ = fit_salary(train)
    model.write().overwrite().save(f"{work_dir(spark, 'salary_model')}/model")
    r2 = r2_table(model.transform(rows), "salary", "prediction", by=["split"]).collect()
    got = {r["split"]: r for r in r2}
    out = [(int(got["train"]["n"]) if "train" in got else 0, int(got["test"]["n"]) if "test" in got else 0,
            got["train"]["r2"] if "train" in got else None, got["test"]["r2"] if "test" in got else None)]
    return spark.createDataFrame(out, "n_train bigint, n_test bigint, r2_train double, r2_test double")


def salary_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Features of the salary model ranked by the absolute size of their coefficients."""
    from quarry.operators.relational import top_k
    train = _salary_split(spark, root).where(F.col("split") == "train")
    model, names = fit_salary(train)
    coefs = model.stages[-1].coefficients.toArray().tolist()
    rows = spark.createDataFrame(list(zip(names, [float(c) for c in coefs])), "feature string, coef double")
    rows = rows.withColumn("abs_coef", F.abs("coef"))
    ranked = top_k(rows, [("abs_coef", "desc"), "feature"], k=len(names) or 1)
    return ranked.select("feature", "coef", "abs_coef", "rank")


def salary_feature_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Refit the salary model keeping indicators whose training sum exceeds each cutoff; score each on a
    validation split and choose the best (the larger cutoff on ties)."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.feature import VectorSlicer
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.stat import Summarizer
    from quarry.operators.models import fit_features, r2_table, split_random
    train = _salary_split(spark, root).where(F.col("split") == "train")
    parts = split_random(train, "respondent", {"fit": 0.8, "valid": 0.2}, SALARY_SEED + 1, out="part")
    fit_rows = parts.where(F.col("part") == "fit")
    feats, names = fit_features(fit_rows, SALARY_STRINGS, SALARY_NUMERIC)
    data = feats.transform(parts).select("part", "salary", "features").cache()
    sums = data.where(F.col("part") == "fit").agg(Summarizer.sum(F.col("features")).alias("s")).first()["s"]
    sums = sums.toArray() if sums is not None else []
    n_num = len(SALARY_NUMERIC)

    def score(cutoff: int):
        keep = list(range(n_num)) + [i for i in range(n_num, len(names)) if sums[i] > cutoff]
        sliced = VectorSlicer(inputCol="features", outputCol="kept", indices=keep).transform(data)
        lr = LinearRegression(featuresCol="kept", labelCol="salary", regParam=0.0, solver="auto").fit(
            sliced.where(F.col("part") == "fit"))
        r2 = r2_table(lr.transform(sliced.where(F.col("part") == "valid")), "salary", "prediction").first()
        return (cutoff, len(keep), r2["r2"] if r2 else None)

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(score, CUTOFFS))
    valid = [r for r in results if r[2] is not None]
    best = max(valid, key=lambda r: (r[2], r[0])) if valid else None
    rows = [(c, n, r2, best is not None and c == best[0]) for c, n, r2 in results]
    data.unpersist()
    return spark.createDataFrame(rows, "cutoff int, features bigint, r2_validation double, chosen boolean")
