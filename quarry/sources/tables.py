"""Parquet tables of the project, with their declared schemas.

Every job reads its input through :func:`table`, which applies the declared
schema so that a job never depends on schema inference and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "play_log": (
        "ts bigint, user_id string, session_id bigint, page string, auth string, level string, "
        "item_in_session bigint, artist string, song string, length double, first_name string, "
        "last_name string, gender string, location string, registration bigint, user_agent string, "
        "method string, status bigint"
    ),
    "movie_ratings": "user_id bigint, movie_id string, rating int, rating_ts bigint",
    "movies": "movie_id string, title string, genre string",
    "countries": (
        "country_code string, country_name string, short_name string, region string, "
        "income_group string, kind string, special_notes string"
    ),
    "indicator_lines": "line_id bigint, file_name string, arrived_at timestamp_ntz, line_no int, line string",
    "loan_projects": (
        "id string, region_name string, country_name string, project_name string, status string, "
        "board_approval_date string, closing_date string, total_amt string, sector1 string, "
        "lending_instr string, url string"
    ),
    "survey_responses": (
        "respondent bigint, professional string, program_hobby string, country string, "
        "employment_status string, formal_education string, major_undergrad string, home_remote string, "
        "company_size string, years_program string, cousin_education string, gender string, "
        "career_satisfaction double, job_satisfaction double, hours_per_week double, "
        "overflow_satisfaction double, salary double, expected_salary double, bootcamp_outcome string"
    ),
    "survey_questions": "column_name string, question string",
    "messages": (
        "message_id bigint, text string, original string, genre string, category string, "
        "category_confidence double"
    ),
    "questions": "question_id bigint, title string, body string, tags string, one_tag string",
    "promo_trial": (
        "customer_id bigint, promotion string, purchase int, v1 int, v2 double, v3 double, v4 int, "
        "v5 int, v6 int, v7 int"
    ),
    "trial_units": (
        "exposure_id bigint, unit_id bigint, experiment string, arm int, day int, exposed_at timestamp_ntz, "
        "segment string, clicked int, downloaded int, licensed int, duration_s double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

PROJECT_TABLES = [
    "play_log", "movie_ratings", "movies", "countries", "indicator_lines", "loan_projects",
    "survey_responses", "survey_questions", "messages", "questions", "promo_trial", "trial_units",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` stored under ``root``; apply its declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
