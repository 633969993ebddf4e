"""Runnable data-quality jobs over the staging area, the manifest and the fetch log.

Each job takes the session and the folder holding the input tables and returns
a DataFrame; the DuckDB reference SQL beside it states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocweave.operators import edges as E
from tocweave.operators import quality as Q
from tocweave.plans.reference_sql import STATE_CODES_SQL, with_ctes
from tocweave.session import run_processed_at
from tocweave.sources import inputs


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.file_index(inputs.structures(spark, tables_dir), run_processed_at(spark))


def state_token_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index state tokens that nearly match a state code ('ny', 'NY.json')."""
    return Q.state_token_anomalies(_index(spark, tables_dir))


def plan_id_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each plan id has the form its declared id type requires."""
    return Q.plan_id_format_check(E.plan_file_edges(inputs.structures(spark, tables_dir)))


def document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, structures, empty lists, NULL elements, edges and staging span per staged document."""
    return Q.document_profile(inputs.structures(spark, tables_dir))


def duplicate_structure_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structures staged more than once, and whether their content changed."""
    return Q.duplicate_structure_deliveries(inputs.structures(spark, tables_dir))


def late_staged_structures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with structures staged more than seven days after the document date."""
    return Q.late_staged_structures(inputs.structures(spark, tables_dir), 7)


def file_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names shared by several urls within an insurer-month."""
    return Q.file_name_collisions(_index(spark, tables_dir))


def signed_url_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed files whose name was cut out of a query string or is empty."""
    return Q.signed_url_names(_index(spark, tables_dir))


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that structures list but the index omits because no plan lists them."""
    s = inputs.structures(spark, tables_dir)
    return Q.orphan_files(s, E.file_index(s, run_processed_at(spark)))


def plan_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan ids with more than one name or id type within an insurer-month."""
    return Q.plan_id_conflicts(E.plan_file_edges(inputs.structures(spark, tables_dir)))


def manifest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each manifest entry before loading: month, date, insurer text, repeats."""
    return Q.manifest_validation(inputs.manifest(spark, tables_dir))


def document_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts, successes and latest outcome per listed document."""
    return Q.document_fetch_status(
        inputs.manifest(spark, tables_dir), inputs.documents(spark, tables_dir)
    )


def unstaged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest documents with nothing staged under that insurer."""
    return Q.unstaged_documents(
        inputs.manifest(spark, tables_dir), inputs.structures(spark, tables_dir)
    )


def staging_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of each staged structure."""
    return Q.staging_dedup(inputs.structures(spark, tables_dir))


def structure_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of distinct staged structures (seed 42)."""
    return Q.structure_sample(inputs.structures(spark, tables_dir), 0.01, 42)


_CODES = STATE_CODES_SQL

STATE_TOKEN_ANOMALIES_SQL = with_ctes(
    f""",
t AS (SELECT insurer, reporting_month, 1 AS position, state1 AS token FROM idx
      UNION ALL SELECT insurer, reporting_month, 2, state2 FROM idx)
SELECT insurer, reporting_month, position::INT AS position, token,
       upper(split_part(token, '.', 1)) AS intended_state, count(*) AS files
FROM t
WHERE token IS NOT NULL AND token NOT IN {_CODES} AND upper(split_part(token, '.', 1)) IN {_CODES}
GROUP BY ALL
"""
)

PLAN_ID_FORMAT_CHECK_SQL = with_ctes(
    """,
g AS (SELECT insurer, plan_id, plan_id_type, count(*) AS edges FROM edges
      WHERE plan_id IS NOT NULL GROUP BY ALL),
f AS (SELECT *, regexp_full_match(plan_id, '[0-9]{2}-?[0-9]{7}') AS ein,
             regexp_full_match(plan_id, '[0-9]{5}[A-Z]{2}[0-9]{7}') AS hios FROM g)
SELECT insurer, plan_id, plan_id_type,
  CASE WHEN plan_id_type IS NULL THEN 'no_type'
       WHEN upper(plan_id_type) NOT IN ('EIN', 'HIOS') THEN 'unknown_type'
       WHEN NOT ein AND NOT hios THEN 'malformed'
       WHEN upper(plan_id_type) = 'EIN' AND NOT ein THEN 'mismatch'
       WHEN upper(plan_id_type) = 'HIOS' AND NOT hios THEN 'mismatch'
       WHEN plan_id_type <> upper(plan_id_type) THEN 'type_case'
       ELSE 'ok' END AS verdict,
  edges
FROM f
"""
)

DOCUMENT_PROFILE_SQL = with_ctes(
    """
SELECT insurer, toc_url, any_value(index_file_name) AS index_file_name,
       any_value(reporting_month) AS reporting_month, count(*) AS rows,
       count(DISTINCT structure_no) AS structures,
       count(*) FILTER (WHERE coalesce(len(reporting_plans), 0) = 0) AS no_plans,
       count(*) FILTER (WHERE coalesce(len(in_network_files), 0) = 0) AS no_files,
       sum(CASE WHEN reporting_plans IS NULL THEN 0
                ELSE len(list_filter(reporting_plans, lambda x: x IS NULL)) END)::BIGINT AS null_plan_elements,
       sum(CASE WHEN in_network_files IS NULL THEN 0
                ELSE len(list_filter(in_network_files, lambda x: x IS NULL)) END)::BIGINT AS null_file_elements,
       sum(CASE WHEN in_network_files IS NULL THEN 0
                ELSE len(list_filter(in_network_files, lambda x: x IS NOT NULL AND x.location IS NULL)) END)::BIGINT
         AS null_locations,
       sum(CASE WHEN len(reporting_plans) > 0 AND len(in_network_files) > 0
                THEN len(reporting_plans) * len(in_network_files) ELSE 0 END)::BIGINT AS edges,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM s GROUP BY insurer, toc_url
"""
)

DUPLICATE_STRUCTURE_DELIVERIES_SQL = """
SELECT insurer, toc_url, structure_no, count(*) AS deliveries,
       count(DISTINCT staged_at) AS distinct_times,
       count(*) - count(DISTINCT staged_at) AS identical_copies,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at,
       count(DISTINCT (allowed_amount_file, in_network_files, reporting_plans)) > 1 AS content_changed
FROM toc_structures GROUP BY insurer, toc_url, structure_no HAVING count(*) >= 2
"""

LATE_STAGED_STRUCTURES_SQL = with_ctes(
    """,
d AS (SELECT *, TRY_CAST(nullif(regexp_extract(index_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE)
                AS doc_date FROM s),
g AS (SELECT insurer, toc_url, doc_date,
             count(*) FILTER (WHERE epoch_us(staged_at) >
                                    ((doc_date - DATE '1970-01-01') + 7)::BIGINT * 86400000000) AS late_rows,
             count(*) AS total_rows,
             floor((epoch_us(max(staged_at)) - (doc_date - DATE '1970-01-01')::BIGINT * 86400000000)
                   / 86400000000)::INT AS max_delay_days
      FROM d WHERE doc_date IS NOT NULL GROUP BY insurer, toc_url, doc_date)
SELECT * FROM g WHERE late_rows > 0
"""
)

_HOST = (
    "CASE WHEN position('://' IN url) > 0 THEN "
    "regexp_extract(substr(url, position('://' IN url) + 3), '^[^/?]*') END"
)

FILE_NAME_COLLISIONS_SQL = with_ctes(
    f""",
h AS (SELECT *, {_HOST} AS host FROM idx WHERE url IS NOT NULL AND network_file_name IS NOT NULL)
SELECT insurer, reporting_month, network_file_name, count(DISTINCT url) AS url_count,
       list_sort(list_distinct(list(url))) AS urls, count(DISTINCT host) AS hosts
FROM h GROUP BY ALL HAVING count(DISTINCT url) >= 2
"""
)

SIGNED_URL_NAMES_SQL = with_ctes(
    """,
r AS (SELECT insurer, reporting_month, url, network_file_name,
        CASE WHEN position('?' IN url) > 0 AND position('/' IN substr(url, position('?' IN url) + 1)) > 0
             THEN 'query_slash' WHEN network_file_name = '' THEN 'empty_name' END AS reason,
        regexp_extract(split_part(url, '?', 1), '[^/]*$') AS path_name
      FROM idx WHERE url IS NOT NULL)
SELECT * FROM r WHERE reason IS NOT NULL
"""
)

ORPHAN_FILES_SQL = with_ctes(
    """,
r AS (SELECT row_number() OVER () AS rid, insurer, reporting_month, in_network_files FROM s),
l AS (SELECT DISTINCT rid, insurer, reporting_month, f.location AS url
      FROM r, unnest(r.in_network_files) AS t(f) WHERE f IS NOT NULL AND f.location IS NOT NULL)
SELECT l.insurer, l.reporting_month, l.url, count(*) AS structures
FROM l WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.insurer = l.insurer
  AND i.reporting_month IS NOT DISTINCT FROM l.reporting_month AND i.url = l.url)
GROUP BY l.insurer, l.reporting_month, l.url
"""
)

PLAN_ID_CONFLICTS_SQL = with_ctes(
    """,
g AS (SELECT insurer, reporting_month, plan_id,
             list(DISTINCT plan_name ORDER BY plan_name NULLS FIRST) AS names,
             list(DISTINCT plan_id_type ORDER BY plan_id_type NULLS FIRST) AS id_types
      FROM edges WHERE plan_id IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE len(names) >= 2 OR len(id_types) >= 2
"""
)

MANIFEST_VALIDATION_SQL = """
WITH p AS (SELECT insurer, toc_url, count(*) AS times_listed FROM toc_manifest GROUP BY ALL),
u AS (SELECT toc_url, count(*) AS n FROM p GROUP BY toc_url),
m AS (SELECT p.*, u.n, split_part(regexp_extract(p.toc_url, '[^/]*$'), '.', 1) AS index_file_name
      FROM p JOIN u ON p.toc_url = u.toc_url),
m2 AS (SELECT *,
         substr(nullif(regexp_extract(index_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), 6, 2) || '-' ||
         substr(nullif(regexp_extract(index_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), 1, 4)
           AS reporting_month FROM m)
SELECT insurer, toc_url, index_file_name, reporting_month, times_listed,
  list_filter([
    CASE WHEN reporting_month IS NOT NULL AND NOT (substr(reporting_month, 1, 2) BETWEEN '01' AND '12')
         THEN 'bad_month' END,
    CASE WHEN insurer <> lower(regexp_replace(insurer, '^\\s+|\\s+$', '', 'g'))
         THEN 'insurer_not_normalized' END,
    CASE WHEN n >= 2 THEN 'multi_insurer' END,
    CASE WHEN reporting_month IS NULL THEN 'no_date' END,
    CASE WHEN times_listed > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS problems
FROM m2
"""

DOCUMENT_FETCH_STATUS_SQL = """
WITH u AS (SELECT DISTINCT toc_url FROM toc_manifest),
d AS (SELECT *, row_number() OVER (PARTITION BY toc_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM toc_documents),
a AS (SELECT toc_url, count(*) AS attempts, count(*) FILTER (WHERE http_status = 200) AS successes,
             max(CASE WHEN rn = 1 THEN http_status END) AS last_status,
             max(CASE WHEN rn = 1 THEN fetched_at END) AS last_fetched_at
      FROM d GROUP BY toc_url)
SELECT u.toc_url, coalesce(a.attempts, 0) AS attempts, coalesce(a.successes, 0) AS successes,
       a.last_status, a.last_fetched_at,
       CASE WHEN coalesce(a.attempts, 0) = 0 THEN 'never_fetched'
            WHEN a.successes = 0 THEN 'failed' ELSE 'ok' END AS outcome
FROM u LEFT JOIN a ON u.toc_url = a.toc_url
"""

UNSTAGED_DOCUMENTS_SQL = """
SELECT m.insurer, m.toc_url, min(m.listed_at) AS first_listed_at, count(*) AS times_listed
FROM toc_manifest m
WHERE NOT EXISTS (SELECT 1 FROM toc_structures s WHERE s.insurer = m.insurer AND s.toc_url = m.toc_url)
GROUP BY m.insurer, m.toc_url
"""

STAGING_DEDUP_SQL = """
SELECT insurer, toc_url, structure_no, staged_at, allowed_amount_file, in_network_files, reporting_plans
FROM (SELECT *, row_number() OVER (PARTITION BY insurer, toc_url, structure_no ORDER BY staged_at DESC) AS rn
      FROM toc_structures)
WHERE rn = 1
"""
