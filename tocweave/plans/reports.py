"""Runnable batch reports over the staged structures: counts, rankings, breakdowns and lookups.

Each job takes the session and the folder holding the input tables and returns
a DataFrame. The DuckDB reference SQL beside each job states the same result
over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.operators import counts as C
from tocweave.operators import edges as E
from tocweave.plans.reference_sql import STATE_CODES_SQL, with_ctes
from tocweave.session import run_processed_at
from tocweave.sources import inputs


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.plan_file_edges(inputs.structures(spark, tables_dir))


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.file_index(inputs.structures(spark, tables_dir), run_processed_at(spark))


def edge_counts_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, structures, edges, plans, files and file names per insurer-month."""
    return C.edge_counts_by_scope(inputs.structures(spark, tables_dir))


def heavy_structures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 structures with the largest plan-by-file fan-out."""
    return C.heavy_structures(inputs.structures(spark, tables_dir), 100)


def state_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed files per insurer-month and state code."""
    return C.state_file_counts(_index(spark, tables_dir))


def plan_kind_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rows, plans and files per insurer-month and plan-name keyword."""
    return C.plan_kind_file_counts(E.plan_table(_edges(spark, tables_dir)))


def state_plan_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the state-and-plan lookup for every state code and keyword per insurer-month."""
    s = inputs.structures(spark, tables_dir)
    index = E.file_index(s, run_processed_at(spark))
    return C.state_plan_matrix(index, E.plan_table(E.plan_file_edges(s)))


def files_for_plan(spark: SparkSession, tables_dir: str, plan_id: str | None = None) -> DataFrame:
    """Every file a plan uses per insurer-month; by default the plan with the most edges."""
    edges = _edges(spark, tables_dir)
    if plan_id is None:
        plan_id = C.most_common(edges, "plan_id")
    return C.files_for_plan(edges, plan_id)


def plans_for_file(
    spark: SparkSession, tables_dir: str, file_name: str | None = None
) -> DataFrame:
    """Every plan that lists a file name per insurer-month; by default the busiest non-empty name."""
    edges = _edges(spark, tables_dir)
    if file_name is None:
        file_name = C.most_common(
            edges, "network_file_name", F.col("network_file_name") != F.lit("")
        )
    return C.plans_for_file(edges, file_name)


def plan_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files and structures each plan uses per insurer-month."""
    return C.plan_file_counts(inputs.structures(spark, tables_dir))


def file_plan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plans, by market type, using each file per insurer-month."""
    return C.file_plan_counts(inputs.structures(spark, tables_dir))


def top_files_by_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most widely used files per insurer-month by distinct plans."""
    return C.top_files_by_plans(inputs.structures(spark, tables_dir), 20)


def top_plan_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent plan names per insurer-month."""
    return C.top_plan_names(inputs.structures(spark, tables_dir), 10)


def plan_market_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans, edges and files per insurer-month and published market type."""
    return C.plan_market_mix(_edges(spark, tables_dir))


def file_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed files per insurer-month and serving host."""
    return C.file_hosts(_index(spark, tables_dir))


def allowed_amount_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed-amount files per insurer-month, which the plan and file tables drop."""
    return C.allowed_amount_index(inputs.structures(spark, tables_dir))


def cross_insurer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File urls that more than one insurer lists."""
    return C.cross_insurer_files(_index(spark, tables_dir))


def plan_state_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The states each plan's files cover per insurer-month."""
    return C.plan_state_coverage(inputs.structures(spark, tables_dir))


def state_plan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans with at least one file for each state, per insurer-month."""
    return C.state_plan_counts(inputs.structures(spark, tables_dir))


# DuckDB reference SQL for the reports above.
EDGE_COUNTS_BY_SCOPE_SQL = with_ctes(
    """,
base AS (SELECT insurer, reporting_month, count(DISTINCT toc_url) AS documents,
                count(*) AS structures FROM s GROUP BY ALL),
e AS (SELECT insurer, reporting_month, count(*) AS edges, count(DISTINCT plan_id) AS plans
      FROM edges GROUP BY ALL),
f AS (SELECT insurer, reporting_month, count(*) AS files,
             count(DISTINCT network_file_name) AS file_names FROM idx GROUP BY ALL)
SELECT b.insurer, b.reporting_month, b.documents, b.structures,
       coalesce(e.edges, 0) AS edges, coalesce(e.plans, 0) AS plans,
       coalesce(f.files, 0) AS files, coalesce(f.file_names, 0) AS file_names
FROM base b
LEFT JOIN e ON b.insurer = e.insurer AND b.reporting_month IS NOT DISTINCT FROM e.reporting_month
LEFT JOIN f ON b.insurer = f.insurer AND b.reporting_month IS NOT DISTINCT FROM f.reporting_month
"""
)

HEAVY_STRUCTURES_SQL = """
WITH per AS (
  SELECT insurer, toc_url, structure_no,
         coalesce(len(reporting_plans), 0)::INT AS plans,
         coalesce(len(in_network_files), 0)::INT AS files
  FROM toc_structures
),
ranked AS (
  SELECT *, plans::BIGINT * files AS fanout,
         row_number() OVER (PARTITION BY insurer, toc_url, structure_no
                            ORDER BY plans::BIGINT * files DESC, plans DESC) AS rn
  FROM per
)
SELECT (row_number() OVER (ORDER BY fanout DESC, insurer, toc_url, structure_no))::INT AS rank,
       insurer, toc_url, structure_no, plans, files, fanout
FROM ranked WHERE rn = 1
ORDER BY fanout DESC, insurer, toc_url, structure_no
LIMIT 100
"""

STATE_FILE_COUNTS_SQL = with_ctes(
    f""",
codes AS (SELECT unnest([{STATE_CODES_SQL[1:-1]}]) AS state)
SELECT i.insurer, i.reporting_month, c.state, count(*) AS files,
       count(*) FILTER (WHERE i.state1 = c.state) AS as_first,
       count(*) FILTER (WHERE i.state2 = c.state) AS as_third
FROM idx i JOIN codes c ON c.state = i.state1 OR c.state = i.state2
GROUP BY ALL
"""
)

PLAN_KIND_FILE_COUNTS_SQL = with_ctes(
    """,
kw AS (SELECT unnest(['PPO', 'HMO', 'EPO', 'POS']) AS keyword)
SELECT p.insurer, p.reporting_month, k.keyword, count(*) AS plan_rows,
       count(DISTINCT p.plan_id) AS plans, count(DISTINCT p.network_file_name) AS files
FROM plans p JOIN kw k ON contains(p.plan_name, k.keyword)
GROUP BY ALL
"""
)

STATE_PLAN_MATRIX_SQL = with_ctes(
    f""",
codes AS (SELECT unnest([{STATE_CODES_SQL[1:-1]}]) AS state),
kw AS (SELECT unnest(['PPO', 'HMO', 'EPO', 'POS']) AS keyword),
r AS (
  SELECT i.insurer, i.reporting_month, c.state, k.keyword, i.url AS file_url, p.plan_id
  FROM idx i JOIN codes c ON c.state = i.state1 OR c.state = i.state2
  JOIN plans p ON i.insurer = p.insurer
   AND i.reporting_month IS NOT DISTINCT FROM p.reporting_month
   AND i.network_file_name = p.network_file_name
  JOIN kw k ON contains(p.plan_name, k.keyword)
)
SELECT insurer, reporting_month, state, keyword, count(*) AS result_rows,
       count(DISTINCT file_url) AS files, count(DISTINCT plan_id) AS plans
FROM r GROUP BY ALL
"""
)

FILES_FOR_PLAN_SQL = with_ctes(
    """,
pick AS (SELECT plan_id FROM edges WHERE plan_id IS NOT NULL GROUP BY plan_id
         ORDER BY count(*) DESC, plan_id LIMIT 1)
SELECT insurer, reporting_month, url, any_value(network_file_name) AS network_file_name,
       count(*) AS edges,
       coalesce(list_sort(list_distinct(list(plan_name) FILTER (WHERE plan_name IS NOT NULL))), []) AS plan_names
FROM edges WHERE plan_id = (SELECT plan_id FROM pick)
GROUP BY insurer, reporting_month, url
"""
)

PLANS_FOR_FILE_SQL = with_ctes(
    """,
pick AS (SELECT network_file_name FROM edges
         WHERE network_file_name IS NOT NULL AND network_file_name <> ''
         GROUP BY network_file_name ORDER BY count(*) DESC, network_file_name LIMIT 1)
SELECT insurer, reporting_month, plan_id, plan_id_type, plan_name, plan_market_type,
       count(*) AS edges,
       coalesce(list_sort(list_distinct(list(url) FILTER (WHERE url IS NOT NULL))), []) AS urls
FROM edges WHERE network_file_name = (SELECT network_file_name FROM pick)
GROUP BY insurer, reporting_month, plan_id, plan_id_type, plan_name, plan_market_type
"""
)

PLAN_FILE_COUNTS_SQL = with_ctes(
    """
SELECT insurer, reporting_month, plan_id, plan_id_type, plan_name, count(*) AS edges,
       count(DISTINCT url) AS urls, count(DISTINCT network_file_name) AS names,
       count(DISTINCT (toc_url, structure_no)) AS structures
FROM edges GROUP BY insurer, reporting_month, plan_id, plan_id_type, plan_name
"""
)

FILE_PLAN_COUNTS_SQL = with_ctes(
    """
SELECT insurer, reporting_month, url, count(*) AS edges, count(DISTINCT plan_id) AS plans,
       count(DISTINCT plan_name) AS plan_names,
       count(DISTINCT plan_id) FILTER (WHERE plan_market_type = 'group') AS group_plans,
       count(DISTINCT plan_id) FILTER (WHERE plan_market_type = 'individual') AS individual_plans
FROM edges GROUP BY insurer, reporting_month, url
"""
)

TOP_FILES_BY_PLANS_SQL = with_ctes(
    """,
c AS (SELECT insurer, reporting_month, url, count(DISTINCT plan_id) AS plans, count(*) AS edges
      FROM edges WHERE url IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY insurer, reporting_month
                                   ORDER BY plans DESC, url) AS rank FROM c)
SELECT insurer, reporting_month, rank::INT AS rank, url, plans, edges FROM r WHERE rank <= 20
"""
)

TOP_PLAN_NAMES_SQL = with_ctes(
    """,
c AS (SELECT insurer, reporting_month, plan_name, count(*) AS plan_rows,
             count(DISTINCT network_file_name) AS files
      FROM plans WHERE plan_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY insurer, reporting_month
                                   ORDER BY plan_rows DESC, plan_name) AS rank FROM c)
SELECT insurer, reporting_month, rank::INT AS rank, plan_name, plan_rows, files FROM r WHERE rank <= 10
"""
)

PLAN_MARKET_MIX_SQL = with_ctes(
    """
SELECT insurer, reporting_month, plan_market_type, count(DISTINCT plan_id) AS plans,
       count(*) AS edges, count(DISTINCT url) AS files
FROM edges GROUP BY insurer, reporting_month, plan_market_type
"""
)

FILE_HOSTS_SQL = with_ctes(
    """,
h AS (SELECT *, CASE WHEN position('://' IN url) > 0 THEN
        translate(regexp_extract(substr(url, position('://' IN url) + 3), '^[^/?]*'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host
      FROM idx WHERE url IS NOT NULL)
SELECT insurer, reporting_month, host, count(*) AS files, count(DISTINCT network_file_name) AS names
FROM h GROUP BY insurer, reporting_month, host
"""
)

ALLOWED_AMOUNT_INDEX_SQL = with_ctes(
    """,
a AS (SELECT row_number() OVER () AS rid, insurer, reporting_month,
             allowed_amount_file.location AS location,
             allowed_amount_file.description AS description, reporting_plans
      FROM s WHERE allowed_amount_file.location IS NOT NULL),
pl AS (SELECT a.rid, p.plan_id FROM a, unnest(a.reporting_plans) AS t(p))
SELECT a.insurer, a.reporting_month, a.location, min(a.description) AS description,
       count(DISTINCT a.rid) AS structures, count(DISTINCT pl.plan_id) AS plans
FROM a LEFT JOIN pl ON a.rid = pl.rid
GROUP BY a.insurer, a.reporting_month, a.location
"""
)

CROSS_INSURER_FILES_SQL = with_ctes(
    """
SELECT url, list_sort(list_distinct(list(insurer))) AS insurers, count(*) AS scopes
FROM idx WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT insurer) >= 2
"""
)

_PLAN_CODES = f""",
codes AS (SELECT unnest([{STATE_CODES_SQL[1:-1]}]) AS state),
pu AS (SELECT DISTINCT insurer, reporting_month, plan_id, url FROM edges WHERE plan_id IS NOT NULL),
puc AS (SELECT pu.*, i.state1, i.state2 FROM pu
        LEFT JOIN idx i ON pu.insurer = i.insurer
         AND pu.reporting_month IS NOT DISTINCT FROM i.reporting_month AND pu.url = i.url),
cov AS (SELECT DISTINCT puc.insurer, puc.reporting_month, puc.plan_id, puc.url, c.state
        FROM puc JOIN codes c ON c.state = puc.state1 OR c.state = puc.state2)
"""

PLAN_STATE_COVERAGE_SQL = with_ctes(
    _PLAN_CODES
    + """
SELECT p.insurer, p.reporting_month, p.plan_id,
       coalesce((SELECT list_sort(list_distinct(list(c.state))) FROM cov c
                 WHERE c.insurer = p.insurer AND c.reporting_month IS NOT DISTINCT FROM p.reporting_month
                   AND c.plan_id = p.plan_id), []) AS states,
       count(DISTINCT p.url) AS files,
       count(DISTINCT p.url) FILTER (WHERE EXISTS (
           SELECT 1 FROM cov c WHERE c.insurer = p.insurer
             AND c.reporting_month IS NOT DISTINCT FROM p.reporting_month
             AND c.plan_id = p.plan_id AND c.url = p.url)) AS state_files
FROM pu p GROUP BY p.insurer, p.reporting_month, p.plan_id
"""
)

STATE_PLAN_COUNTS_SQL = with_ctes(
    _PLAN_CODES
    + """,
kinds AS (SELECT insurer, reporting_month, plan_id,
                 bool_or(plan_market_type = 'group') AS g, bool_or(plan_market_type = 'individual') AS i
          FROM edges WHERE plan_id IS NOT NULL GROUP BY ALL),
pc AS (SELECT DISTINCT insurer, reporting_month, plan_id, state FROM cov)
SELECT pc.insurer, pc.reporting_month, pc.state, count(*) AS plans,
       count(*) FILTER (WHERE k.g) AS group_plans, count(*) FILTER (WHERE k.i) AS individual_plans,
       (SELECT count(DISTINCT c.url) FROM cov c WHERE c.insurer = pc.insurer
          AND c.reporting_month IS NOT DISTINCT FROM pc.reporting_month AND c.state = pc.state) AS files
FROM pc JOIN kinds k ON pc.insurer = k.insurer
  AND pc.reporting_month IS NOT DISTINCT FROM k.reporting_month AND pc.plan_id = k.plan_id
GROUP BY pc.insurer, pc.reporting_month, pc.state
"""
)
