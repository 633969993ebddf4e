"""Shared building blocks of the DuckDB reference SQL that tests compare jobs with.

The reference SQL runs over flat tables registered as views named
`toc_structures`, `toc_documents` and `toc_manifest`. It states what each job
returns in plain relational terms, independently of the Spark plan. Each job
module holds its own query as a constant beside its code; the common table
expressions below are prepended to those queries.
"""

from __future__ import annotations

# Structures with their document name and reporting month, then their edges,
# then the file index (processed at the fixed test time) and the plan table.
COMMON_CTES = r"""
WITH scoped AS (
  SELECT *, split_part(regexp_extract(toc_url, '[^/]*$'), '.', 1) AS index_file_name
  FROM toc_structures
),
s AS (
  SELECT *,
    substr(nullif(regexp_extract(index_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), 6, 2)
      || '-' ||
    substr(nullif(regexp_extract(index_file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''), 1, 4)
      AS reporting_month
  FROM scoped
),
edges AS (
  SELECT s.insurer, s.reporting_month, s.index_file_name, s.toc_url, s.structure_no,
         p.plan_id, p.plan_id_type, p.plan_market_type, p.plan_name,
         f.location AS url, regexp_extract(f.location, '[^/]*$') AS network_file_name
  FROM s, unnest(s.reporting_plans) AS tp(p), unnest(s.in_network_files) AS tf(f)
),
idx0 AS (
  SELECT insurer, reporting_month, min(index_file_name) AS index_file_name,
         TIMESTAMPTZ '2024-03-01 00:00:00+00' AS date_index_processed,
         url, regexp_extract(url, '[^/]*$') AS network_file_name
  FROM edges GROUP BY insurer, reporting_month, url
),
idx AS (
  SELECT *, string_split(network_file_name, '_')[1] AS state1,
            string_split(network_file_name, '_')[3] AS state2
  FROM idx0
),
plans AS (
  SELECT insurer, reporting_month, plan_id, plan_id_type, plan_name, network_file_name FROM edges
),
ny_ppo AS (
  SELECT i.insurer, i.reporting_month, i.network_file_name AS file_name, i.url AS file_url,
         p.plan_name, p.plan_id
  FROM idx i JOIN plans p
    ON i.insurer = p.insurer AND i.reporting_month IS NOT DISTINCT FROM p.reporting_month
   AND i.network_file_name = p.network_file_name
  WHERE 'NY' IN (i.state1, i.state2) AND contains(p.plan_name, 'PPO')
),
good_months AS (
  SELECT DISTINCT reporting_month,
         CAST(substr(reporting_month, 4, 4) AS INT) * 12 + CAST(substr(reporting_month, 1, 2) AS INT) - 1 AS m
  FROM s
  WHERE reporting_month IS NOT NULL AND substr(reporting_month, 1, 2) BETWEEN '01' AND '12'
)
"""

STATE_CODES_SQL = (
    "('AL','AK','AZ','AR','CA','CO','CT','DE','DC','FL','GA','HI','ID','IL','IN','IA','KS',"
    "'KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC',"
    "'ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')"
)


def with_ctes(body: str) -> str:
    return COMMON_CTES + body
