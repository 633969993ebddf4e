"""Declared schemas of the TOC workload and the tables built from it.

Every schema here is declared, never inferred: TOC documents come from many
publishers and inference over dirty JSON silently changes column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FILE_ELEMENT = StructType(
    [
        StructField("description", StringType(), True),
        StructField("location", StringType(), True),
    ]
)

PLAN_ELEMENT = StructType(
    [
        StructField("plan_id", StringType(), True),
        StructField("plan_id_type", StringType(), True),
        StructField("plan_market_type", StringType(), True),
        StructField("plan_name", StringType(), True),
    ]
)

# One element of a TOC document's top-level reporting_structure array.
STRUCTURE = StructType(
    [
        StructField("allowed_amount_file", FILE_ELEMENT, True),
        StructField("in_network_files", ArrayType(FILE_ELEMENT, True), True),
        StructField("reporting_plans", ArrayType(PLAN_ELEMENT, True), True),
    ]
)

STRUCTURE_FIELDS = [f.name for f in STRUCTURE.fields]

# A structure as it sits in the staging area: its document, position and
# delivery time, then the declared structure fields.
STAGED_STRUCTURE = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("toc_url", StringType(), True),
        StructField("structure_no", LongType(), True),
        StructField("staged_at", TimestampType(), True),
    ]
    + STRUCTURE.fields
)

STAGED_FIELDS = [f.name for f in STAGED_STRUCTURE.fields]

MANIFEST = StructType(
    [
        StructField("toc_url", StringType(), True),
        StructField("insurer", StringType(), True),
        StructField("listed_at", TimestampType(), True),
    ]
)

FETCH_LOG = StructType(
    [
        StructField("fetch_id", LongType(), True),
        StructField("toc_url", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("content_type", StringType(), True),
        StructField("body", BinaryType(), True),
    ]
)

REFETCH_LOG = StructType([*FETCH_LOG.fields, StructField("insurer", StringType(), True)])

SCOPE = ["insurer", "reporting_month"]

EDGE_COLUMNS = [
    "insurer",
    "reporting_month",
    "index_file_name",
    "toc_url",
    "structure_no",
    "plan_id",
    "plan_id_type",
    "plan_market_type",
    "plan_name",
    "url",
    "network_file_name",
]

PLAN_COLUMNS = [
    "insurer",
    "reporting_month",
    "plan_id",
    "plan_id_type",
    "plan_name",
    "network_file_name",
]

INDEX = StructType(
    [
        StructField("insurer", StringType(), True),
        StructField("reporting_month", StringType(), True),
        StructField("index_file_name", StringType(), True),
        StructField("date_index_processed", TimestampType(), True),
        StructField("url", StringType(), True),
        StructField("network_file_name", StringType(), True),
        StructField("state1", StringType(), True),
        StructField("state2", StringType(), True),
    ]
)

INDEX_COLUMNS = [f.name for f in INDEX.fields]

RESULT_COLUMNS = [
    "insurer",
    "reporting_month",
    "file_name",
    "file_url",
    "plan_name",
    "plan_id",
]

# The 50 US states and the District of Columbia, as upper-case postal codes.
STATE_CODES = (
    "AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO "
    "MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY"
).split()

# Plan-name keywords for network kinds, matched case-sensitively as substrings.
PLAN_KEYWORDS = ["PPO", "HMO", "EPO", "POS"]
