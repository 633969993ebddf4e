"""Flatten staged structures into plan-to-file edges, the plan table and the file index.

A structure with p plans and f files gives p x f edges (a cross product of its
two lists, not a zip). The index only needs the files, so it is built from one
explode of the file list of structures that have at least one plan: the same
rows as deduplicating the edges, at f instead of p x f work per structure.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocweave.functions import names
from tocweave.schema import EDGE_COLUMNS, INDEX_COLUMNS, PLAN_COLUMNS, SCOPE

# So many plan-file pairs fit in the memory of one task while they are counted.
TASK_PAIRS = 1 << 19


def processed_at_literal(processed_at: datetime | str) -> Column:
    """A timestamp literal that does not depend on the session time zone.

    A naive datetime or text is read as UTC.
    """
    if isinstance(processed_at, str):
        processed_at = datetime.fromisoformat(processed_at)
    if processed_at.tzinfo is None:
        processed_at = processed_at.replace(tzinfo=timezone.utc)
    micros = int(processed_at.timestamp()) * 1_000_000 + processed_at.microsecond
    return F.timestamp_micros(F.lit(micros))


def with_scope(structures: DataFrame) -> DataFrame:
    """Adds index_file_name and reporting_month, derived from toc_url.

    The pair (insurer, reporting_month) is the scope that deduplication and
    joins run within; a NULL month is a scope of its own.
    """
    return structures.withColumn(
        "index_file_name", names.index_file_name("toc_url")
    ).withColumn("reporting_month", names.reporting_month("index_file_name"))


def has_plans_and_files(structures: DataFrame) -> DataFrame:
    """Keeps structures whose plan and file lists are both non-NULL and non-empty.

    size() of a NULL list is NULL under ANSI and -1 otherwise; both fail `> 0`.
    The sizes are taken over one field of each list (same length, NULL for a
    NULL list), so the scan reads that field and not the whole structs.
    """
    return structures.where(
        (F.size("reporting_plans.plan_id") > 0) & (F.size("in_network_files.location") > 0)
    )


def plan_file_edges(structures: DataFrame) -> DataFrame:
    """One row per (plan element, file element) pair of each structure.

    NULL elements count as elements and give NULL fields; repeated structures
    give repeated edges. Both explodes are narrow, so a structure with a huge
    fan-out costs one task time but never a shuffle.
    """
    # Nested fields are taken straight off the scan before any derived
    # column, so the Parquet reader skips the file descriptions.
    s = with_scope(
        has_plans_and_files(structures).select(
            "insurer",
            "toc_url",
            "structure_no",
            "reporting_plans",
            F.col("in_network_files.location").alias("urls"),
        )
    )
    keep = ["insurer", "reporting_month", "index_file_name", "toc_url", "structure_no"]
    return (
        s.select(*keep, F.explode("reporting_plans").alias("p"), "urls")
        .select(*keep, "p", F.explode("urls").alias("url"))
        .select(
            *keep,
            F.col("p.plan_id").alias("plan_id"),
            F.col("p.plan_id_type").alias("plan_id_type"),
            F.col("p.plan_market_type").alias("plan_market_type"),
            F.col("p.plan_name").alias("plan_name"),
            "url",
            names.network_file_name("url").alias("network_file_name"),
        )
        .select(*EDGE_COLUMNS)
    )


def value_hash(c: Column | str) -> Column:
    """A 64-bit hash that stands for a text in distinct counts; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.xxhash64(c))


def plan_listings(structures: DataFrame, **fields) -> DataFrame:
    """One row per plan element of each structure, with its files as the list `files`.

    Holds the same pairs as `plan_file_edges`, not yet multiplied, so far less is moved
    when rows are dealt out by plan first and `files` is exploded afterwards. `fields`
    names the fields of a file and gives the function that makes each from its url.
    """
    s = with_scope(
        has_plans_and_files(structures).select(
            "insurer", "toc_url", "structure_no", "reporting_plans", F.col("in_network_files.location").alias("urls")
        )
    )
    files = F.transform("urls", lambda u: F.struct(*[make(u).alias(name) for name, make in fields.items()]))
    keep = [*SCOPE, "toc_url", "structure_no"]
    return (
        s.select(*keep, "reporting_plans", files.alias("files"))
        .select(*keep, F.explode("reporting_plans").alias("p"), "files")
        .select(*keep, "p.*", "files")
    )


def deal_out(listed: DataFrame, structures: DataFrame, keys: list[str]) -> DataFrame:
    """Deals out rows that are not yet paired by `keys`, so that each task can pair and count its own in memory.

    The pairs of `structures` (or edges) are counted first, from the lengths of the lists: a large
    table gets more partitions than the session sets, or its tasks would write most pairs to disk.
    """
    if "reporting_plans" in structures.columns:
        pairs = F.size("reporting_plans.plan_id").cast("long") * F.size("in_network_files.location")
        pairs = has_plans_and_files(structures).agg(F.sum(pairs)).first()[0] or 0
    else:
        pairs = structures.count()
    tasks = -(-pairs // TASK_PAIRS)
    if tasks <= int(structures.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return listed.repartition(*keys)
    return listed.repartition(tasks, *keys)


def listed_plans(structures: DataFrame) -> DataFrame:
    """One row per plan element of each structure that lists files, without the files."""
    s = with_scope(has_plans_and_files(structures).select("insurer", "toc_url", "reporting_plans"))
    return s.select(*SCOPE, F.explode("reporting_plans").alias("p")).select(*SCOPE, "p.*")


def plan_table(edges: DataFrame) -> DataFrame:
    """The plan table: every edge projected to its plan and file name, repeats kept."""
    return edges.select(*PLAN_COLUMNS)


def indexed_files(structures: DataFrame) -> DataFrame:
    """(scope, index_file_name, url) of every file element of structures with plans.

    Equal, as a set per scope and url, to the distinct (scope, url) of the
    edges, without forming the p x f cross product.
    """
    s = with_scope(
        has_plans_and_files(structures).select(
            "insurer", "toc_url", F.col("in_network_files.location").alias("urls")
        )
    )
    return s.select(*SCOPE, "index_file_name", F.explode("urls").alias("url"))


def add_state_tokens(index: DataFrame) -> DataFrame:
    return index.withColumn("state1", names.state1("network_file_name")).withColumn(
        "state2", names.state2("network_file_name")
    )


def file_index(structures: DataFrame, processed_at: datetime | str) -> DataFrame:
    """The file index: one row per scope and distinct url, NULL urls making one row.

    index_file_name is the smallest document name that lists the url in the
    scope, so the result does not depend on input order. The aggregation is
    keyed on (scope, url), so partial aggregation collapses repeats map-side
    and no single key can hold more than one row per task.
    """
    files = (
        indexed_files(structures)
        .groupBy(*SCOPE, "url")
        .agg(F.min("index_file_name").alias("index_file_name"))
    )
    return finish_index(files, processed_at)


def finish_index(files: DataFrame, processed_at: datetime | str) -> DataFrame:
    """Stamps (scope, url, index_file_name) rows with the run time, name and state tokens."""
    out = files.withColumn(
        "date_index_processed", processed_at_literal(processed_at)
    ).withColumn("network_file_name", names.network_file_name("url"))
    return add_state_tokens(out).select(*INDEX_COLUMNS)


def filter_state(index: DataFrame, state: str) -> DataFrame:
    """Index rows whose state1 or state2 equals the code exactly; NULL tokens never match."""
    return index.where(F.lit(state).isin(F.col("state1"), F.col("state2")))


def filter_plan_name(plans: DataFrame, text: str) -> DataFrame:
    """Plan rows whose name contains the text, case-sensitively; NULL names never match."""
    return plans.where(F.col("plan_name").contains(F.lit(text)))


def scope_join_condition(left: DataFrame, right: DataFrame, *extra: str) -> Column:
    """Equality on insurer and the extra keys, NULL-safe on reporting_month."""
    cond = (left["insurer"] == right["insurer"]) & left["reporting_month"].eqNullSafe(
        right["reporting_month"]
    )
    for k in extra:
        cond = cond & (left[k] == right[k])
    return cond


def files_for_state_and_plan(
    index: DataFrame, plans: DataFrame, state: str, plan_text: str
) -> DataFrame:
    """Files of a state joined to plans of a kind, on scope and file name.

    The match is on file name, not URL, so a plan row pairs with every url of
    the scope that shares the name. Plan rows repeat heavily (one plan can be
    listed by a large share of a document's structures), so the plan side is
    counted per distinct (scope, name, plan_name, plan_id) before the shuffle
    and re-expanded after the join: result rows and repeats are unchanged, but
    the join moves one row per distinct plan row instead of one per repeat.
    """
    idx = (
        filter_state(index, state)
        .select(*SCOPE, "network_file_name", "url")
        .alias("i")
    )
    pl = (
        filter_plan_name(plans, plan_text)
        .groupBy(*SCOPE, "network_file_name", "plan_name", "plan_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .alias("p")
    )
    joined = idx.join(pl, scope_join_condition(idx, pl, "network_file_name"), "inner")
    return joined.select(
        F.col("i.insurer").alias("insurer"),
        F.col("i.reporting_month").alias("reporting_month"),
        F.col("i.network_file_name").alias("file_name"),
        F.col("i.url").alias("file_url"),
        F.col("p.plan_name").alias("plan_name"),
        F.col("p.plan_id").alias("plan_id"),
        F.explode(F.sequence(F.lit(1), F.col("p.n"))).alias("_copy"),
    ).drop("_copy")
