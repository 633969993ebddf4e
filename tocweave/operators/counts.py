"""Counts, rankings and breakdowns over structures, edges, plans and the file index.

Each function takes DataFrames built by `tocweave.operators.edges` and returns
an aggregate. Aggregations are keyed by scope plus a high-cardinality column
where possible, so partial aggregation shrinks data before every shuffle, and
no group is ever collected whole into one task: arrays in results hold at most
a bounded set (state codes, keywords, insurers) or are the requested output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocweave.functions import names
from tocweave.operators.edges import (
    deal_out,
    has_plans_and_files,
    indexed_files,
    plan_listings,
    value_hash,
    with_scope,
)
from tocweave.operators.scopes import (
    ascii_lower,
    join_scope,
    list_size,
    top_per_group,
)
from tocweave.schema import PLAN_KEYWORDS, SCOPE, STATE_CODES


def _codes_array():
    return F.array(*[F.lit(c) for c in STATE_CODES])


def name_state_codes(name_col: str = "network_file_name"):
    """Distinct state codes that a file name's state1 or state2 token equals exactly."""
    tokens = F.array(names.state1(name_col), names.state2(name_col))
    return F.array_distinct(F.filter(tokens, lambda t: F.array_contains(_codes_array(), t)))


def edge_counts_by_scope(structures: DataFrame) -> DataFrame:
    """Documents, structures, edges, plans, files and file names per scope.

    Edges are counted as plans x files per structure, without exploding.
    """
    s = with_scope(structures)
    pairs = F.when(
        (F.size("reporting_plans") > 0) & (F.size("in_network_files") > 0),
        F.size("reporting_plans").cast("long") * F.size("in_network_files"),
    ).otherwise(F.lit(0).cast("long"))
    base = s.groupBy(*SCOPE).agg(
        F.countDistinct("toc_url").alias("documents"),
        F.count(F.lit(1)).alias("structures"),
        F.sum(pairs).alias("edges"),
    )
    plans = (
        has_plans_and_files(s)
        .select(*SCOPE, F.explode(F.col("reporting_plans.plan_id")).alias("plan_id"))
        .groupBy(*SCOPE)
        .agg(F.countDistinct("plan_id").alias("plans"))
    )
    files = (
        indexed_files(s)
        .select(*SCOPE, "url")
        .distinct()
        .groupBy(*SCOPE)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.countDistinct(names.network_file_name("url")).alias("file_names"),
        )
    )
    out = join_scope(join_scope(base, plans, how="left"), files, how="left")
    return out.select(
        *SCOPE,
        "documents",
        "structures",
        "edges",
        F.coalesce("plans", F.lit(0)).alias("plans"),
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("file_names", F.lit(0)).alias("file_names"),
    )


def heavy_structures(structures: DataFrame, k: int = 100) -> DataFrame:
    """The k structures with the largest plans x files fan-out, ranked from 1.

    Repeated deliveries of a structure collapse to the one with the largest
    fan-out. The global top-k runs as a per-partition top-k then a merge of
    k rows per partition.
    """
    per_row = structures.select(
        "insurer",
        "toc_url",
        "structure_no",
        list_size("reporting_plans").alias("plans"),
        list_size("in_network_files").alias("files"),
    ).withColumn("fanout", F.col("plans").cast("long") * F.col("files"))
    best = per_row.groupBy("insurer", "toc_url", "structure_no").agg(
        F.max(F.struct("fanout", "plans", "files")).alias("b")
    )
    order = [
        F.col("b.fanout").desc(),
        F.col("insurer").asc(),
        F.col("toc_url").asc(),
        F.col("structure_no").asc(),
    ]
    top = best.orderBy(*order).limit(k)
    ranked = top_per_group(top.withColumn("_all", F.lit(0)), ["_all"], order, k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "insurer",
        "toc_url",
        "structure_no",
        F.col("b.plans").alias("plans"),
        F.col("b.files").alias("files"),
        F.col("b.fanout").alias("fanout"),
    )


def state_file_counts(index: DataFrame) -> DataFrame:
    """Index rows per scope and state code, matching either state token exactly."""
    rows = index.select(
        *SCOPE, "state1", "state2", F.explode(name_state_codes()).alias("state")
    )
    return rows.groupBy(*SCOPE, "state").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("state1") == F.col("state"), 1)).alias("as_first"),
        F.count(F.when(F.col("state2") == F.col("state"), 1)).alias("as_third"),
    )


def _keyword_array():
    return F.array(*[F.lit(k) for k in PLAN_KEYWORDS])


def matching_keywords(name_col: str = "plan_name"):
    """Keywords the plan name contains, case-sensitively; empty for a NULL name."""
    return F.filter(_keyword_array(), lambda k: F.col(name_col).contains(k))


def plan_kind_file_counts(plans: DataFrame) -> DataFrame:
    """Plan rows, distinct plans and distinct file names per scope and plan-name keyword."""
    rows = plans.select(
        *SCOPE,
        "plan_id",
        "network_file_name",
        F.explode(matching_keywords()).alias("keyword"),
    )
    return rows.groupBy(*SCOPE, "keyword").agg(
        F.count(F.lit(1)).alias("plan_rows"),
        F.countDistinct("plan_id").alias("plans"),
        F.countDistinct("network_file_name").alias("files"),
    )


def state_plan_matrix(index: DataFrame, plans: DataFrame) -> DataFrame:
    """Size of the state-and-plan lookup for every state code and keyword per scope.

    State codes depend only on the file name, so each name has at most two
    codes and each plan row at most four keywords. The lookup's row count is
    then a sum of (index rows per name and code) x (plan rows per name and
    keyword), computed from per-name counts; distinct files and plans come
    from joins whose fan-out is at most 2 or 4 rows per input row, so no
    pairwise result is ever materialized.
    """
    idx = index.select(*SCOPE, "network_file_name", "url").withColumn(
        "state", F.explode(name_state_codes())
    )
    kw = (
        plans.select(
            *SCOPE,
            "network_file_name",
            "plan_id",
            F.explode(matching_keywords()).alias("keyword"),
        )
        .groupBy(*SCOPE, "network_file_name", "keyword", "plan_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    name_codes = idx.groupBy(*SCOPE, "network_file_name", "state").agg(
        F.count(F.lit(1)).alias("urls")
    )
    name_keywords = kw.select(*SCOPE, "network_file_name", "keyword").distinct()

    plan_side = join_scope(kw, name_codes, ["network_file_name"]).groupBy(
        *SCOPE, "state", "keyword"
    ).agg(
        F.sum(F.col("n") * F.col("urls")).alias("result_rows"),
        F.countDistinct("plan_id").alias("plans"),
    )
    file_side = join_scope(idx, name_keywords, ["network_file_name"]).groupBy(
        *SCOPE, "state", "keyword"
    ).agg(F.countDistinct("url").alias("files"))
    out = join_scope(plan_side, file_side, ["state", "keyword"])
    return out.select(*SCOPE, "state", "keyword", "result_rows", "files", "plans")


def most_common(df: DataFrame, col: str, where=None):
    """The value of col with the most rows, ties to the smallest; None without rows."""
    d = df if where is None else df.where(where)
    row = (
        d.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col).asc())
        .limit(1)
        .collect()
    )
    return row[0][0] if row else None


def files_for_plan(edges: DataFrame, plan_id: str) -> DataFrame:
    """Every url a plan uses, per scope: edge count and the plan's names there."""
    return (
        edges.where(F.col("plan_id") == F.lit(plan_id))
        .groupBy(*SCOPE, "url")
        .agg(
            F.first("network_file_name").alias("network_file_name"),
            F.count(F.lit(1)).alias("edges"),
            F.array_sort(F.collect_set("plan_name")).alias("plan_names"),
        )
    )


def plans_for_file(edges: DataFrame, file_name: str) -> DataFrame:
    """Every plan that lists a file name, per scope: edge count and its urls."""
    keys = ["plan_id", "plan_id_type", "plan_name", "plan_market_type"]
    return (
        edges.where(F.col("network_file_name") == F.lit(file_name))
        .groupBy(*SCOPE, *keys)
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.array_sort(F.collect_set("url")).alias("urls"),
        )
    )


def plan_file_counts(structures: DataFrame) -> DataFrame:
    """Edges, distinct urls, names and structures per scope and plan key.

    Rows are dealt out by plan key once; everything is counted where it then lies.
    """
    keys = [*SCOPE, "plan_id", "plan_id_type", "plan_name"]
    listed = plan_listings(structures, url=value_hash, name=lambda u: value_hash(names.network_file_name(u)))
    listed = listed.select(*keys, F.xxhash64("toc_url", "structure_no").alias("structure"), "files")
    none = F.lit(None).cast("long")
    items = F.concat(
        F.array(F.struct(none.alias("url"), none.alias("name"), F.col("structure"))),
        F.transform("files", lambda f: F.struct(f["url"].alias("url"), f["name"].alias("name"), none.alias("structure"))),
    )
    found = deal_out(listed, structures, keys).select(*keys, F.inline(items)).groupBy(*keys, "url", "name", "structure").agg(
        F.count(F.lit(1)).alias("n")
    )
    return found.groupBy(*keys).agg(
        F.sum(F.when(F.col("structure").isNull(), F.col("n"))).alias("edges"),
        F.count("url").alias("urls"),
        F.countDistinct("name").alias("names"),
        F.count("structure").alias("structures"),
    )


def file_plan_counts(structures: DataFrame) -> DataFrame:
    """Edges and distinct plans (all, group, individual) per scope and url.

    Rows are dealt out by url once, each with the list of its structure's plans.
    """
    keys = [*SCOPE, "url"]

    def kind(p: Column, market_type: str) -> Column:
        return F.coalesce(p["plan_market_type"] == market_type, F.lit(False)).cast("int")

    plans = F.transform(
        "reporting_plans",
        lambda p: F.struct(
            value_hash(p["plan_id"]).alias("id"), value_hash(p["plan_name"]).alias("name"),
            kind(p, "group").alias("g"), kind(p, "individual").alias("i"),
        ),
    )
    s = with_scope(
        has_plans_and_files(structures).select(
            "insurer", "toc_url", plans.alias("plans"), F.col("in_network_files.location").alias("urls")
        )
    )
    listed = deal_out(s.select(*SCOPE, F.explode("urls").alias("url"), "plans"), structures, keys)
    none, zero = F.lit(None).cast("long"), F.lit(0)
    # Each plan counts once by its id, with the edge, and once by its name.
    ids = F.transform(
        "plans",
        lambda p: F.struct(p["id"].alias("id"), none.alias("name"), p["g"].alias("g"), p["i"].alias("i"), F.lit(1).alias("edge")),
    )
    plan_names = F.transform(
        "plans",
        lambda p: F.struct(none.alias("id"), p["name"].alias("name"), zero.alias("g"), zero.alias("i"), zero.alias("edge")),
    )
    found = listed.select(*keys, F.inline(F.concat(ids, plan_names))).groupBy(*keys, "id", "name").agg(
        F.sum("edge").alias("edges"), F.max("g").alias("g"), F.max("i").alias("i")
    )
    has_id = F.col("id").isNotNull()
    return found.groupBy(*keys).agg(
        F.sum("edges").alias("edges"),
        F.count("id").alias("plans"),
        F.count("name").alias("plan_names"),
        F.count(F.when(has_id & (F.col("g") == 1), 1)).alias("group_plans"),
        F.count(F.when(has_id & (F.col("i") == 1), 1)).alias("individual_plans"),
    )


def top_files_by_plans(structures: DataFrame, k: int = 20) -> DataFrame:
    """The k non-NULL urls of each scope with the most distinct plans."""
    counts = file_plan_counts(structures).where(F.col("url").isNotNull())
    ranked = top_per_group(
        counts, SCOPE, [F.col("plans").desc(), F.col("url").asc()], k
    )
    return ranked.select(*SCOPE, F.col("rank").cast("int"), "url", "plans", "edges")


def top_plan_names(structures: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL plan names of each scope, by plan-to-file edges."""
    keys = [*SCOPE, "plan_name"]
    listed = plan_listings(structures, name=lambda u: value_hash(names.network_file_name(u)))
    counts = (
        deal_out(listed.where(F.col("plan_name").isNotNull()).select(*keys, "files"), structures, keys)
        .select(*keys, F.inline("files"))
        .groupBy(*keys, "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.sum("n").alias("plan_rows"), F.count("name").alias("files"))
    )
    ranked = top_per_group(
        counts, SCOPE, [F.col("plan_rows").desc(), F.col("plan_name").asc()], k
    )
    return ranked.select(
        *SCOPE, F.col("rank").cast("int"), "plan_name", "plan_rows", "files"
    )


def plan_market_mix(edges: DataFrame) -> DataFrame:
    """Distinct plans, edges and distinct urls per scope and market type as published."""
    return edges.groupBy(*SCOPE, "plan_market_type").agg(
        F.countDistinct("plan_id").alias("plans"),
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct("url").alias("files"),
    )


def file_hosts(index: DataFrame) -> DataFrame:
    """Index rows and distinct names per scope and serving host."""
    return (
        index.where(F.col("url").isNotNull())
        .withColumn("host", ascii_lower(names.host("url")))
        .groupBy(*SCOPE, "host")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.countDistinct("network_file_name").alias("names"),
        )
    )


def allowed_amount_index(structures: DataFrame) -> DataFrame:
    """Allowed-amount files per scope: description, listing rows and distinct plans.

    One pass: each listing row is exploded over its plan ids (keeping one row
    for a NULL or empty list), and the row is counted at its first position.
    """
    s = with_scope(structures).where(F.col("allowed_amount_file.location").isNotNull())
    rows = s.select(
        *SCOPE,
        F.col("allowed_amount_file.location").alias("location"),
        F.col("allowed_amount_file.description").alias("description"),
        F.posexplode_outer(F.col("reporting_plans.plan_id")).alias("pos", "plan_id"),
    )
    return rows.groupBy(*SCOPE, "location").agg(
        F.min("description").alias("description"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias(
            "structures"
        ),
        F.countDistinct("plan_id").alias("plans"),
    )


def cross_insurer_files(index: DataFrame) -> DataFrame:
    """Urls that two or more insurers list: those insurers and the scopes listing the url."""
    return (
        index.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.array_sort(F.collect_set("insurer")).alias("insurers"),
            F.count(F.lit(1)).alias("scopes"),
        )
        .where(F.size("insurers") >= 2)
    )


def _plan_urls(structures: DataFrame) -> DataFrame:
    """One row per (scope, plan_id, url) of edges with a plan id, with the url's state codes.

    Also carries whether any of those edges is published as 'group' or
    'individual', so later steps need no second pass over the edges. The url is
    hashed, and all rows of a plan lie in one partition.
    """
    mt = F.col("plan_market_type")
    keys = [*SCOPE, "plan_id"]
    if "reporting_plans" in structures.columns:
        listings = plan_listings(structures, url=value_hash, codes=name_state_codes_of_url)
    else:
        file = F.struct(value_hash("url").alias("url"), name_state_codes_of_url("url").alias("codes"))
        listings = structures.withColumn("files", F.array(file))
    listings = listings.where(F.col("plan_id").isNotNull()).select(
        *keys,
        F.coalesce(mt == "group", F.lit(False)).cast("int").alias("g"),
        F.coalesce(mt == "individual", F.lit(False)).cast("int").alias("i"),
        "files",
    )
    return (
        deal_out(listings, structures, keys)
        .select(*keys, "g", "i", F.inline("files"))
        .groupBy(*keys, "url", "codes")
        .agg(F.max("g").alias("g"), F.max("i").alias("i"))
    )


def name_state_codes_of_url(url_col: str):
    name = names.network_file_name(url_col)
    tokens = F.array(names.state1(name), names.state2(name))
    return F.array_distinct(F.filter(tokens, lambda t: F.array_contains(_codes_array(), t)))


def plan_state_coverage(structures: DataFrame) -> DataFrame:
    """For each plan of a scope: the state codes its files cover, its files and those covering a code.

    Rows are already one per (plan, url), so files are plain counts; the code
    sets hold at most the 51 codes.
    """
    pu = _plan_urls(structures)
    return pu.groupBy(*SCOPE, "plan_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("states"),
        F.count("url").alias("files"),
        F.count(F.when(F.size("codes") > 0, F.col("url"))).alias("state_files"),
    )


def state_plan_counts(structures: DataFrame) -> DataFrame:
    """Plans (all, group, individual) and covering files per scope and state code, from structures or edges."""
    plans = (
        _plan_urls(structures)
        .groupBy(*SCOPE, "plan_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("codes"))).alias("states"),
            F.max("g").alias("g"),
            F.max("i").alias("i"),
        )
        .select(*SCOPE, F.explode("states").alias("state"), "g", "i")
        .groupBy(*SCOPE, "state")
        .agg(
            F.count(F.lit(1)).alias("plans"),
            F.sum("g").cast("long").alias("group_plans"),
            F.sum("i").cast("long").alias("individual_plans"),
        )
    )
    if "reporting_plans" in structures.columns:
        listed = indexed_files(structures.where(F.exists("reporting_plans.plan_id", lambda p: p.isNotNull())))
    else:
        listed = structures.where(F.col("plan_id").isNotNull())
    files = (
        listed.select(*SCOPE, "url")
        .distinct()
        .select(*SCOPE, F.explode(name_state_codes_of_url("url")).alias("state"))
        .groupBy(*SCOPE, "state")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    out = join_scope(plans, files, ["state"])
    return out.select(*SCOPE, "state", "plans", "group_plans", "individual_plans", "files")


__all__ = [
    "allowed_amount_index",
    "cross_insurer_files",
    "edge_counts_by_scope",
    "file_hosts",
    "file_plan_counts",
    "files_for_plan",
    "heavy_structures",
    "most_common",
    "plan_file_counts",
    "plan_kind_file_counts",
    "plan_market_mix",
    "plan_state_coverage",
    "plans_for_file",
    "state_file_counts",
    "state_plan_counts",
    "state_plan_matrix",
    "top_files_by_plans",
    "top_plan_names",
]
