"""Data-quality checks over the staging area, the manifest and the fetch log.

These make the silent rules of the pipeline visible: names cut out of query
strings, state tokens that nearly match, plan ids of the wrong form,
re-delivered structures, late staging, and manifest entries that cannot load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocweave.functions import names
from tocweave.operators.edges import with_scope
from tocweave.operators.scopes import join_on, nonneg_size
from tocweave.schema import SCOPE, STAGED_FIELDS, STATE_CODES

EIN_FORM = r"^[0-9]{2}-?[0-9]{7}\z"
HIOS_FORM = r"^[0-9]{5}[A-Z]{2}[0-9]{7}\z"

MICROS_PER_DAY = 86_400_000_000


def _is_code(c):
    return c.isin(*STATE_CODES)


def state_token_anomalies(index: DataFrame) -> DataFrame:
    """State tokens that are not codes but become one when cut at '.' and upper-cased."""
    tokens = index.select(
        *SCOPE,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("position"), F.col("state1").alias("token")),
                F.struct(F.lit(2).alias("position"), F.col("state2").alias("token")),
            )
        ).alias("t"),
    ).select(*SCOPE, "t.position", "t.token")
    fixed = F.upper(F.substring_index(F.col("token"), ".", 1))
    return (
        tokens.where(F.col("token").isNotNull() & ~_is_code(F.col("token")))
        .withColumn("intended_state", fixed)
        .where(_is_code(F.col("intended_state")))
        .groupBy(*SCOPE, "position", "token", "intended_state")
        .agg(F.count(F.lit(1)).alias("files"))
        .select(*SCOPE, F.col("position").cast("int"), "token", "intended_state", "files")
    )


def plan_id_format_check(edges: DataFrame) -> DataFrame:
    """Verdict on each (insurer, plan_id, plan_id_type): does the id have its type's form?"""
    g = (
        edges.where(F.col("plan_id").isNotNull())
        .groupBy("insurer", "plan_id", "plan_id_type")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    t = F.col("plan_id_type")
    ut = F.upper(t)
    is_ein = F.col("plan_id").rlike(EIN_FORM)
    is_hios = F.col("plan_id").rlike(HIOS_FORM)
    own = F.when(ut == "EIN", is_ein).otherwise(is_hios)
    verdict = (
        F.when(t.isNull(), "no_type")
        .when(~ut.isin("EIN", "HIOS"), "unknown_type")
        .when(~is_ein & ~is_hios, "malformed")
        .when(~own, "mismatch")
        .when(t != ut, "type_case")
        .otherwise("ok")
    )
    return g.select("insurer", "plan_id", "plan_id_type", verdict.alias("verdict"), "edges")


def _pairs(plans: str = "reporting_plans", files: str = "in_network_files"):
    return F.when(
        (F.size(plans) > 0) & (F.size(files) > 0),
        F.size(plans).cast("long") * F.size(files),
    ).otherwise(F.lit(0).cast("long"))


def _null_elements(c: str):
    return F.size(F.filter(F.coalesce(F.col(c), F.array()), lambda x: x.isNull()))


def document_profile(structures: DataFrame) -> DataFrame:
    """Rows, structures, empty lists, NULL elements, missing locations, edges and staging span per document.

    Every count is a per-row value summed map-side, so a document holding a
    large share of all rows still aggregates in parallel. The values have a fixed
    width, so rows are hashed, not sorted; texts are derived from the url at the end.
    """
    files = F.coalesce(F.col("in_network_files"), F.array())
    profile = structures.groupBy("insurer", "toc_url").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("structure_no").alias("structures"),
        F.count(F.when(nonneg_size("reporting_plans") == 0, 1)).alias("no_plans"),
        F.count(F.when(nonneg_size("in_network_files") == 0, 1)).alias("no_files"),
        F.sum(_null_elements("reporting_plans")).cast("long").alias("null_plan_elements"),
        F.sum(_null_elements("in_network_files")).cast("long").alias("null_file_elements"),
        F.sum(
            F.size(F.filter(files, lambda x: x.isNotNull() & x["location"].isNull()))
        ).cast("long").alias("null_locations"),
        F.sum(_pairs()).alias("edges"),
        F.min("staged_at").alias("first_staged_at"),
        F.max("staged_at").alias("last_staged_at"),
    )
    texts = ["index_file_name", "reporting_month"]
    rest = [c for c in profile.columns if c not in ("insurer", "toc_url")]
    return with_scope(profile).select("insurer", "toc_url", *texts, *rest)


def content_digest():
    """SHA-256 of a structure's content, where element order, NULLs and empty lists all count."""
    return F.sha2(
        F.to_json(
            F.struct("allowed_amount_file", "in_network_files", "reporting_plans"),
            {"ignoreNullFields": "false"},
        ),
        256,
    )


def duplicate_structure_deliveries(structures: DataFrame) -> DataFrame:
    """Structures staged more than once: delivery count, times and whether content changed."""
    g = structures.withColumn("digest", content_digest()).groupBy(
        "insurer", "toc_url", "structure_no"
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("staged_at").alias("distinct_times"),
        F.min("staged_at").alias("first_staged_at"),
        F.max("staged_at").alias("last_staged_at"),
        F.countDistinct("digest").alias("contents"),
    )
    return g.where(F.col("deliveries") >= 2).select(
        "insurer",
        "toc_url",
        "structure_no",
        "deliveries",
        "distinct_times",
        (F.col("deliveries") - F.col("distinct_times")).alias("identical_copies"),
        "first_staged_at",
        "last_staged_at",
        (F.col("contents") > 1).alias("content_changed"),
    )


def late_staged_structures(structures: DataFrame, days: int = 7) -> DataFrame:
    """Per document, structures staged more than `days` days after the document's date."""
    s = with_scope(structures).withColumn(
        "doc_date",
        F.try_to_date(names.document_date_text("index_file_name"), "yyyy-MM-dd"),
    ).where(F.col("doc_date").isNotNull())
    start = F.unix_date("doc_date").cast("long") * MICROS_PER_DAY
    late = F.unix_micros("staged_at") > start + days * MICROS_PER_DAY
    g = s.groupBy("insurer", "toc_url", "doc_date").agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max("staged_at").alias("last"),
    )
    delay = F.floor(
        (F.unix_micros("last") - F.unix_date("doc_date").cast("long") * MICROS_PER_DAY)
        / MICROS_PER_DAY
    ).cast("int")
    return g.where(F.col("late_rows") > 0).select(
        "insurer", "toc_url", "doc_date", "late_rows", "total_rows", delay.alias("max_delay_days")
    )


def file_name_collisions(index: DataFrame) -> DataFrame:
    """File names that several urls share in a scope, which make name joins fan out."""
    return (
        index.where(F.col("url").isNotNull() & F.col("network_file_name").isNotNull())
        .groupBy(*SCOPE, "network_file_name")
        .agg(
            F.countDistinct("url").alias("url_count"),
            F.array_sort(F.collect_set("url")).alias("urls"),
            F.countDistinct(names.host("url")).alias("hosts"),
        )
        .where(F.col("url_count") >= 2)
    )


def signed_url_names(index: DataFrame) -> DataFrame:
    """Index rows whose name came out of a query string, or is empty."""
    url = F.col("url")
    has_q = F.instr(url, "?") > 0
    query = F.when(has_q, F.expr("substr(url, instr(url, '?') + 1)"))
    reason = F.when(has_q & (F.instr(query, "/") > 0), "query_slash").when(
        F.col("network_file_name") == "", "empty_name"
    )
    return (
        index.where(url.isNotNull())
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*SCOPE, "url", "network_file_name", "reason", names.path_name("url").alias("path_name"))
    )


def orphan_files(structures: DataFrame, index: DataFrame) -> DataFrame:
    """Locations that structures list but the scope's index omits, with their listing rows."""
    s = with_scope(structures)
    locs = F.array_distinct(
        F.filter(F.col("in_network_files.location"), lambda x: x.isNotNull())
    )
    listed = (
        s.where(F.col("in_network_files").isNotNull())
        .select(*SCOPE, F.explode(locs).alias("url"))
        .groupBy(*SCOPE, "url")
        .agg(F.count(F.lit(1)).alias("structures"))
    )
    known = index.select(*SCOPE, "url").where(F.col("url").isNotNull())
    return join_on(listed, known, [*SCOPE, "url"], how="left_anti")


def _sorted_with_null_first(c: str):
    s = F.array_sort(F.collect_set(c))
    has_null = F.max(F.col(c).isNull().cast("int")) == 1
    return F.when(has_null, F.concat(F.array(F.lit(None).cast("string")), s)).otherwise(s)


def plan_id_conflicts(edges: DataFrame) -> DataFrame:
    """Plan ids with more than one name or id type in a scope, NULL counting as a value."""
    g = (
        edges.where(F.col("plan_id").isNotNull())
        .groupBy(*SCOPE, "plan_id")
        .agg(
            _sorted_with_null_first("plan_name").alias("names"),
            _sorted_with_null_first("plan_id_type").alias("id_types"),
        )
    )
    return g.where((F.size("names") >= 2) | (F.size("id_types") >= 2))


def manifest_validation(manifest: DataFrame) -> DataFrame:
    """Problems of each distinct manifest entry: month, date, insurer text, repeats."""
    pairs = manifest.groupBy("insurer", "toc_url").agg(
        F.count(F.lit(1)).alias("times_listed")
    )
    per_url = pairs.groupBy("toc_url").agg(F.count(F.lit(1)).alias("insurers"))
    m = join_on(pairs, per_url, ["toc_url"], how="inner", null_safe=())
    m = m.withColumn("index_file_name", names.index_file_name("toc_url")).withColumn(
        "reporting_month", names.reporting_month("index_file_name")
    )
    normalized = F.lower(F.regexp_replace(F.col("insurer"), r"^\s+|\s+$", ""))
    month_ok = F.substring("reporting_month", 1, 2).between("01", "12")
    problems = F.filter(
        F.array(
            F.when(F.col("reporting_month").isNotNull() & ~month_ok, F.lit("bad_month")),
            F.when(F.col("insurer") != normalized, F.lit("insurer_not_normalized")),
            F.when(F.col("insurers") >= 2, F.lit("multi_insurer")),
            F.when(F.col("reporting_month").isNull(), F.lit("no_date")),
            F.when(F.col("times_listed") > 1, F.lit("repeated")),
        ),
        lambda x: x.isNotNull(),
    )
    return m.select(
        "insurer",
        "toc_url",
        "index_file_name",
        "reporting_month",
        "times_listed",
        problems.alias("problems"),
    )


def latest_fetch(documents: DataFrame, where=None) -> DataFrame:
    """Per toc_url, the latest attempt (greatest fetched_at, then fetch_id) among the rows kept."""
    d = documents if where is None else documents.where(where)
    return d.groupBy("toc_url").agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "http_status", "body"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("f")
    )


def document_fetch_status(manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """Attempts, successes, latest outcome and usability of each listed document."""
    urls = manifest.select("toc_url").distinct()
    att = documents.groupBy("toc_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status") == 200, 1)).alias("successes"),
        F.max_by(
            F.struct("http_status", "fetched_at"), F.struct("fetched_at", "fetch_id")
        ).alias("last"),
    )
    j = join_on(urls, att, ["toc_url"], how="left", null_safe=())
    attempts = F.coalesce("attempts", F.lit(0)).cast("long")
    successes = F.coalesce("successes", F.lit(0)).cast("long")
    return j.select(
        "toc_url",
        attempts.alias("attempts"),
        successes.alias("successes"),
        F.col("last.http_status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.when(attempts == 0, "never_fetched")
        .when(successes == 0, "failed")
        .otherwise("ok")
        .alias("outcome"),
    )


def staged_documents(structures: DataFrame) -> DataFrame:
    """Distinct (insurer, toc_url) pairs that have at least one staged structure."""
    return structures.select("insurer", "toc_url").distinct()


def unstaged_documents(manifest: DataFrame, structures: DataFrame) -> DataFrame:
    """Manifest entries with nothing staged under that insurer and URL."""
    pairs = manifest.groupBy("insurer", "toc_url").agg(
        F.min("listed_at").alias("first_listed_at"),
        F.count(F.lit(1)).alias("times_listed"),
    )
    return join_on(
        pairs, staged_documents(structures), ["insurer", "toc_url"], "left_anti", ()
    )


def staging_dedup(structures: DataFrame) -> DataFrame:
    """One delivery per (insurer, toc_url, structure_no): the latest staged one.

    Rows equal in the key and staged_at are identical copies, so any of them
    is that delivery. Whole structures have to be sorted to be compared, so they are
    dealt out first: a task then sorts its share, not a whole split of the input.
    """
    key = ["insurer", "toc_url", "structure_no"]
    rest = [c for c in STAGED_FIELDS if c not in key]
    return (
        structures.repartition(*key)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.col("staged_at")).alias("r"))
        .select("insurer", "toc_url", "structure_no", *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def structure_sample(structures: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct structures, each kept with the given probability.

    The decision hashes only (seed, insurer, toc_url, structure_no), so reruns
    and repeated deliveries agree, and the filter runs before the shuffle that
    picks each kept structure's latest delivery.
    """
    h = F.xxhash64(F.lit(seed), "insurer", "toc_url", "structure_no")
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    kept = structures.where(u < F.lit(fraction))
    return staging_dedup(kept)


__all__ = [
    "document_fetch_status",
    "document_profile",
    "duplicate_structure_deliveries",
    "file_name_collisions",
    "late_staged_structures",
    "latest_fetch",
    "manifest_validation",
    "orphan_files",
    "plan_id_conflicts",
    "plan_id_format_check",
    "signed_url_names",
    "staging_dedup",
    "state_token_anomalies",
    "structure_sample",
    "unstaged_documents",
]
