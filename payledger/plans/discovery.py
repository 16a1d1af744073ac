"""Stage discovery: which payment orders are listed at each approval stage.

Report pages link, per block and stage, to a list page; list pages link to
the orders. Discovery follows those two hops as joins on url over the
stored pages, for all stages in one pass, and turns every order link into
a stage index row (order number, geography codes, date token).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import extract, validate
from payledger.operators.html import parse_pages
from payledger.operators.pages import LINK_COLUMNS, distinct_fetches, is_list, is_report, latest_fetch
from payledger.operators.sequence import previous_in_order
from payledger.sinks import store
from payledger.sources.tables import pages as read_pages, read_table

DEFAULT_DISTRICT = "KORANDA"
INDEX_COLUMNS = ("stage", "fto_no", "state_code", "district_code", "block_code", "transact_date", "url")


def stages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fto_stages").select("stage", "run_order")


def page_links(pages: DataFrame, kind) -> DataFrame:
    """All anchors of the current fetch of each page of one kind."""
    current = latest_fetch(pages.where(kind(F.col("url"))), LINK_COLUMNS)
    parsed = parse_pages(current, rows=False, links=True)
    return extract.links(parsed, carry=("url", "fetched_at"))


def current_list_pages(pages: DataFrame) -> DataFrame:
    """Parsed current fetch of every list page (anchors only)."""
    return parse_pages(latest_fetch(pages.where(is_list(F.col("url"))), LINK_COLUMNS), rows=False, links=True)


def stage_links(links: DataFrame, stages: DataFrame, required: list[str]) -> DataFrame:
    """Links tagged with every stage they name: href contains each ``required``
    substring and ``stage + '&'`` (case-sensitive substrings, so ``P&`` also
    matches any value ending in P and one link can give several rows)."""
    others = F.lit(True)
    for s in required:
        others = others & F.col("href").contains(F.lit(s))
    # A stage matches when it equals a substring of href that ends right
    # before an '&'; such substrings are listed up to the longest stage name.
    longest = max(stages.agg(F.max(F.length("stage"))).first()[0] or 0, 1)
    href = F.col("href")
    amps = F.filter(F.sequence(F.lit(1), F.greatest(F.length(href), F.lit(1))),
                    lambda i: F.substr(href, i, F.lit(1)) == "&")

    def ending_before(p):
        # Substrings href[j:p) for the start positions j that fit a stage name;
        # the empty one stands for an empty stage name.
        starts = F.sequence(F.greatest(p - longest, F.lit(1)), p)
        return F.transform(starts, lambda j: F.substr(href, j, p - j))

    cands = F.array_distinct(F.flatten(F.transform(amps, ending_before)))
    tagged = links.where(others).withColumn("_cand", F.explode(cands))
    joined = tagged.join(stages.withColumnRenamed("stage", "_cand"), "_cand").withColumnRenamed("_cand", "stage")
    return joined.select(*links.columns, *stages.columns)


def block_links(pages: DataFrame, stages: DataFrame) -> DataFrame:
    """Report-page links to a block's order list at each stage."""
    return stage_links(page_links(pages, is_report), stages, ["block_name"])


def district_links(pages: DataFrame, stages: DataFrame, district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Report-page links to a named district's list at each stage."""
    return stage_links(page_links(pages, is_report), stages, ["district_name", district])


def order_links(parsed_lists: DataFrame, base: str = extract.PORTAL_BASE, carry=()) -> DataFrame:
    """Links of the list pages' last table that carry an order number, with index fields."""
    links = extract.last_table_links(parsed_lists, base, carry).where(F.col("href").contains("fto_no"))
    return links.select("page_id", *carry, "pos", "href", "url", *extract.fto_index_fields(F.col("href")))


def index_candidates(pages: DataFrame, stages: DataFrame, every_fetch: bool = False) -> DataFrame:
    """Every order link reached from a report link at a stage, before validation.

    List pages are read at their current fetch, or at every distinct fetch
    when ``every_fetch`` (for histories over time).
    """
    reports = block_links(pages, stages).select("stage", "run_order", F.col("href").alias("list_url"))
    if every_fetch:
        fetches = distinct_fetches(pages.where(is_list(F.col("url"))), LINK_COLUMNS)
        parsed = parse_pages(fetches, rows=False, links=True)
    else:
        parsed = current_list_pages(pages)
    lists = parsed.select(
        "page_id", F.col("url").alias("list_url"), F.col("fetched_at").alias("list_fetched_at"), "doc")
    orders = order_links(lists, carry=("list_url", "list_fetched_at"))
    return reports.join(orders, "list_url")


def stage_index(pages: DataFrame, stages: DataFrame, every_fetch: bool = False) -> DataFrame:
    """Index rows with their validation reason (NULL when kept)."""
    return validate.validate_fto_index(index_candidates(pages, stages, every_fetch))


def kept_index(pages: DataFrame, stages: DataFrame, every_fetch: bool = False) -> DataFrame:
    return stage_index(pages, stages, every_fetch).where(F.col("reason").isNull())


def stage_transitions(index: DataFrame) -> DataFrame:
    """Per order, each change of the stage it is listed at, over list fetches.

    Every list fetch naming an order is one observation of its stage (the
    highest run_order when one page lists it at several stages, as for the
    current stage). Observations are ordered by (list fetched_at, page_id);
    a new version starts where the stage differs from the previous
    observation's, and carries the previous version's stage and start, so
    ``seen_from - prev_seen_from`` is the time spent at ``prev_stage``.
    Neighbours are found by range, so an order named on very many fetches
    is not one task's sort.
    """
    obs = index.groupBy("fto_no", "page_id", "list_fetched_at").agg(
        F.max_by("stage", F.struct("run_order", "stage")).alias("stage"))
    marked = previous_in_order(obs, ["fto_no"], ["list_fetched_at", "page_id"], ["stage"])
    starts = marked.where(~F.col("prev_found") | ~F.col("stage").eqNullSafe(F.col("prev_stage")))
    starts = starts.select("fto_no", "list_fetched_at", "page_id", "stage")
    linked = previous_in_order(starts, ["fto_no"], ["list_fetched_at", "page_id"], ["stage", "list_fetched_at"])
    return linked.select("fto_no", "stage", F.col("list_fetched_at").alias("seen_from"), "page_id",
                         "prev_stage", F.col("prev_list_fetched_at").alias("prev_seen_from"))


# ---------------------------------------------------------------------------
# Jobs over a folder of stored tables
# ---------------------------------------------------------------------------

def filter_block_links_job(spark, root) -> DataFrame:
    links = block_links(read_pages(spark, root), stages_table(spark, root))
    return links.select("page_id", "pos", "stage", "href")


def filter_district_links_job(spark, root, district: str = DEFAULT_DISTRICT) -> DataFrame:
    links = district_links(read_pages(spark, root), stages_table(spark, root), district)
    return links.select("page_id", "pos", "stage", "href")


def filter_fto_links_job(spark, root, base: str = extract.PORTAL_BASE) -> DataFrame:
    """All anchors of list pages made absolute by concatenation, kept if they carry fto_no."""
    links = page_links(read_pages(spark, root), is_list)
    url = F.concat(F.lit(base), F.col("href"))
    return links.select("page_id", "pos", url.alias("url")).where(F.col("url").contains("fto_no"))


def extract_fto_index_job(spark, root) -> DataFrame:
    links = order_links(current_list_pages(read_pages(spark, root)))
    return links.select("page_id", "pos", "href", "fto_no", "state_code", "district_code",
                        "block_code", "transact_date", "ok")


def empty_stages(index: DataFrame, stages: DataFrame) -> DataFrame:
    """Stages at which no order was found."""
    return stages.join(index.select("stage").distinct(), "stage", "left_anti").select("stage", "run_order")


def stage_discovery_job(spark, root) -> DataFrame:
    """Stage index: every order listed at each approval stage (kept rows).

    One parse serves all outputs: the kept rows as one CSV dataset per stage,
    the rejected links with their reason, and the stages without orders.
    """
    from payledger.plans.ledger_load import store_root

    catalogue, target = stages_table(spark, root), store_root(spark, root)
    checked = store.checkpoint(stage_index(read_pages(spark, root), catalogue))
    kept = checked.where(F.col("reason").isNull())
    # The catalogue is a fixed list of approval stages; each has its own dataset.
    names = [r.stage for r in catalogue.select("stage").collect()]
    write_stage_csv(spark, kept, f"{target}/stage_csv", names, f"{target}/stage_index_staging")
    store.write_version(checked.where(F.col("reason").isNotNull()).select("stage", "url", "fto_no", "reason"), f"{target}/stage_rejects")
    store.write_version(empty_stages(kept, catalogue), f"{target}/empty_stages")
    return kept.select(*INDEX_COLUMNS)


def validate_fto_index_job(spark, root) -> DataFrame:
    idx = stage_index(read_pages(spark, root), stages_table(spark, root))
    return idx.select("stage", "url", "fto_no", "reason")


def find_empty_stages_job(spark, root) -> DataFrame:
    stages = stages_table(spark, root)
    return empty_stages(kept_index(read_pages(spark, root), stages), stages)


def current_stages(index: DataFrame) -> DataFrame:
    """Each listed order's stage on its most recently fetched list page, and how many stages list it."""
    return index.groupBy("fto_no").agg(
        F.max_by("stage", F.struct("list_fetched_at", "page_id", "run_order")).alias("stage"),
        F.count_distinct("stage").alias("stages"))


def fto_current_stage_job(spark, root) -> DataFrame:
    return current_stages(kept_index(read_pages(spark, root), stages_table(spark, root)))


def stage_transitions_job(spark, root) -> DataFrame:
    """Stage changes of every listed order across all stored list-page fetches."""
    return stage_transitions(kept_index(read_pages(spark, root), stages_table(spark, root), every_fetch=True))


def report_vs_list_counts_job(spark, root) -> DataFrame:
    """Report cell counts against the distinct orders on the linked list page."""
    pages = read_pages(spark, root)
    links = block_links(pages, stages_table(spark, root))
    links = links.where(F.regexp_extract("href", r"typ=([^&]*)", 1) == F.col("stage"))
    lists = current_list_pages(pages).withColumnRenamed("url", "list_url")
    listed = (order_links(lists, carry=("list_url",))
              .groupBy(F.col("list_url").alias("href")).agg(F.count_distinct("fto_no").alias("listed")))
    present = pages.where(is_list(F.col("url"))).select(F.col("url").alias("href"), F.lit(True).alias("_present")).distinct()
    out = links.join(present, "href", "left").join(listed, "href", "left")
    stated = extract_int(F.col("text"))
    listed_col = F.when(F.col("_present"), F.coalesce("listed", F.lit(0))).cast("long")
    return out.select("page_id", "pos", "stage", stated.alias("stated"), listed_col.alias("listed"),
                      (stated == listed_col).alias("matches"))


def extract_int(c):
    from payledger.functions.text import strip
    return F.regexp_replace(strip(c), ",", "").try_cast("int")


def write_stage_csv(spark: SparkSession, index: DataFrame, path: str, stages, staging: str) -> DataFrame:
    """Write the stage index as one CSV dataset per stage and read the folder back.

    Only the given stages are replaced; a given stage without rows is
    cleared; other stages keep their earlier files.
    """
    from pyspark.sql import types as T

    from payledger.sinks import csv as csv_sink

    rows = index.select("stage", "fto_no", "url")
    csv_sink.write_partitioned_versions(rows, path, "stage", stages, staging)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("stage", "fto_no", "url")])
    return csv_sink.read_partitioned_versions(spark, path, "stage", schema)


def write_stage_csv_job(spark, root, stages=None) -> DataFrame:
    """Write every stage's index (or the given stages) as CSV; return what reads back."""
    from payledger.plans.ledger_load import store_root

    catalogue = stages_table(spark, root)
    if stages is None:
        # The stage catalogue is a fixed list of approval stages; its names
        # drive one write each.
        stages = [r.stage for r in catalogue.select("stage").collect()]
    index = kept_index(read_pages(spark, root), catalogue)
    base = store_root(spark, root)
    return write_stage_csv(spark, index, f"{base}/stage_csv", stages, f"{base}/stage_index_staging")
