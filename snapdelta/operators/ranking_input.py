"""Playlist rankings from the hand-made ranking input, with audit and quiz lookups.

The input is small and ordered: every result keeps the input order
(``source_order``) as its tie-break so rankings are stable however the rows
are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.operators.joins import top_n_per_group

D = r"\p{Nd}"
YMD = rf"^({D}{{4}})[-/]({D}{{1,2}})[-/]({D}{{1,2}})$"
COMPACT = rf"^({D}{{4}})({D}{{2}})({D}{{2}})$"
YEAR_LAST = rf"^({D}{{1,2}})[-/]({D}{{1,2}})[-/]({D}{{4}})$"
ISO = rf"^{D}{{4}}-{D}{{2}}-{D}{{2}}$"


def date_parts(text: Column, slash_order: str = "MDY") -> Column:
    """(year, month, day) strings of a publish date, or NULL when it does not parse.

    Accepts Y-M-D or Y/M/D, YYYYMMDD, and year-last dates read as month/day
    (``MDY``) or day/month (``DMY``).  Month and day are zero-padded; there is
    no calendar check.
    """
    s = F.trim(text)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    a, b = (1, 2) if slash_order == "MDY" else (2, 1)
    year = (F.when(s.rlike(YMD), part(YMD, 1)).when(s.rlike(COMPACT), part(COMPACT, 1))
            .when(s.rlike(YEAR_LAST), part(YEAR_LAST, 3)))
    month = (F.when(s.rlike(YMD), part(YMD, 2)).when(s.rlike(COMPACT), part(COMPACT, 2))
             .when(s.rlike(YEAR_LAST), part(YEAR_LAST, a)))
    day = (F.when(s.rlike(YMD), part(YMD, 3)).when(s.rlike(COMPACT), part(COMPACT, 3))
           .when(s.rlike(YEAR_LAST), part(YEAR_LAST, b)))
    return F.when(year.isNotNull(), F.struct(year.alias("year"), F.lpad(month, 2, "0").alias("month"),
                                             F.lpad(day, 2, "0").alias("day")))


def normalize_publish_dates(rows: DataFrame, slash_order: str = "MDY") -> DataFrame:
    """Year, month and day parts of each row's publish date, and the display title."""
    p = date_parts(F.col("publish_date"), slash_order)
    suffix = F.concat(F.lit("（"), p["year"], F.lit("."), p["month"], F.lit("."), p["day"], F.lit("）"))
    return rows.select(
        "source_order", p["year"].alias("year"), p["month"].alias("month"), p["day"].alias("day"),
        F.trim("publish_date").rlike(ISO).alias("iso_form"),
        F.when(p.isNotNull(), F.concat(F.col("title"), suffix)).otherwise(F.col("title")).alias("display_title"))


def format_ymd(text: Column) -> Column:
    """Trimmed text shown as YYYY/MM/DD when exactly 8 digits, else unchanged."""
    s = F.trim(text)
    return F.when(s.rlike(rf"^{D}{{8}}$"), F.concat_ws("/", F.substring(s, 1, 4), F.substring(s, 5, 2),
                                                       F.substring(s, 7, 2))).otherwise(s)


def playlist_eligibility(rows: DataFrame, allow_list: Sequence[str] | None = None, min_pool: int = 10,
                         include_empty: bool = False) -> DataFrame:
    """Per playlist name: first input position, distinct videos and a verdict.

    Verdicts in order: ``not_allowed`` (allow-list given and lacking the
    name), ``too_small`` (fewer than ``min_pool`` videos), else ``eligible``.
    """
    src = rows if include_empty else rows.where(F.col("playlist_name") != "")
    g = src.groupBy("playlist_name").agg(F.min("source_order").alias("first_order"),
                                         F.count_distinct("videoid").alias("pool"))
    verdict = F.when(F.col("pool") < min_pool, F.lit("too_small")).otherwise(F.lit("eligible"))
    if allow_list is not None:
        allowed = F.array(*[F.lit(x) for x in allow_list]).cast("array<string>")
        verdict = F.when(~F.array_contains(allowed, F.col("playlist_name")), F.lit("not_allowed")).otherwise(verdict)
    ranked = top_n_per_group(g, [], [F.col("first_order").asc(), F.col("playlist_name").asc()], None, "playlist_no")
    return ranked.select("playlist_name", F.col("playlist_no").cast("int"), "first_order", "pool",
                         verdict.alias("verdict"))


def require_eligible(eligibility: DataFrame) -> None:
    """Fail when no playlist is eligible."""
    if eligibility.where(F.col("verdict") == "eligible").isEmpty():
        raise ValueError("no playlist of the ranking input is eligible")


def playlist_pools(rows: DataFrame) -> DataFrame:
    """Each playlist's rows with only the first row (by input order) of each video."""
    first = top_n_per_group(rows, ["playlist_name", "videoid"], [F.col("source_order").asc()], 1, "_k")
    return first.drop("_k")


def eligible_pools(rows: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Pool rows of eligible playlists, with ``playlist_no``."""
    el = eligibility.where(F.col("verdict") == "eligible").select("playlist_name", "playlist_no")
    return playlist_pools(rows).join(el, ["playlist_name"])


def playlist_metadata(rows: DataFrame, eligibility: DataFrame, shown_max: int = 10) -> DataFrame:
    """Header facts per eligible playlist: pool, publish-month span, period dates, rows shown."""
    pools = eligible_pools(rows, eligibility)
    p = date_parts(F.col("publish_date"))
    ym = F.when(p.isNotNull(), F.concat(p["year"], F.lit("."), p["month"]))
    g = pools.groupBy("playlist_name").agg(
        F.count("*").alias("pool"), F.min(ym).alias("pub_from"), F.max(ym).alias("pub_to"),
        F.min(F.struct("source_order", "from_view_date", "to_view_date")).alias("f"))
    return g.select("playlist_name", "pool", F.coalesce("pub_from", F.lit("")).alias("pub_from"),
                    F.coalesce("pub_to", F.lit("")).alias("pub_to"),
                    format_ymd(F.col("f.from_view_date")).alias("from_date"),
                    format_ymd(F.col("f.to_view_date")).alias("to_date"),
                    F.least(F.col("pool"), F.lit(shown_max)).cast("bigint").alias("shown"))


def playlist_top(rows: DataFrame, eligibility: DataFrame, top_n: int = 10) -> DataFrame:
    """Per eligible playlist, the videos with the largest view difference; ties keep input order."""
    pools = eligible_pools(rows, eligibility)
    top = top_n_per_group(pools, ["playlist_name"], [F.col("view_diff").desc(), F.col("source_order").asc()],
                          top_n, "rank")
    titles = normalize_publish_dates(top.select("source_order", "title", "publish_date")).select(
        "source_order", "display_title")
    return top.join(titles, "source_order", "inner").select(
        "playlist_name", "playlist_no", "rank", "source_order", "videoid", "title", "display_title", "publish_date",
        "view_diff", "thumbnail_url")


def format_views(n: Column) -> Column:
    """'約6.9万回' from 10,000 up (one decimal of n / 10000), else '約1,234回'."""
    man = F.regexp_replace(F.format_number(n / F.lit(10000.0), 1), ",", "")
    return F.when(n >= 10000, F.concat(F.lit("約"), man, F.lit("万回"))).otherwise(
        F.concat(F.lit("約"), F.format_number(n, 0), F.lit("回")))


def years_before(publish: Column, to_date: Column) -> Column:
    """'N年以上前': whole 365.25-day years from the publish date to ``to_date`` (YYYY/M/D)."""
    m = rf"^({D}{{4}})/({D}{{1,2}})/({D}{{1,2}})"
    end = F.when(to_date.rlike(m), F.try_to_date(F.concat_ws("-", F.regexp_extract(to_date, m, 1),
                                                              F.lpad(F.regexp_extract(to_date, m, 2), 2, "0"),
                                                              F.lpad(F.regexp_extract(to_date, m, 3), 2, "0")),
                                                 "yyyy-MM-dd"))
    start = F.try_to_date(F.concat_ws("-", publish["year"], publish["month"], publish["day"]), "yyyy-MM-dd")
    years = F.floor(F.datediff(end, start) / F.lit(365.25))
    return F.when(end.isNotNull() & start.isNotNull(), F.concat(years.cast("string"), F.lit("年以上前"))) \
        .otherwise(F.lit(""))


def rank_slot_lookup(eligibility: DataFrame, top: DataFrame, meta: DataFrame,
                     ranks: Sequence[int] = (1, 2, 4, 9), masked: Sequence[int] = (2, 4, 9)) -> DataFrame:
    """Resolve quiz slots: each playlist x requested rank, its video facts or why it fails."""
    req = eligibility.select("playlist_name", "verdict",
                             F.explode(F.array(*[F.lit(r) for r in ranks])).alias("rank"))
    t = top.select("playlist_name", "rank", "videoid", "title", "publish_date", "view_diff")
    m = meta.select("playlist_name", "pool", "from_date", "to_date")
    j = req.join(t, ["playlist_name", "rank"], "left").join(m, "playlist_name", "left")
    is_masked = F.col("rank").isin(*masked)
    status = (F.when(F.col("verdict") != "eligible", F.lit("ineligible"))
              .when(F.col("videoid").isNull(), F.lit("absent"))
              .when(~is_masked, F.lit("not_masked")).otherwise(F.lit("ok")))
    resolved = F.col("status").isin("ok", "not_masked")
    p = date_parts(F.col("publish_date"))
    pub = F.when(p.isNotNull(), F.concat_ws(".", p["year"], p["month"], p["day"])).otherwise(F.lit(""))

    def r(c: Column) -> Column:
        return F.when(resolved, c)

    return j.withColumn("status", status).select(
        "playlist_name", F.col("rank").cast("int"), "status", r(F.col("videoid")).alias("videoid"),
        r(F.col("title")).alias("title"), r(pub).alias("pub"), r(format_views(F.col("view_diff"))).alias("views"),
        r(years_before(p, F.col("to_date"))).alias("age"), r(F.col("pool")).alias("pool"),
        r(F.col("from_date")).alias("from_date"), r(F.col("to_date")).alias("to_date"))


def ranked_video_index(top: DataFrame) -> DataFrame:
    """Distinct videos across all rankings, at first appearance by playlist order then rank."""
    first = top.groupBy("videoid").agg(F.min(F.struct("playlist_no", "rank", "title", "playlist_name")).alias("f"))
    ranked = top_n_per_group(first, [], [F.col("f.playlist_no").asc(), F.col("f.rank").asc()], None, "appear_no")
    return ranked.select("videoid", F.col("appear_no").cast("int"), F.col("f.title").alias("title"),
                         F.col("f.playlist_name").alias("playlist_name"), F.col("f.rank").cast("int").alias("rank"))


def ranking_input_audit(rows: DataFrame, first_k: int = 3) -> DataFrame:
    """Findings about the input: bad and non-ISO dates, duplicate ids, mixed periods.

    Each check yields one row when it finds something, with the count and the
    first offending values by input order.
    """
    t = rows.select("source_order", *[F.trim(c).alias(c) for c in
                                      ["publish_date", "videoid", "playlist_name", "from_view_date", "to_view_date"]])
    parsed = date_parts(F.col("publish_date")).isNotNull()

    def offending(rows: DataFrame, check: str, scope: Column, value: str) -> DataFrame:
        return rows.select(F.lit(check).alias("check"), scope.alias("scope"), "source_order", F.col(value).alias("value"))

    named = t.where(F.col("playlist_name") != "")
    firsts = top_n_per_group(named, ["playlist_name", "videoid"], [F.col("source_order").asc()], None, "_occ")
    periods = named.groupBy("playlist_name", "from_view_date").agg(F.min("source_order").alias("source_order"))
    n_to = named.groupBy("playlist_name").agg((F.count_distinct("to_view_date") - 1).alias("more"))
    found = reduce(DataFrame.unionByName, [
        offending(t.where(~parsed), "unparseable_date", F.lit("all"), "publish_date"),
        offending(t.where(parsed & ~F.col("publish_date").rlike(ISO)), "non_iso_date", F.lit("all"), "publish_date"),
        offending(firsts.where(F.col("_occ") > 1), "duplicate_ids", F.col("playlist_name"), "videoid"),
        offending(periods, "mixed_period", F.col("playlist_name"), "from_view_date")])
    counts = found.groupBy("check", "scope").agg(F.count("*").alias("count"))
    mixed = (counts.where("check = 'mixed_period'").join(n_to.withColumnRenamed("playlist_name", "scope"), "scope")
             .select("check", "scope", (F.col("count") - 1 + F.col("more")).alias("count")))
    counts = counts.where("check != 'mixed_period'").unionByName(mixed).where(F.col("count") > 0)
    examples = (top_n_per_group(found, ["check", "scope"], [F.col("source_order").asc()], first_k, "_nth").groupBy("check", "scope")
                .agg(F.sort_array(F.collect_list(F.struct("source_order", "value"))).alias("firsts")))
    return counts.join(examples, ["check", "scope"]).select(
        "check", "scope", F.col("count").cast("bigint"), F.transform("firsts", lambda s: s["value"]).alias("examples"))
