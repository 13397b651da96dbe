"""The analytical report: counts, rankings, durations and timelines.

Inputs are model tables (``operators.model``) and current trial versions
(``operators.versions``).  Counts are aggregated by key before names are
joined, so the hot labels pass through map-side partial aggregation and the
name join sees one row per label.  Rankings use ``orderBy(...).limit(k)``,
which Spark runs as a per-partition top-k merged at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.functions.dates import parse_registry_date
from trialhouse.functions.keys import text_key
from trialhouse.functions.lists import item_country, list_items
from trialhouse.functions.numbers import first_number
from trialhouse.operators.model import explode_list
from trialhouse.sources.storage import materialize

ALL = "All"
DEFAULT_BINS = 30
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def top_k(counts: DataFrame, name: str, count: str, k: int) -> DataFrame:
    """The k rows with the largest count, ties by name ascending, ranked 1..k."""
    top = counts.where(F.col(name).isNotNull()).orderBy(F.col(count).desc(), F.col(name).asc()).limit(k)
    # at most k rows reach this window
    rank = F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(name).asc()))
    return top.select(rank.alias("rank"), name, count)


def trials_per_label(bridge: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(name, trial_count): link rows per dimension id, named by the dimension."""
    counts = bridge.groupBy(id_col).agg(F.count(F.lit(1)).alias("trial_count"))
    return counts.join(dim, id_col).select(name_col, "trial_count")


def top_conditions(trial_condition: DataFrame, condition: DataFrame, k: int = 10) -> DataFrame:
    """Conditions studied by the most trials."""
    counts = trials_per_label(trial_condition, condition, "condition_id", "condition_name")
    return top_k(counts, "condition_name", "trial_count", k)


def top_countries(trial_country: DataFrame, country: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the most trials (a trial counts once per country)."""
    counts = trials_per_label(trial_country, country, "country_id", "country_name")
    return top_k(counts, "country_name", "trial_count", k)


def completed_trial_ids(latest: DataFrame) -> DataFrame:
    """trial_id of every current version that has a completion date."""
    return latest.where(F.col("completed_at").isNotNull()).select("trial_id")


def top_completed_interventions(
    trial_intervention: DataFrame, latest: DataFrame, intervention: DataFrame, k: int = 10
) -> DataFrame:
    """Intervention categories with the most completed trials."""
    completed = trial_intervention.join(completed_trial_ids(latest), "trial_id", "left_semi")
    counts = trials_per_label(completed, intervention, "intervention_id", "intervention_name")
    return top_k(counts, "intervention_name", "trial_count", k)


def completion_rate_by_intervention(
    trial_intervention: DataFrame, latest: DataFrame, intervention: DataFrame
) -> DataFrame:
    """Share of each category's trials whose current version has a completion date."""
    flags = latest.select("trial_id", F.col("completed_at").isNotNull().alias("_done"))
    linked = trial_intervention.join(flags, "trial_id")
    counts = linked.groupBy("intervention_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if("_done").alias("completed_trials"),
    )
    return counts.join(intervention, "intervention_id").select(
        "intervention_name",
        "trials",
        "completed_trials",
        (F.col("completed_trials") / F.col("trials")).cast("double").alias("completion_rate"),
    )


def total_trials(trial: DataFrame) -> DataFrame:
    """Number of distinct trial ids of the fact table."""
    return trial.agg(F.count_distinct("trial_id").alias("total_trials"))


def label_trials(latest_labelled: DataFrame) -> DataFrame:
    """Current trials with their study-type and phase names (NULL when unlabelled)."""
    return latest_labelled.select("trial_id", "nct_number", "study_type_name", "phase_name")


def filter_options(labelled: DataFrame) -> DataFrame:
    """Study types and phases in use, ranked within their kind in code-point order."""
    kinds = F.array(
        F.struct(F.lit("study_type").alias("option_kind"), F.col("study_type_name").alias("option_value")),
        F.struct(F.lit("phase").alias("option_kind"), F.col("phase_name").alias("option_value")),
    )
    options = labelled.select(F.inline(kinds)).where(F.col("option_value").isNotNull()).distinct()
    # one window partition per kind; each holds only the distinct labels of that kind
    position = F.row_number().over(Window.partitionBy("option_kind").orderBy("option_value"))
    return options.select("option_kind", "option_value", position.alias("position"))


def filter_trials(labelled: DataFrame, study_type: str | None = None, phase: str | None = None) -> DataFrame:
    """Keep trials whose names equal the chosen ones; ``None`` or 'All' keeps every trial."""
    kept = labelled
    if study_type not in (None, ALL):
        kept = kept.where(F.col("study_type_name") == F.lit(study_type))
    if phase not in (None, ALL):
        kept = kept.where(F.col("phase_name") == F.lit(phase))
    return kept


def require_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every given column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def trials_by_type_and_phase(labelled: DataFrame, study_type: str = ALL, phase: str = ALL) -> DataFrame:
    """Trial count per (study type, phase); NULL names left out; 'All' disables a filter."""
    kept = require_present(filter_trials(labelled, study_type, phase), ["study_type_name", "phase_name"])
    return kept.groupBy("study_type_name", "phase_name").agg(F.count(F.lit(1)).alias("trial_count"))


def trial_durations(latest: DataFrame) -> DataFrame:
    """Signed days from start to completion of current versions having both."""
    both = latest.where(F.col("started_at").isNotNull() & F.col("completed_at").isNotNull())
    return both.select(
        "trial_id", "nct_number", F.datediff("completed_at", "started_at").alias("duration_days")
    )


def duration_histogram(spark: SparkSession, durations: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Counts of durations in ``bins`` equal-width bins between min and max.

    The input is evaluated once, into trials per duration; bounds and bins
    both come from that small table, so they always agree.  The bins use exact
    integer arithmetic.  Empty bins count zero; no durations give no rows.
    """
    durations = materialize(durations.groupBy("duration_days").agg(F.count(F.lit(1)).alias("trials")))
    lo, hi = durations.agg(F.min("duration_days"), F.max("duration_days")).first()
    schema = "bin int, lo_days int, hi_days int, trial_count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if hi == lo:
        bin_expr = F.lit(bins // 2)
    else:
        bin_expr = F.least(
            F.expr(f"((duration_days - ({lo})) * {bins}) div ({hi - lo})"), F.lit(bins - 1)
        )
    counts = durations.groupBy(bin_expr.cast("int").alias("bin")).agg(F.sum("trials").alias("trial_count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        F.lit(lo).cast("int").alias("lo_days"),
        F.lit(hi).cast("int").alias("hi_days"),
        F.coalesce("trial_count", F.lit(0)).cast("bigint").alias("trial_count"),
    )


def approx_duration_quantiles(spark: SparkSession, durations: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of durations; each is one of the input values.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error below
    n / 10,000, far inside one percent.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    row = durations.agg(F.percentile_approx("duration_days", qs, 10000).alias("v"))
    pairs = row.where(F.col("v").isNotNull()).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("approx_days")))
    )
    return pairs.select(F.col("q").cast("double"), F.col("approx_days").cast("int"))


def duration_by_start_year(latest: DataFrame) -> DataFrame:
    """Duration statistics of current trials per start year."""
    both = latest.where(F.col("started_at").isNotNull() & F.col("completed_at").isNotNull())
    d = F.datediff("completed_at", "started_at")
    return both.groupBy(F.year("started_at").alias("start_year")).agg(
        F.count(F.lit(1)).alias("trials"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        F.avg(d).cast("double").alias("mean_days"),
        F.count_if(d < 0).alias("negative_trials"),
    )


def trials_started_per_month(latest_labelled: DataFrame) -> DataFrame:
    """Current trials per start month and study type (NULL type its own group)."""
    started = latest_labelled.where(F.col("started_at").isNotNull())
    return started.groupBy(
        F.trunc("started_at", "month").alias("start_month"), "study_type_name"
    ).agg(F.count(F.lit(1)).alias("trials"))


def timeline_violations(latest: DataFrame) -> DataFrame:
    """Current trials whose completion does not come after their start."""
    bad = latest.where(
        F.col("started_at").isNotNull()
        & F.col("completed_at").isNotNull()
        & (F.col("started_at") >= F.col("completed_at"))
    )
    return bad.select(
        "trial_id",
        "nct_number",
        "started_at",
        "completed_at",
        F.datediff("started_at", "completed_at").alias("gap_days"),
    )


def phases_in_order(phase: DataFrame) -> DataFrame:
    """Phase labels ranked by their first number as text, labels without one last.

    The phase dimension holds one row per distinct phase label, a small
    vocabulary, so a single ordered window over it is cheap.
    """
    number = first_number("phase_name")
    numbered = phase.select("phase_name", number.alias("phase_number"))
    order = Window.orderBy(F.col("phase_number").asc_nulls_last(), F.col("phase_name").asc())
    return numbered.select("phase_name", "phase_number", F.row_number().over(order).alias("sort_rank"))


def approx_trials_per_country(clean: DataFrame, lg_config: int = 14) -> DataFrame:
    """Estimated distinct trials per country, straight from the site items.

    A HyperLogLog sketch per country is merged map-side, so the hot
    countries shuffle one sketch per partition instead of their trial ids.
    With 2**14 registers the estimate stays within a few percent, and small
    countries are counted almost exactly.
    """
    items = explode_list(clean.where(F.col("nct_number").isNotNull()), "locations")
    sites = items.select(item_country("item").alias("country_name"), text_key("nct_number").alias("trial_id"))
    sites = sites.where(F.col("country_name").isNotNull())
    return sites.groupBy("country_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trial_id", lg_config)).cast("double").alias("approx_trials")
    )


def co_occurrence(left_pairs: DataFrame, right_pairs: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Distinct trials per (left, right) value pair, from two sets of distinct (trial_id, value) pairs.

    Trials are first grouped by their whole set of left values, and right
    values are counted per (left set, right value).  Only then is each set
    expanded into its values.  Trials sharing a set -- above all the many
    single-country trials -- collapse into one count before any pair is
    formed, so no trial's pairs are ever listed one by one.
    """
    sets = left_pairs.groupBy("trial_id").agg(F.array_sort(F.collect_set(left)).alias("_set"))
    per_set = (
        right_pairs.select("trial_id", right)
        .join(sets, "trial_id")
        .groupBy("_set", right)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = per_set.select(F.explode("_set").alias(left), right, "_n")
    return pairs.groupBy(left, right).agg(F.sum("_n").cast("bigint").alias(out))


def country_condition_matrix(
    trial_country: DataFrame, trial_condition: DataFrame, country: DataFrame, condition: DataFrame
) -> DataFrame:
    """Distinct trials per (country, condition) from link tables, named by their dimensions."""
    counts = co_occurrence(trial_country, trial_condition, "country_id", "condition_id", "trials")
    named = counts.join(country, "country_id").join(condition, "condition_id")
    return named.where(F.col("country_name").isNotNull() & F.col("condition_name").isNotNull()).select(
        "country_name", "condition_name", "trials"
    )


def trial_label_pairs(clean: DataFrame, list_column: str, label, name: str) -> DataFrame:
    """Distinct (trial_id, label) of a list column's items; NULL labels dropped."""
    items = explode_list(clean.where(F.col("nct_number").isNotNull()), list_column)
    pairs = items.select(text_key("nct_number").alias("trial_id"), label(F.col("item")).alias(name))
    return pairs.where(F.col(name).isNotNull()).distinct()


# --- single-scan routes -------------------------------------------------------
#
# Keys are functions of labels, so link rows per dimension id equal distinct
# trials per label.  Counting by label straight from the export items needs one
# scan and no join to a dimension; tests check it against the model route.


def trials_per_item_label(clean: DataFrame, list_column: str, label, name: str) -> DataFrame:
    """(name, trial_count): distinct trials per label of a list column's items."""
    pairs = trial_label_pairs(clean, list_column, label, name)
    return pairs.groupBy(name).agg(F.count(F.lit(1)).alias("trial_count"))


def lead_sponsor(col: str = "sponsor_collaborators"):
    """The first name of a sponsor list (the lead sponsor), spaces stripped."""
    return F.element_at(list_items(col), 1)


def top_lead_sponsors(latest_with_sponsors: DataFrame, k: int = 10) -> DataFrame:
    """Lead sponsors with the most current trials.

    One institute can sponsor a large share of all trials; the count per
    sponsor is combined map-side, so that sponsor costs one partial count per
    partition, not a hot shuffle partition.
    """
    named = latest_with_sponsors.select(lead_sponsor().alias("sponsor_name")).where(
        F.col("sponsor_name").isNotNull() & (F.col("sponsor_name") != "")
    )
    counts = named.groupBy("sponsor_name").agg(F.count(F.lit(1)).alias("trial_count"))
    return top_k(counts, "sponsor_name", "trial_count", k)


def enrollment_by_phase(latest_labelled: DataFrame) -> DataFrame:
    """Planned participants of current trials per study type and phase (NULL names kept as groups).

    The median is exact: Spark keeps a count per distinct enrollment value,
    and distinct enrollments are few even when one phase holds most trials.
    """
    e = F.col("enrollment")
    return latest_labelled.groupBy("study_type_name", "phase_name").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count(e).alias("trials_with_enrollment"),
        F.sum(e).cast("bigint").alias("total_enrollment"),
        F.avg(e).cast("double").alias("mean_enrollment"),
        F.median(e).cast("double").alias("median_enrollment"),
    )


def site_count_distribution(clean: DataFrame) -> DataFrame:
    """How many trials list so many sites in so many countries: site_count, country_count, trials.

    Each trial counts once, by its newest version; of records tied as versions the one with the most sites
    counts, then with the most countries. Repeated addresses are different sites, empty ones none.
    """
    sites = F.filter(list_items("locations"), lambda item: item != "")
    listed = clean.where(F.col("nct_number").isNotNull()).select(
        "nct_number", parse_registry_date("last_update_posted").alias("updated"), "landed_at", "file_id",
        F.coalesce(F.size(sites), F.lit(0)).alias("site_count"),
        F.coalesce(F.size(F.array_distinct(F.transform(sites, item_country))), F.lit(0)).alias("country_count"),
    )
    newest = listed.groupBy("nct_number").agg(F.max(F.struct("updated", "landed_at", "file_id", "site_count", "country_count")).alias("newest"))
    return newest.groupBy("newest.site_count", "newest.country_count").agg(F.count(F.lit(1)).alias("trials"))
