"""Join routes to keys, for dimensions supplied from outside.

The model normally computes keys in place, since every key is a function of
its label.  When dimension tables come from elsewhere (keys issued by
elsewhere, curated labels), rows are matched to them by joins instead:
labels to keys, exploded items to trials and dimensions, raw labels through a
mapping, intervention items through their category.  Dimensions are joined
as they are; Spark picks broadcast or shuffle joins from their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.functions.lists import item_category


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select, by name, the columns of a target layout and cast them to its types."""
    fields = [part.strip().split(" ", 1) for part in ddl.split(",")]
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])


def lookup_keys(rows: DataFrame, study_type: DataFrame, phase: DataFrame) -> DataFrame:
    """Add study_type_id and phase_id by label; a NULL or unknown label gives a NULL key."""
    with_type = rows.join(study_type, rows["study_type"] == study_type["study_type_name"], "left").drop(
        "study_type_name"
    )
    with_phase = with_type.join(phase, with_type["phases"] == phase["phase_name"], "left").drop("phase_name")
    return with_phase


def resolve_links(items: DataFrame, trial: DataFrame, dim: DataFrame, item_col: str, name_col: str, id_col: str) -> DataFrame:
    """(trial_id, dimension id) of exploded items; items without trial or dimension row drop out."""
    with_trial = items.join(trial.select("trial_id", "nct_number"), "nct_number")
    linked = with_trial.join(dim, with_trial[item_col] == dim[name_col])
    return linked.select("trial_id", id_col).distinct()


def resolve_via_map(
    items: DataFrame, trial: DataFrame, mapping: DataFrame, dim: DataFrame
) -> DataFrame:
    """(trial_id, condition_id): raw condition items through the condition map to the dimension."""
    with_trial = items.join(trial.select("trial_id", "nct_number"), "nct_number")
    mapped = with_trial.join(mapping, "source_condition")
    linked = mapped.join(dim, mapped["condition"] == dim["condition_name"])
    return linked.select("trial_id", "condition_id").distinct()


def resolve_by_category(items: DataFrame, trial: DataFrame, dim: DataFrame) -> DataFrame:
    """(trial_id, intervention_id): intervention items matched on their category."""
    with_trial = items.join(trial.select("trial_id", "nct_number"), "nct_number")
    with_category = with_trial.withColumn("_category", item_category("item"))
    linked = with_category.join(dim, with_category["_category"] == dim["intervention_name"])
    return linked.select("trial_id", "intervention_id").distinct()


def label_trials_by_join(latest: DataFrame, study_type: DataFrame, phase: DataFrame) -> DataFrame:
    """Current trials with names looked up from their keys; trials without labels kept."""
    named = latest.join(study_type, "study_type_id", "left").join(phase, "phase_id", "left")
    return named.select("trial_id", "nct_number", "study_type_name", "phase_name")
