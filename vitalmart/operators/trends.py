"""Series over users and patients: daily totals under corrections, baselines, trends and correlations.

One account may hold a large part of all rows.  Series are therefore cut into slices of time that are worked on
separately, and everything else is a sum that combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalmart.operators.ordering import spread_series

# Sums of energy are exact, so taking back what was added leaves nothing behind.
EXACT = "decimal(38,12)"
BASELINE_DAYS = 30


def day_changes(sleeps: DataFrame, workouts: DataFrame) -> DataFrame:
    """What each batch adds to and takes from each user's days.

    Inputs are valid typed arrivals.  Per record and batch the last arrival counts.  It takes back what the record's
    previous version gave to its old user and day, and gives its own measures to the new ones.
    """
    asleep = [F.coalesce(F.col(f"sleep_stage_total_{s}_time_milli"), F.lit(0)) for s in ("light_sleep", "slow_wave_sleep", "rem_sleep")]
    any_asleep = F.coalesce(*[F.col(f"sleep_stage_total_{s}_time_milli") for s in ("light_sleep", "slow_wave_sleep", "rem_sleep")]).isNotNull()
    measures = {
        "sleeps": F.when(any_asleep, sum(asleep[1:], asleep[0])).cast(EXACT),
        "workouts": F.col("workout_kilojoule").cast(EXACT),
    }
    parts = []
    for kind, rows in (("sleeps", sleeps), ("workouts", workouts)):
        held = F.struct("user_id", F.to_date("start").alias("day"), measures[kind].alias("amount"))
        last = rows.groupBy("id", "batch_id").agg(F.max_by(held, "seq").alias("now"))
        before = F.lag("now").over(Window.partitionBy("id").orderBy("batch_id"))  # at most one row for each batch
        both = last.withColumn("was", before).select("batch_id", F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("was").alias("v")))).alias("c"))
        parts.append(both.select("batch_id", "c.sign", "c.v.*", F.lit(kind).alias("kind")))
    return parts[0].unionByName(parts[1]).filter("user_id is not null and day is not null")


def day_totals(changes: DataFrame) -> DataFrame:
    """Per user, day and batch that changed the day: its totals after that batch."""
    one = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    known = F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)
    sums = changes.groupBy("user_id", "day", "batch_id").agg(
        one("sleeps", F.col("sign")).alias("sleeps"), one("workouts", F.col("sign")).alias("workouts"),
        one("sleeps", known).alias("known_sleeps"), one("workouts", known).alias("known_workouts"),
        one("sleeps", F.col("sign") * F.col("amount")).alias("asleep"), one("workouts", F.col("sign") * F.col("amount")).alias("energy"))
    so_far = Window.partitionBy("user_id", "day").orderBy("batch_id")
    run = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("sleeps", "workouts", "known_sleeps", "known_workouts", "asleep", "energy")}
    return sums.select("user_id", "day", "batch_id", run["sleeps"].alias("sleeps"), run["workouts"].alias("workouts"),
                       F.when(run["known_sleeps"] > 0, run["asleep"]).cast("long").alias("asleep_milli"),
                       F.when(run["known_workouts"] > 0, run["energy"]).cast("double").alias("energy_kj"))


def latest_totals(history: DataFrame, batch: int | None = None) -> DataFrame:
    """The summary after ``batch`` (or after all): days without a sleep or workout left are gone."""
    rows = history if batch is None else history.filter(F.col("batch_id") <= batch)
    values = ["sleeps", "workouts", "asleep_milli", "energy_kj"]
    last = rows.groupBy("user_id", "day").agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select("user_id", "day", "v.*")
    return last.filter("sleeps > 0 or workouts > 0")


def baselines(vitals: DataFrame) -> DataFrame:
    """Each reading with the number and mean of the same user's readings of its type in the 30 days before it.

    Series are cut into slices of 30 days, and each reading also stands in the next slice, 30 days later.  The
    readings before a time ``t`` are then those of its own slice before ``t`` and the moved ones from ``t`` on.  Both
    are running sums from an end of the slice, so the work does not grow with the number of readings in 30 days.
    """
    width = BASELINE_DAYS * 86_400_000_000
    at = F.unix_micros("recorded_at")
    own = F.floor(at / width)
    rows = vitals.withColumn("_own", own).withColumn("_p", F.explode(F.array(
        F.struct(own.alias("slice"), at.alias("at")), F.struct((own + 1).alias("slice"), (at + width).alias("at")))))
    rows = rows.select("*", F.col("_p.slice").alias("_slice"), F.col("_p.at").alias("_at"))
    series = Window.partitionBy("internal_user_id", "type", "_slice")
    before = series.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    onward = series.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.when(F.col("_slice") == F.col("_own"), F.col("value_num"))
    moved = F.when(F.col("_slice") != F.col("_own"), F.col("value_num"))
    n = F.count(here).over(before) + F.count(moved).over(onward)
    total = F.coalesce(F.sum(here).over(before), F.lit(0.0)) + F.coalesce(F.sum(moved).over(onward), F.lit(0.0))
    return rows.select("*", n.alias("n_before"), total.alias("_total")).filter("_slice = _own").select(
        "raw_source_id", "type", "internal_user_id", "recorded_at", "value_num", "n_before",
        F.when(F.col("n_before") > 0, F.col("_total") / F.col("n_before")).alias("baseline_mean"))


def shared_emails(identities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs of a wearable and a lab identity with an equal email, trimmed and in lower case.

    A lab identity also has every email in the patient's contacts.  An email that many identities share gives
    each pair; Spark splits such a key over tasks when it joins.
    """
    normal = lambda email: F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    whoop = identities.filter("source_system = 'whoop'").select(
        F.col("internal_user_id").alias("whoop_internal_id"), F.col("source_user_id").alias("whoop_user_id"), normal(F.col("email")).alias("email"))
    quest = identities.filter("source_system = 'quest'").select(
        F.col("internal_user_id").alias("quest_internal_id"), F.col("source_user_id").alias("quest_user_id"), "email")
    later = quest.drop("email").join(contacts.select(F.col("patient_id").alias("quest_user_id"), "email"), "quest_user_id")
    emails = quest.unionByName(later).withColumn("email", normal(F.col("email"))).filter("email != ''").distinct()
    return whoop.join(emails, "email").select("whoop_internal_id", "quest_internal_id", "whoop_user_id", "quest_user_id", "email")


def result_changes(results: DataFrame) -> DataFrame:
    """Each lab result beside the one before it in its series (patient and code), by time and then id.

    Rows are sorted over all partitions, so a long series spreads over several.  The last result of a series in
    one partition is carried to its first result in the next.
    """
    values = ["raw_id", "value_num", "unit", "abnormal_flag"]
    rows = results.filter("patient_id is not null and code is not null and collected_at is not null").select(
        "patient_id", "code", "collected_at", *values)
    order = ["collected_at", "raw_id"]
    series = ["patient_id", "code"]
    rows = spread_series(rows, series, order)
    held = F.struct(*values)
    here = Window.partitionBy(*series, "_part").orderBy(*order)
    rows = rows.withColumn("_before", F.lag(held).over(here)).withColumn("_first", F.row_number().over(here) == 1)
    last = rows.groupBy(*series, "_part").agg(F.max_by(held, F.struct(*order)).alias("_last"))
    carried = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*series).orderBy("_part"))).filter("_carried is not null")
    rows = rows.join(carried.select(*series, "_part", "_carried"), [*series, "_part"], "left")
    was = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_before"))
    rows = rows.withColumn("_was", was)
    same_unit = F.col("unit").eqNullSafe(F.col("_was.unit"))
    return rows.select(
        *series, "raw_id", "collected_at", "value_num", F.col("_was.raw_id").alias("previous_raw_id"),
        F.when(same_unit, F.col("value_num") - F.col("_was.value_num")).alias("change"),
        F.when(F.col("_was").isNotNull(), ~F.col("abnormal_flag").eqNullSafe(F.col("_was.abnormal_flag"))).alias("flag_changed"))


def correlations(sleeps: DataFrame, recoveries: DataFrame, least: int = 3) -> DataFrame:
    """Per user and sleep measure with at least ``least`` pairs: their number and the correlation with the recovery score.

    All measures are summed up in one pass.  A measure or score that never changes has no correlation.
    """
    stages = [F.col(f"sleep_stage_total_{s}_time_milli") for s in ("light_sleep", "slow_wave_sleep", "rem_sleep")]
    measures = {"asleep_milli": sum(stages[1:], stages[0]).cast("double"), "efficiency_pct": F.col("sleep_efficiency_percentage"),
                "respiratory_rate": F.col("sleep_respiratory_rate")}
    pairs = recoveries.filter("user_id is not null and recovery_score_value is not null").select(
        "user_id", F.col("sleep_id").alias("id"), F.col("recovery_score_value").alias("score")).join(
        sleeps.select("id", *[m.alias(name) for name, m in measures.items()]), "id")
    sums = []
    for name in measures:
        m, score = F.col(name), F.when(F.col(name).isNotNull(), F.col("score"))
        varies = (F.min(m) < F.max(m)) & (F.min(score) < F.max(score))
        corr = F.try_divide(F.covar_pop(m, score), F.stddev_pop(m) * F.stddev_pop(score))
        sums.append(F.struct(F.lit(name).alias("measure"), F.count(m).alias("pairs"), F.when(
            varies, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)), 4)).alias("correlation")).alias(name))
    each = pairs.groupBy("user_id").agg(*sums)
    return each.select("user_id", F.explode(F.array(*measures)).alias("m")).select("user_id", "m.*").filter(F.col("pairs") >= least)
