"""Downtime as intervals on each machine's timeline. An event lasts until just before its end.

Intervals and readings are never paired by a range join. They are merged into one timeline and
swept in order, so the work grows with their sum and not with their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.functions.clock import (
    day_of,
    start_of_day,
    minutes_interval,
    minutes_between,
    period_start,
)
from orelens.functions.measures import (
    MACHINE_KEY,
    SENSORS,
    has_key,
    is_running,
    valid_or_null,
)
from orelens.functions.numbers import finite, null_to_false, percent
from orelens.operators.ordered import (
    Scan,
    group_sum,
    last_non_null_before,
    max_before,
    apply_per_group,
    row_position,
    running_max,
    running_min,
    running_sum,
)
from orelens.operators.skew import KeyBloomFilter
from orelens.scratch import materialize, materialize_to_parquet

EVENT_KEY = ("equipment_id", "start_ts", "end_ts")

_MAX_EXPLODED_HOURS = 7 * 24


def is_valid_interval() -> Column:
    """Whether an event names a machine and ends after it starts."""
    return F.col("equipment_id").isNotNull() & (F.col("end_ts") > F.col("start_ts"))


def split_at_midnight(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row per interval and day that it lasts on, with its bounds cut to that day."""
    return (
        intervals.filter(F.col(end) > F.col(start))
        .withColumn("day", F.explode(F.sequence(day_of(start), day_of(end))))
        .filter(start_of_day("day") < F.col(end))
        .withColumn("piece_start", F.greatest(start, start_of_day("day")))
        .withColumn("piece_end", F.least(end, start_of_day(F.date_add("day", 1))))
        .withColumn("piece_min", minutes_between("piece_start", "piece_end"))
    )


def filter_to_period_hours(
    readings: DataFrame, periods: DataFrame, start: str, end: str
) -> DataFrame:
    """The readings in any clock hour that one of their machine's periods touches."""
    hours = periods.withColumn("hour", period_start(start, 60)).select(
        "equipment_id",
        F.explode(F.sequence("hour", end, minutes_interval(60))).alias("hour"),
    )
    by_hour = readings.withColumn("hour", period_start("reading_ts", 60))
    return by_hour.join(hours, ["equipment_id", "hour"], "left_semi").drop("hour")


def downtime_split_at_midnight(events: DataFrame) -> DataFrame:
    """Each event cut into one piece per day; repeated and overlapping events stay as they are."""
    return split_at_midnight(events, "start_ts", "end_ts").select(
        "equipment_id",
        "reason",
        "start_ts",
        "day",
        "piece_start",
        "piece_end",
        "piece_min",
    )


def merge_outages(events: DataFrame) -> DataFrame:
    """Each machine's overlapping and touching events merged, so that no minute counts twice."""
    return apply_per_group(
        events.filter(is_valid_interval()).select(*EVENT_KEY),
        MACHINE_KEY,
        _merge_events,
    )


def equipment_reliability(events: DataFrame) -> DataFrame:
    """Mean and median repair time, mean time between outages, and availability per machine."""

    def summarize(intervals: DataFrame, scan: Scan) -> DataFrame:
        ranked = scan(
            _merge_events(intervals, scan),
            MACHINE_KEY,
            ["outage_min"],
            rank=row_position(),
            of=group_sum(F.lit(1)),
        )
        in_middle = F.abs(2 * F.col("rank") - F.col("of") - 1) <= 1
        # The gaps between outages add up to the whole span less the outages themselves.
        down = F.sum(F.col("outage_end") - F.col("outage_start"))
        up_min = minutes_between(F.min("outage_start") + down, F.max("outage_end"))
        return ranked.groupBy(*MACHINE_KEY).agg(
            F.count("*").alias("outages"),
            F.avg("outage_min").alias("mttr_min"),
            F.avg(F.when(in_middle, F.col("outage_min"))).alias("median_repair_min"),
            F.try_divide(up_min, F.count("*") - 1).alias("mtbf_min"),
        )

    figures = apply_per_group(
        events.filter(is_valid_interval()).select(*EVENT_KEY), MACHINE_KEY, summarize
    )
    cycle_min = F.col("mtbf_min") + F.col("mttr_min")
    return figures.withColumn("availability_pct", percent("mtbf_min", cycle_min))


def lost_production(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Minutes down per machine and day, valued at the machine's mean running throughput."""
    down = (
        split_at_midnight(merge_outages(events), "outage_start", "outage_end")
        .groupBy("day", "equipment_id")
        .agg(F.sum("piece_min").alias("down_min"))
    )
    normal = (
        readings.filter(is_running())
        .groupBy("equipment_id")
        .agg(F.avg(valid_or_null("throughput_tph")).alias("normal_tph"))
    )
    return down.join(normal, "equipment_id", "left").select(
        "day",
        "equipment_id",
        "down_min",
        "normal_tph",
        (F.col("down_min") / 60 * F.col("normal_tph")).alias("lost_tons"),
    )


def status_downtime_agreement(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Readings per machine and day, counted by status and by whether a logged event covers them."""

    def count_cases(timeline: DataFrame, scan: Scan) -> DataFrame:
        # Bounds have a null `running`, so they take effect before a reading at the same time.
        swept = scan(
            timeline, MACHINE_KEY, ["at", "running"], open_events=running_sum("change")
        )
        running = F.col("running")
        logged = null_to_false(F.col("open_events") > 0)
        return (
            swept.filter(running.isNotNull())
            .groupBy(day_of("at").alias("day"), "equipment_id")
            .agg(
                F.count_if(running & logged).alias("running_logged"),
                F.count_if(running & ~logged).alias("running_unlogged"),
                F.count_if(~running & logged).alias("stopped_logged"),
                F.count_if(~running & ~logged).alias("stopped_unlogged"),
            )
        )

    points = readings.filter(has_key()).select(
        "equipment_id",
        F.col("reading_ts").alias("at"),
        null_to_false(is_running()).alias("running"),
    )
    bounds = events.filter(is_valid_interval()).select(
        "equipment_id", _explode_event_bounds()
    )
    return apply_per_group(
        points.unionByName(bounds, allowMissingColumns=True), MACHINE_KEY, count_cases
    )


def running_during_downtime(running_times: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct event, the number, first and last of the distinct running times it covers."""

    def compare_bounds(timeline: DataFrame, scan: Scan) -> DataFrame:
        order = [F.col("at"), F.col("reading_ts")]
        forward = scan(
            timeline.distinct(),
            MACHINE_KEY,
            order,
            times_before=running_sum(F.col("reading_ts").isNotNull().cast("int")),
            last_before=running_max("reading_ts"),
        )
        reverse = [column.desc() for column in order]
        swept = scan(
            forward, MACHINE_KEY, reverse, first_from=running_min("reading_ts")
        )
        return (
            swept.filter(F.col("change").isNotNull())
            .groupBy(*EVENT_KEY)
            .agg(
                F.sum(-F.col("change") * F.col("times_before")).alias("running_times"),
                F.min("first_from").alias("first_running_ts"),
                F.max("last_before").alias("last_running_ts"),
            )
            .filter(F.col("running_times") > 0)
        )

    intervals = materialize(events.filter(is_valid_interval()).select(*EVENT_KEY))
    points = _prefilter_by_event_hours(running_times, intervals).withColumn(
        "at", F.col("reading_ts")
    )
    bounds = intervals.select(*EVENT_KEY, _explode_event_bounds())
    return apply_per_group(
        points.unionByName(bounds, allowMissingColumns=True),
        MACHINE_KEY,
        compare_bounds,
    )


def reading_before_downtime(
    events: DataFrame, readings: DataFrame, lookback_min: float = 60
) -> DataFrame:
    """Each stop with the machine's last running reading within the lookback before it, if any.

    Readings that share that time are averaged.
    """

    def look_back(timeline: DataFrame, scan: Scan) -> DataFrame:
        moments = timeline.groupBy("equipment_id", "at").agg(
            F.max("is_stop").alias("has_stop"),
            F.when(
                ~F.min("is_stop"),
                F.struct(
                    F.col("at").alias("reading_ts"),
                    *(F.avg(finite(sensor)).alias(sensor) for sensor in SENSORS),
                ),
            ).alias("reading"),
        )
        stops = scan(
            moments, MACHINE_KEY, ["at"], last=last_non_null_before("reading")
        ).filter("has_stop")
        is_recent = F.col("last.reading_ts") >= F.col("at") - minutes_interval(
            lookback_min
        )
        return stops.withColumn("last", F.when(is_recent, F.col("last"))).select(
            "equipment_id", F.col("at").alias("start_ts"), "last.*"
        )

    starts = events.selectExpr(
        "equipment_id", "start_ts AS at", "true AS is_stop"
    ).dropna()
    # Most readings lie nowhere near a stop, and are left behind before anything is sorted.
    lookbacks = starts.withColumn("since", F.col("at") - minutes_interval(lookback_min))
    running = filter_to_period_hours(
        readings.filter(is_running()), lookbacks, "since", "at"
    ).selectExpr("equipment_id", "reading_ts AS at", "false AS is_stop", *SENSORS)
    timeline = materialize_to_parquet(
        running.unionByName(starts, allowMissingColumns=True)
    )
    return apply_per_group(timeline, MACHINE_KEY, look_back)


def _explode_event_bounds() -> Column:
    """Two rows per event: at its start one more event is open, and at its end one fewer."""
    return F.stack(F.lit(2), "start_ts", F.lit(1), "end_ts", F.lit(-1)).alias(
        "at", "change"
    )


def _merge_events(intervals: DataFrame, scan: Scan) -> DataFrame:
    starts = intervals.groupBy("equipment_id", "start_ts").agg(
        F.max("end_ts").alias("end_ts"), F.count("*").alias("events")
    )
    reached = scan(starts, MACHINE_KEY, ["start_ts"], down_until=max_before("end_ts"))
    opens = F.when(
        ~null_to_false(F.col("start_ts") <= F.col("down_until")), F.col("start_ts")
    )
    return (
        scan(reached, MACHINE_KEY, ["start_ts"], outage_start=running_max(opens))
        .groupBy("equipment_id", "outage_start")
        .agg(
            F.max("end_ts").alias("outage_end"),
            minutes_between("outage_start", F.max("end_ts")).alias("outage_min"),
            F.sum("events").alias("events"),
        )
    )


def _prefilter_by_event_hours(times: DataFrame, events: DataFrame) -> DataFrame:
    """All times in a clock hour that an event of their machine touches, and few others.

    An event too long to list its hours stands under a null hour, for all times of its machine.
    """

    def hour_of(time: str) -> Column:
        return F.unix_date(day_of(time)).cast("long") * 24 + F.hour(time)

    first = hour_of("start_ts")
    last = hour_of("end_ts")
    hours = F.explode_outer(
        F.when(last - first < _MAX_EXPLODED_HOURS, F.sequence(first, last))
    )
    sieve = KeyBloomFilter(
        events.select(*MACHINE_KEY, hours.alias("hour")), [*MACHINE_KEY, "hour"]
    )
    marked = sieve.mark(
        times.withColumn("hour", hour_of("reading_ts")), "in_listed_hour"
    )
    marked = sieve.mark(
        marked.withColumn("hour", F.lit(None).cast("long")), "has_long_event"
    )
    return marked.filter("in_listed_hour OR has_long_event").select(
        *MACHINE_KEY, "reading_ts"
    )
