"""Streaming jobs for performance reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    struct,
    to_date,
    trunc,
    unix_date,
)
from pyspark.sql.types import StructType

from plantilla.functions.text import row_digest
from plantilla.operators.joins import union_all
from plantilla.operators.skew import SALT, HotKeys, lookup_join
from plantilla.plans.cleansed import dated_reviews, has_left, staff, valid_changes
from plantilla.schemas import KEY, LOAD_ORDER, LOW_RATING, REVIEW_COLUMNS, TOP_RATING
from plantilla.sources.batches import BatchLog, KeyedTable, RunningTotals
from plantilla.sources.tables import CHANGES, REVIEWS, Tables
from plantilla.streaming.inputs import DEFAULT_BATCHES, replay_table
from plantilla.streaming.job import StreamJob, deduplicate_stream
from plantilla.workspace import Scratch, make_scratch_path


class LatestReviews(StreamJob):
    """Maintains each employee's latest review by date, breaking ties by the highest load order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "email string, seq long, review_date date, rendimiento string, feedback_ultimo_mes string"
        self.table = KeyedTable(
            spark, f"{folder}/latest", StructType.fromDDL(schema), [KEY]
        )

    def plan(self, reviews: DataFrame) -> DataFrame:
        latest = F.max(
            struct("review_date", LOAD_ORDER, "rendimiento", "feedback_ultimo_mes")
        )
        return (
            dated_reviews(reviews)
            .groupBy(KEY)
            .agg(latest.alias("latest"))
            .select(KEY, "latest.*")
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class WeeklyRatings(StreamJob):
    """Counts the deduplicated reviews and top ratings of ``employees`` per department and week."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, employees: DataFrame):
        super().__init__(spark, folder)
        departments = employees.select(KEY, "departamento")
        self._departments = KeyedTable(
            spark, make_scratch_path(spark, "departments"), departments.schema, [KEY]
        )
        self._departments.initialize(departments)
        schema = StructType.fromDDL(
            "departamento string, week_start date, n_reviews long, n_muy_alto long"
        )
        self.totals = RunningTotals(
            spark, f"{folder}/totals", schema, ["departamento", "week_start"]
        )

    def plan(self, reviews: DataFrame) -> DataFrame:
        # Deduplicate on a digest so that state size does not depend on the length of the feedback.
        facts = dated_reviews(reviews).select(
            row_digest(*REVIEW_COLUMNS).alias("digest"),
            KEY,
            trunc("review_date", "week").alias("week_start"),
            col("rendimiento").eqNullSafe(TOP_RATING).alias("is_top"),
        )
        return deduplicate_stream(facts, facts.columns)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        weekly_counts = batch_df.groupBy(KEY, "week_start").agg(
            count("*").alias("n_reviews"), count_if("is_top").alias("n_muy_alto")
        )
        with Scratch(self.spark, "weeks") as scratch:
            # Materialize first so that the state is fully committed even if the join would not read every row.
            weekly_counts = scratch.keep(weekly_counts)
            self.totals.add(
                self._departments.read(near=weekly_counts).join(weekly_counts, KEY),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.totals.read()


class ExitsAfterLowRating(StreamJob):
    """Joins each review with the lowest rating to that employee's exits up to ``days`` later, in any arrival order.

    Either side may arrive months late, so events can never be evicted. They are therefore kept in a persistent log
    instead of join state. The log is partitioned into periods long enough that an exit can only match a review from
    the same or the previous period, so each batch reads only its own and adjacent periods.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 90):
        super().__init__(spark, folder)
        self._days = days
        events_ddl = "email string, day date, seq long, cambio_id long"
        self.events = BatchLog(
            spark, f"{folder}/events", StructType.fromDDL(events_ddl)
        )
        pairs_ddl = "seq long, cambio_id long, email string, review_date date, exit_date date, days_between int"
        self.pairs = BatchLog(spark, f"{folder}/pairs", StructType.fromDDL(pairs_ddl))

    def plan(self, reviews: DataFrame, changes: DataFrame) -> DataFrame:
        low_ratings = dated_reviews(reviews.where(col("rendimiento") == LOW_RATING))
        exits = valid_changes(changes).where(has_left())
        return union_all(
            [
                low_ratings.select(KEY, col("review_date").alias("day"), LOAD_ORDER),
                exits.select(KEY, to_date("vigente_desde").alias("day"), "cambio_id"),
            ]
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = self.events.write(batch_df.distinct(), batch_id, self._period())
        history = self.logged_near(batch_id)
        hot_keys = HotKeys.measure(union_all([history, incoming]), [KEY])
        id_columns = [LOAD_ORDER, "cambio_id"]
        emails = incoming.select(KEY).distinct()
        earlier = lookup_join(
            history, emails, [KEY], id_columns, "left_semi", hot=hot_keys
        )
        events = union_all(
            [
                earlier.withColumn("is_new", lit(False)),
                incoming.withColumn("is_new", lit(True)),
            ]
        )
        # Deduplicate across batches so that a redelivered exit does not count as new.
        events = events.groupBy(KEY, "day", *id_columns).agg(
            bool_and("is_new").alias("is_new")
        )
        reviews, exits = (
            events.dropna(subset=name).select(KEY, "day", name, "is_new")
            for name in id_columns
        )
        matches = [
            self._match(reviews.where("is_new"), exits, hot_keys),
            self._match(reviews.where("NOT is_new"), exits.where("is_new"), hot_keys),
        ]
        self.pairs.write(union_all(matches), batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def logged_near(self, batch_id: int) -> DataFrame:
        """Read events from earlier batches, pruned to the periods that could match events in batch ``batch_id``."""
        partitions = self.events.parts(before=batch_id + 1)
        periods = {
            period + offset
            for batch, period in partitions
            if batch == batch_id
            for offset in (-1, 0, 1)
        }
        return self.events.read_parts(
            [
                (batch, period)
                for batch, period in partitions
                if batch < batch_id and period in periods
            ]
        )

    def _period(self) -> Column:
        return floor(unix_date("day") / (self._days + 1))

    def _match(self, reviews: DataFrame, exits: DataFrame, hot: HotKeys) -> DataFrame:
        period = self._period()
        reviews = reviews.select(
            KEY, LOAD_ORDER, col("day").alias("review_date"), period.alias("period")
        )
        periods = explode(array(period, period - 1)).alias("period")
        exits = exits.select(KEY, "cambio_id", col("day").alias("exit_date"), periods)
        pairs = hot.scatter(reviews, [KEY], [LOAD_ORDER]).join(
            hot.replicate(exits, [KEY]), [KEY, "period", SALT]
        )
        pairs = pairs.withColumn("days_between", datediff("exit_date", "review_date"))
        return pairs.where(col("days_between").between(0, self._days))


def stream_latest_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each employee's latest review from a stream with late and duplicate documents."""
    output = output or make_scratch_path(spark, "latest_reviews")
    return LatestReviews(spark, output).run(
        replay_table(Tables(spark, data_dir), REVIEWS, output, batches)
    )


def stream_department_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count reviews and top ratings per department and week as reviews stream in."""
    tables = Tables(spark, data_dir)
    output = output or make_scratch_path(spark, "weekly_ratings")
    return WeeklyRatings(spark, output, staff(tables.employees)).run(
        replay_table(tables, REVIEWS, output, batches)
    )


def stream_exits_after_low_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join the review and change streams to report exits up to 90 days after a review with the lowest rating."""
    tables, output = Tables(spark, data_dir), output or make_scratch_path(
        spark, "exits"
    )
    streams = [
        replay_table(tables, name, output, batches) for name in (REVIEWS, CHANGES)
    ]
    return ExitsAfterLowRating(spark, output).run(*streams)
