"""Plans for the complaint-type classifier, per stage and end to end, and two smaller network health models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from mastwatch.ml import (
    balancing,
    drift,
    encoding,
    evaluation,
    features,
    jobs,
    satisfaction,
    segments,
    tuning,
)
from mastwatch.ml.encoding import CategoryEncoder
from mastwatch.ml.features import PREDICTORS, TARGET
from mastwatch.ml.forest import ComplaintModel, TrainingSet, in_scoring_order
from mastwatch.operators.quality import complete_cases
from mastwatch.plans.inputs import (
    get_archived_topic,
    complete_readings,
    read_valid_readings,
)
from mastwatch.plans.sql_parts import COMPLETE_CTES, LIKELY_COMPLAINT
from mastwatch.schemas import TELEMETRY
from mastwatch.session import materialize, new_scratch_dir
from mastwatch.sources.datasets import dataset_path, read_dataset
from mastwatch.sources.warehouse import Warehouse

TRAINED_UNTIL = datetime(2024, 2, 1, tzinfo=UTC)

_INDEXES = f"""{COMPLETE_CTES},
regions AS (
    SELECT region_name, count(*) AS reading_count,
        CAST(row_number() OVER (ORDER BY count(*) DESC, region_name) - 1 AS INT) AS region_index
    FROM complete GROUP BY region_name),
types AS (
    SELECT complaint_type, count(*) AS reading_count,
        CAST(row_number() OVER (ORDER BY count(*) DESC, complaint_type) - 1 AS INT) AS label_index
    FROM complete GROUP BY complaint_type)"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five predictors and the target, unencoded, for readings with no missing values."""
    return complete_readings(spark, data_dir)


TRAINING_ROWS_SQL = f"""
WITH {COMPLETE_CTES}
SELECT reading_id, signal_strength, call_drop_rate, data_transfer_speed, region_name, customer_satisfaction,
    complaint_type
FROM complete"""


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index regions and complaint types by descending frequency."""
    return encoding.category_indexes(complete_readings(spark, data_dir))


CATEGORY_INDEXES_SQL = f"""
WITH {_INDEXES}
SELECT 'region_name' AS column_name, region_name AS category, reading_count, region_index AS category_index
FROM regions UNION ALL SELECT 'complaint_type', * FROM types"""


def feature_matrix(
    spark: SparkSession, data_dir: str, encodings_path: str | None = None
) -> DataFrame:
    """Encode each complete reading as five features and a label, and save the fitted encodings for reuse."""
    readings_df = complete_readings(spark, data_dir)
    encoder = CategoryEncoder.fit(readings_df)
    encoder.save(encodings_path or new_scratch_dir(spark, "encodings"))
    return features.feature_matrix(readings_df, encoder).withColumn(
        "label", col("label").cast("double")
    )


FEATURE_MATRIX_SQL = f"""
WITH {_INDEXES}
SELECT reading_id,
    [signal_strength, call_drop_rate, data_transfer_speed, region_index, customer_satisfaction] AS features,
    CAST(label_index AS DOUBLE) AS label
FROM complete JOIN regions USING (region_name) JOIN types USING (complaint_type)"""


def unseen_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all valid readings using indexes fitted on the complete ones, with a bucket for unseen values."""
    encoder = CategoryEncoder.fit(complete_readings(spark, data_dir))
    readings_df = read_valid_readings(spark, data_dir)
    has_unseen = lit(False)
    for input_col, index_col in (
        ("region_name", "region_index"),
        (TARGET, "label_index"),
    ):
        readings_df = encoder.encode(readings_df, input_col, index_col)
        has_unseen |= col(index_col) == encoder.size(input_col)
    return readings_df.select(
        "reading_id", "region_index", "label_index", has_unseen.alias("has_unseen")
    )


UNSEEN_CATEGORY_ENCODING_SQL = f"""
WITH {_INDEXES}
SELECT reading_id, coalesce(regions.region_index, (SELECT CAST(count(*) AS INT) FROM regions)) AS region_index,
    coalesce(types.label_index, (SELECT CAST(count(*) AS INT) FROM types)) AS label_index,
    regions.region_index IS NULL OR types.label_index IS NULL AS has_unseen
FROM valid LEFT JOIN regions USING (region_name) LEFT JOIN types USING (complaint_type)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the complete readings."""
    return complete_readings(spark, data_dir).select(
        "reading_id", TARGET, features.is_held_out().alias("is_test")
    )


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 complete readings for quick model runs."""
    return features.sample_rows(
        complete_readings(spark, data_dir).select("reading_id", TARGET)
    )


def approx_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reading's five approximate nearest neighbours within its complaint type."""
    readings_df = complete_readings(spark, data_dir)
    df = materialize(
        features.feature_matrix(readings_df, CategoryEncoder.fit(readings_df))
    )
    ranked_df = balancing.class_neighbours(df).select(
        "reading_id", posexplode("neighbours").alias("place", "pair")
    )
    return ranked_df.select(
        "reading_id",
        (col("place") + 1).alias("neighbour_rank"),
        "pair.neighbour_id",
        "pair.distance",
    )


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample each complaint type to the size of the majority class using SMOTE."""
    readings_df = complete_readings(spark, data_dir)
    encoder = CategoryEncoder.fit(readings_df)
    balanced_df = balancing.smote(
        materialize(features.feature_matrix(readings_df, encoder))
    )
    return encoder.decode(balanced_df, TARGET, "label").select(
        TARGET, *balanced_df.drop("label").columns
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for training, held-out and unlabelled readings."""
    predictions_df = jobs.label_untyped_readings(
        read_dataset(spark, data_dir, "telemetry_readings")
    )
    return predictions_df.select(
        "reading_id", TARGET, "row_role", "predicted_type", "confidence"
    )


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and compute its confusion matrix on held-out readings."""
    readings_df = materialize(complete_readings(spark, data_dir))
    is_test = features.is_held_out()
    model = ComplaintModel.fit(readings_df.filter(~is_test))
    return evaluation.confusion_matrix(
        model.predict(readings_df.filter(is_test)), readings_df
    )


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by random forest feature importance."""
    return ComplaintModel.fit(complete_readings(spark, data_dir)).feature_importances(
        spark
    )


def forest_grid_search(
    spark: SparkSession, data_dir: str, grid: tuning.Grid = tuning.STANDARD_GRID
) -> DataFrame:
    """Evaluate the forest hyperparameters in ``grid`` with three-fold cross-validation and record each result."""
    readings_df = complete_readings(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    search_result = tuning.grid_search(
        TrainingSet.encode(readings_df, CategoryEncoder.fit(readings_df)), grid
    )
    jobs.record(search_result.report, warehouse, jobs.CANDIDATES, run_id="grid-search")
    return warehouse.read(jobs.CANDIDATES.name).drop("run_id")


def complaint_model_job(
    spark: SparkSession, data_dir: str, grid: tuning.Grid = tuning.STANDARD_GRID
) -> DataFrame:
    """Train the complaint-type model end to end, and return its prediction for every complete reading."""
    silver_df = read_valid_readings(spark, data_dir)
    model_path = new_scratch_dir(spark, "model")
    return jobs.train_complaint_model(
        silver_df, Warehouse.scratch(spark), model_path, grid
    ).predictions


def complaint_model_export(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Export the complaint-type model as a standard MLlib pipeline and score the raw readings with the export."""
    table_name = Warehouse.scratch(spark).full_name("readings")
    schema = read_dataset(spark, data_dir, "telemetry_readings").schema
    readings_df = spark.catalog.createTable(
        table_name, dataset_path(data_dir, "telemetry_readings"), "parquet", schema
    )
    model = jobs.export_complaint_model(
        spark, table_name, model_path or new_scratch_dir(spark, "model")
    )
    predictions_df = model.predict(
        in_scoring_order(complete_cases(readings_df, PREDICTORS))
    )
    return predictions_df.select(
        "reading_id", "region_index", "predicted_type", "confidence"
    )


def model_input_drift(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Measure weekly predictor and target drift (PSI) against the training period, to decide when to retrain."""
    return drift.weekly_drift(
        complete_cases(read_valid_readings(spark, data_dir), TELEMETRY.columns),
        trained_until,
    )


MODEL_INPUT_DRIFT_SQL = f"""
WITH {COMPLETE_CTES},
dated AS (
    SELECT *, CASE WHEN received_at >= TIMESTAMP '{TRAINED_UNTIL:%Y-%m-%d %H:%M:%S}'
        THEN CAST(date_trunc('week', received_at) AS DATE) END AS week_start FROM complete),
numbers AS (UNPIVOT dated ON {", ".join(drift.NUMERIC_COLUMNS)} INTO NAME column_name VALUE amount),
sorted AS (SELECT column_name, list_sort(list(amount)) AS amounts FROM numbers WHERE week_start IS NULL GROUP BY 1),
deciles AS (SELECT column_name, [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
binned AS (
    SELECT week_start, column_name, CAST(len([cut FOR cut IN cuts IF cut < amount]) AS VARCHAR) AS bin
    FROM numbers JOIN deciles USING (column_name)
    UNION ALL SELECT week_start, 'region_name', region_name FROM dated
    UNION ALL SELECT week_start, 'complaint_type', complaint_type FROM dated),
shares AS (
    SELECT *, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY week_start, column_name) AS share
    FROM binned GROUP BY week_start, column_name, bin),
paired AS (
    SELECT weeks.week_start, column_name, sum(readings) FILTER (shares.week_start IS NOT NULL) AS readings,
        greatest(sum(share) FILTER (shares.week_start IS NOT NULL), 0.0001) AS seen,
        greatest(sum(share) FILTER (shares.week_start IS NULL), 0.0001) AS expected
    FROM (SELECT DISTINCT week_start FROM dated WHERE week_start IS NOT NULL AND EXISTS (FROM deciles)) AS weeks
    JOIN shares ON coalesce(shares.week_start, weeks.week_start) = weeks.week_start
    GROUP BY weeks.week_start, column_name, bin)
SELECT week_start, column_name, CAST(sum(readings) AS BIGINT) AS reading_count,
    sum((seen - expected) * ln(seen / expected)) AS stability_index
FROM paired GROUP BY ALL"""


def stream_complaint_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the stored readings, then use it to score the message stream."""
    warehouse = Warehouse.scratch(spark)
    model_path = new_scratch_dir(spark, "model")
    ComplaintModel.fit(complete_readings(spark, data_dir)).save(model_path)
    jobs.scoring_job(
        get_archived_topic(data_dir, "telemetry_messages"), warehouse, model_path
    ).drain()
    return warehouse.read(jobs.PREDICTIONS.name).drop("confidence")


def triage_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rule-based triage against the reported complaint types, as a baseline for the model."""
    return evaluation.triage_confusion_matrix(complete_readings(spark, data_dir))


TRIAGE_CONFUSION_MATRIX_SQL = f"""
WITH {COMPLETE_CTES},
triaged AS (SELECT complaint_type AS true_type, {LIKELY_COMPLAINT} AS likely FROM complete)
SELECT true_type, predicted_type, count(*) FILTER (likely IS NOT DISTINCT FROM predicted_type) AS reading_count,
    reading_count / count(*) AS type_share,
    (SELECT count(*) FILTER (likely = true_type) / count(*) FROM triaged) AS accuracy
FROM (SELECT *, unnest(['Network Issue', 'Service Disruption', NULL]) AS predicted_type FROM triaged)
GROUP BY true_type, predicted_type"""


def satisfaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress customer satisfaction on signal strength, call drop rate and transfer speed."""
    return satisfaction.satisfaction_regression(read_valid_readings(spark, data_dir))


def device_health_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four network health segments for maintenance planning."""
    return segments.device_segments(read_valid_readings(spark, data_dir))
