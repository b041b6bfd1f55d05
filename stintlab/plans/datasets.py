"""Jobs that build and profile the model training datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, rint

from stintlab.keys import LAP_KEYS, SESSION_KEYS
from stintlab.operators import encoding, profiles, sequences, splits, training
from stintlab.operators.distributions import compute_histograms
from stintlab.plans import inputs
from stintlab.sources.tables import Tables
from stintlab.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
    create_small_df,
)

TRAINING_LAP_COLUMNS = [
    *LAP_KEYS,
    *("race", "lap_time_s", "compound", "tire_age", "stint", "track_temp", "air_temp"),
]
SPLIT_LAP_SCHEMA = """
    session_id bigint, driver string, lap_number int, race string, lap_time_s double,
    compound string, tire_age int, stint int, track_temp double, air_temp double, split string"""
PIT_EXAMPLE_COLUMNS = [
    *LAP_KEYS,
    *("tire_age", "compound", "race_progress", "position", "track_temp", "air_temp"),
    *("degradation_rate", "lap_time_s", "should_pit"),
]
_STANDARDIZED_COLUMNS = {
    "z_lap": "lap_number",
    "z_age": "tire_age",
    "z_track": "track_temp",
    "z_air": "air_temp",
    "z_compound": "compound_code",
    "z_driver": "driver_code",
    "z_race": "race_code",
    "z_prev": "prev_lap_s",
    "z_target": "lap_time_s",
}


def collect_training_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base training table: valid laps from all races, with per-race temperatures.

    Writes `training_laps` and a `report` of lap counts per race and per compound to `output_dir`.
    """
    folder = resolve_output_folder(spark, output_dir, "collect_training_laps")
    laps = inputs.read_race_laps(Tables(spark, data_dir), temperatures=True)
    training_laps = overwrite_table(
        laps.select(*TRAINING_LAP_COLUMNS), f"{folder}/training_laps"
    )
    grouped = training_laps.groupingSets([["race"], ["compound"]], "race", "compound")
    grouped.agg(count("*").alias("laps")).write.json(f"{folder}/report", "overwrite")
    return training_laps


def split_training_laps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = splits.SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the training laps, stratified by race.

    Writes to `output_dir/laps`, partitioned into `split=train` and `split=test`.
    """
    laps = inputs.read_race_laps(Tables(spark, data_dir), temperatures=True).select(
        *TRAINING_LAP_COLUMNS
    )
    fractions = {"test": test_share, "train": 1 - test_share}
    split_laps = splits.with_random_split(
        materialize(laps), SESSION_KEYS, fractions, seed
    )
    folder = resolve_output_folder(spark, output_dir, "split_training_laps")
    return overwrite_table(
        split_laps, f"{folder}/laps", partition_by=["split"]
    ).selectExpr(
        *LAP_KEYS, "race", "lap_time_s", "stratum_rows AS session_rows", "split"
    )


def build_pit_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build pit classifier examples: dry race laps labeled by whether a pit stop soon followed.

    Writes `pit_features` and a `report` of row counts per label and compound to `output_dir`.
    """
    folder = resolve_output_folder(spark, output_dir, "build_pit_features")
    examples = training.build_pit_examples(
        materialize_race_laps(Tables(spark, data_dir))
    )
    pit_features = overwrite_table(
        examples.select(*PIT_EXAMPLE_COLUMNS), f"{folder}/pit_features"
    )
    profiles.compute_class_balance(pit_features).write.json(
        f"{folder}/report", "overwrite"
    )
    return pit_features


def iqr_filtered_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry training laps without per-race IQR outliers, such as pit and safety car laps."""
    laps = inputs.read_race_laps(Tables(spark, data_dir), temperatures=True)
    return training.drop_outliers(laps).select(*TRAINING_LAP_COLUMNS, "q1_s", "q3_s")


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build label encodings for compound, driver and race, and write them to `output_dir/codes`."""
    codes = encoding.build_category_codes(_load_filtered_laps(spark, data_dir))
    return overwrite_table(
        codes, f"{resolve_output_folder(spark, output_dir, 'category_codes')}/codes"
    )


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the forecaster's features and target to z-scores.

    Writes each column's mean and standard deviation to `output_dir/scaling`.
    """
    features = materialize(
        sequences.with_previous_lap(_load_encoded_laps(spark, data_dir))
    )
    scaler_stats = encoding.fit_scaler_stats(
        features, list(_STANDARDIZED_COLUMNS.values())
    )

    records = [
        {"feature": name} | stats._asdict() for name, stats in scaler_stats.items()
    ]
    stats_df = create_small_df(
        spark, records, "feature string, mean double, deviation double"
    )
    folder = resolve_output_folder(spark, output_dir, "standardized_features")
    stats_df.write.json(f"{folder}/scaling", "overwrite")

    z_scores = [
        scaler_stats[name].apply(col(name)).alias(z_name)
        for z_name, name in _STANDARDIZED_COLUMNS.items()
    ]
    return features.select(*LAP_KEYS, "prev_lap_s", *z_scores)


def lap_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecaster examples: ten-lap feature sequences with the next lap time as the target."""
    return sequences.to_sequences(_load_encoded_laps(spark, data_dir)).select(
        *LAP_KEYS, "steps", "target_s"
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the forecaster's sequences to train, validation and test splits in driver order."""
    return _load_target_laps(spark, data_dir).select(*LAP_KEYS, "sequence_no", "split")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the laps, drivers, races and compounds in the training table."""
    return profiles.summarize_dataset(inputs.read_race_laps(Tables(spark, data_dir)))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the forecaster's three splits to detect distribution shift."""
    return profiles.profile_splits(
        _load_target_laps(spark, data_dir, temperatures=True)
    )


def split_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split histograms of lap time, track temperature, tire age and lap number."""
    laps = _load_target_laps(spark, data_dir, temperatures=True)
    features = materialize(laps.select("split", *profiles.HISTOGRAM_BINS))
    return compute_histograms(
        features, ["split"], profiles.HISTOGRAM_BINS
    ).withColumnRenamed("count", "laps")


def race_pace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each split's races from fastest to slowest to reveal splits with atypical tracks."""
    return profiles.rank_races(_load_target_laps(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the class imbalance in the pit classifier's examples."""
    return profiles.compute_class_balance(
        training.build_pit_labels(inputs.read_race_laps(Tables(spark, data_dir)))
    )


def read_split_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Read the laps written by `split_training_laps` and restore the `lap_time_ms` column."""
    laps = spark.read.schema(SPLIT_LAP_SCHEMA).parquet(folder)
    return laps.withColumn("lap_time_ms", rint(col("lap_time_s") * 1000).cast("bigint"))


def materialize_race_laps(tables: Tables) -> DataFrame:
    """Materialize the training laps with temperatures for reuse across downstream passes."""
    return materialize(inputs.read_race_laps(tables, temperatures=True))


def materialize_filtered_laps(laps: DataFrame) -> DataFrame:
    """Drop wet laps and outliers, and materialize the result for reuse across downstream passes."""
    return materialize(training.drop_outliers(laps).select(*laps.columns))


def materialize_category_codes(laps: DataFrame) -> DataFrame:
    """Materialize the category codes for `laps`, since three downstream joins reuse them."""
    return materialize(encoding.build_category_codes(laps))


def _load_filtered_laps(
    spark: SparkSession, data_dir: str, temperatures: bool = False
) -> DataFrame:
    return materialize_filtered_laps(
        inputs.read_race_laps(Tables(spark, data_dir), temperatures)
    )


def _load_encoded_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = _load_filtered_laps(spark, data_dir, temperatures=True)
    return encoding.with_lap_codes(laps, materialize_category_codes(laps))


def _load_target_laps(
    spark: SparkSession, data_dir: str, temperatures: bool = False
) -> DataFrame:
    laps = splits.with_ordered_split(_load_filtered_laps(spark, data_dir, temperatures))
    return laps.filter("sequence_no IS NOT NULL")
