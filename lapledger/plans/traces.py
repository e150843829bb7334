"""Analysis jobs for the cars' 100 Hz sensor samples."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators import samples
from lapledger.operators.laps import current_laps
from lapledger.operators.sizing import estimate_num_partitions
from lapledger.sources.inputs import Inputs


def align_sensor_frames(
    spark: SparkSession, data_dir: str, *, hold_ms: int = 100
) -> DataFrame:
    """Resample speed, RPM and tyre temperature to one time grid, forward-filling short gaps."""
    return samples.align_frames(
        samples.latest_samples(Inputs(spark, data_dir).samples), hold_ms
    )


def sector_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector time with its aggregated speed, RPM and tyre temperature."""
    inputs = Inputs(spark, data_dir)
    num_partitions = estimate_num_partitions(inputs.samples, inputs.laps)
    laps = current_laps(inputs.laps, num_partitions)
    return samples.sector_metrics(
        samples.latest_samples(inputs.samples, num_partitions), laps, num_partitions
    )


def lap_distance_gaps(
    spark: SparkSession, data_dir: str, *, spacing_m: int = 50
) -> DataFrame:
    """Compute each lap's gap to the session's fastest time at every distance marker."""
    raw_samples = Inputs(spark, data_dir).samples
    num_partitions = estimate_num_partitions(raw_samples)
    return samples.distance_gaps(
        samples.latest_samples(raw_samples, num_partitions), spacing_m, num_partitions
    )


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the sensor feed and classify each as a sensor-level or car-wide dropout."""
    raw_samples = Inputs(spark, data_dir).samples
    num_partitions = estimate_num_partitions(raw_samples)
    return samples.find_dropouts(
        samples.latest_samples(raw_samples, num_partitions), num_partitions
    )
