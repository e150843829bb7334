"""Train and apply the refund risk and ticket demand models."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapledger.operators import classifier
from lapledger.operators.sales_features import (
    ORDER_FEATURES,
    TICKET_FEATURES,
    build_order_features,
    build_ticket_features,
)
from lapledger.sources.inputs import Inputs
from lapledger.sources.stored import DEMAND_MODEL, REFUND_MODEL
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse, replace

_LOG = logging.getLogger(__name__)


def _train_and_score(
    warehouse: Warehouse,
    metadata_table: Table,
    examples: DataFrame,
    label: str,
    feature_cols: Sequence[str],
    fold_by: str,
) -> DataFrame:
    """Train and save a model, record its path and metrics, and return out-of-fold predictions."""
    fit_result = classifier.cross_fit(
        examples.dropna(subset=[label, fold_by]), label, feature_cols, fold_by
    )
    model_dir = f"models/{metadata_table.name}/{uuid.uuid4().hex}"
    fit_result.model.save(f"{warehouse.root}/{model_dir}")
    warehouse.commit(
        replace(metadata_table, fit_result.quality.withColumn("folder", lit(model_dir)))
    )
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info(
            "Trained %s: %s",
            metadata_table.name,
            warehouse.read(metadata_table).first().asDict(),
        )
    return fit_result.held_out


def _load_model(warehouse: Warehouse, metadata_table: Table) -> PipelineModel:
    if metadata_table not in warehouse:
        raise LookupError(
            f"No {metadata_table.name} has been trained in {warehouse.root}."
        )
    return PipelineModel.load(
        f"{warehouse.root}/{warehouse.read(metadata_table).first().folder}"
    )


def _load_order_features(inputs: Inputs) -> DataFrame:
    return build_order_features(
        inputs.items, inputs.tickets, inputs.tiers, inputs.sessions
    )


def _load_ticket_features(inputs: Inputs) -> DataFrame:
    return build_ticket_features(inputs.tickets, inputs.tiers, inputs.sessions)


def refund_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the refund risk model and return an out-of-fold prediction for each order."""
    orders = _load_order_features(Inputs(spark, data_dir))
    warehouse = Warehouse(spark, output_dir)
    predictions = _train_and_score(
        warehouse, REFUND_MODEL, orders, "refunded", ORDER_FEATURES, "order_id"
    )
    return predictions.select("order_id", "refunded", "probability")


def ticket_demand_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the demand model and return out-of-fold predictions, with folds grouped by session."""
    tickets = _load_ticket_features(Inputs(spark, data_dir))
    warehouse = Warehouse(spark, output_dir)
    predictions = _train_and_score(
        warehouse, DEMAND_MODEL, tickets, "is_sold", TICKET_FEATURES, "session_id"
    )
    return predictions.select("ticket_id", "session_id", "is_sold", "probability")


def score_orders(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Predict each order's refund ``probability`` with the latest model in the warehouse."""
    predictions = classifier.predict(
        _load_model(warehouse, REFUND_MODEL), _load_order_features(inputs)
    )
    return predictions.select("order_id", "probability")


def score_tickets(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Predict each ticket's sale ``probability`` with the latest model in the warehouse."""
    predictions = classifier.predict(
        _load_model(warehouse, DEMAND_MODEL), _load_ticket_features(inputs)
    )
    return predictions.select("ticket_id", "session_id", "probability")
