"""Tests that the sales models outperform a constant baseline on held-out data."""

import math
from statistics import fmean

import pytest

from lapledger import Inputs, Warehouse
from lapledger.operators.classifier import cross_fit
from lapledger.plans import forecasts
from tests.support.compare import rows, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELLED_ORDERS = """
SELECT order_id, status = 'REFUNDED'
FROM (SELECT order_id, upper(trim(first(status ORDER BY id), ' ')) AS status
      FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE status IN ('PAID', 'REFUNDED')
"""
LABELLED_TICKETS = """
SELECT id, session_id, is_sold FROM tickets WHERE session_id IS NOT NULL AND is_sold IS NOT NULL
"""


def _log_loss(predictions: list[tuple[bool, float]]) -> float:
    return -fmean(math.log(prob if label else 1 - prob) for label, prob in predictions)


def _assert_beats_baseline(
    scored_rows: list[tuple], model_df, gain: float, bias: float
) -> None:
    predictions = [row[-2:] for row in scored_rows]
    base_rate = fmean(label for label, _ in predictions)
    assert _log_loss(predictions) < (1 - gain) * _log_loss(
        [(label, base_rate) for label, _ in predictions]
    )
    assert fmean(prob for _, prob in predictions) == pytest.approx(base_rate, abs=bias)
    assert model_df.first().log_loss == pytest.approx(_log_loss(predictions))


def test_refund_model(spark, data_root, odd_dir, output_dir):
    data_dir = str(data_root / "sf0.01")
    scored_rows = rows(forecasts.refund_risk_model(spark, data_dir, output_dir))
    assert [row[:-1] for row in scored_rows] == rows(run_sql(LABELLED_ORDERS, data_dir))
    warehouse = Warehouse(spark, output_dir)
    _assert_beats_baseline(
        scored_rows, warehouse.read("refund_model"), gain=0.05, bias=0.02
    )

    new_inputs = Inputs(spark, odd_dir)
    predictions = rows(forecasts.score_orders(new_inputs, warehouse))
    assert [row[:1] for row in predictions] == rows(
        new_inputs.items.select("order_id").dropna().distinct()
    )
    assert all(0 < row[-1] < 1 for row in predictions)


def test_demand_model(spark, data_root, odd_dir, output_dir):
    data_dir = str(data_root / "sf0.01")
    scored_rows = rows(forecasts.ticket_demand_model(spark, data_dir, output_dir))
    assert [row[:-1] for row in scored_rows] == rows(
        run_sql(LABELLED_TICKETS, data_dir)
    )
    warehouse = Warehouse(spark, output_dir)
    _assert_beats_baseline(
        scored_rows, warehouse.read("ticket_demand_model"), gain=0.04, bias=0.05
    )

    new_inputs = Inputs(spark, odd_dir)
    predictions = rows(forecasts.score_tickets(new_inputs, warehouse))
    assert len(predictions) == new_inputs.tickets.count() and all(
        0 < row[-1] < 1 for row in predictions
    )


def test_session_labels_do_not_leak_into_own_predictions(spark):
    def predict_first_session(first_session_label: bool) -> list[float]:
        label_expr = f"if(id % 9 = 0, {first_session_label}, id % 4 = 0) AS sold"
        seats_df = spark.range(180).selectExpr(
            "id", "id % 9 AS session", "string(id % 2) AS row"
        )
        labelled_df = seats_df.selectExpr("*", label_expr)
        held_out_df = cross_fit(
            labelled_df, "sold", ["row"], "session", folds=2
        ).held_out
        return [
            prob
            for _, prob in rows(held_out_df.filter("session = 0"), "id probability")
        ]

    assert predict_first_session(True) == pytest.approx(predict_first_session(False))


def test_single_session_predicts_probability_of_one_half(spark):
    labelled_df = spark.range(5).selectExpr(
        "1 AS session", "'A' AS row", "true AS sold"
    )
    held_out_df = cross_fit(labelled_df, "sold", ["row"], "session", folds=2).held_out
    assert [prob for (prob,) in rows(held_out_df, "probability")] == pytest.approx(
        [0.5] * 5
    )


def test_scoring_requires_trained_model(spark, odd_dir, output_dir):
    with pytest.raises(LookupError, match="refund_model"):
        forecasts.score_orders(Inputs(spark, odd_dir), Warehouse(spark, output_dir))
