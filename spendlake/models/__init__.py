"""Models trained on the star schema. All are deterministic, so reruns give identical results."""

from spendlake.models.anomalies import cost_anomaly_ranking
from spendlake.models.charges import expected_charge_model
from spendlake.models.forecast import project_cost_forecast, project_cost_trend
from spendlake.models.segments import project_spend_segments

__all__ = [
    "cost_anomaly_ranking",
    "expected_charge_model",
    "project_cost_forecast",
    "project_cost_trend",
    "project_spend_segments",
]
