"""Reference SQL for the daily table in :mod:`wardlens.streaming.predictions`."""

from wardlens.plans.run_logs_sql import (
    CONFUSION_COUNTS,
    HAS_PREDICTION,
    RECALL_AND_PRECISION,
)

DAILY_CONFUSION = f"""
    SELECT scored_at::DATE AS scored_on, model, split, {CONFUSION_COUNTS}, {RECALL_AND_PRECISION}
    FROM run_predictions JOIN model_runs USING (run_id)
    WHERE {HAS_PREDICTION} GROUP BY scored_on, model, split"""
