"""Readmission risk of patients as their admission messages arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carelens import schemas
from carelens.operators import model
from carelens.streaming.feed_ingest import events_stream
from carelens.streaming.runner import append_to_parquet

SCORES = "patient_id bigint, event_time timestamp, readmitted_30_days string, probability double, prediction double"


def scored_stream(messages: DataFrame, fitted: PipelineModel) -> DataFrame:
    """Every accepted admission message once, with the probability of readmission."""
    return model.score(fitted, events_stream(messages, schemas.ADMISSIONS_TOPIC)).select(
        "patient_id", "event_time", "readmitted_30_days", "probability", "prediction")


def start_scoring(messages: DataFrame, model_path: str, path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append scores to ``path``. The model is read from ``model_path``, also after a restart, so
    equal measures get equal scores as long as that folder stays the same."""
    return append_to_parquet(scored_stream(messages, PipelineModel.load(model_path)), path, checkpoint, available_now=available_now)
