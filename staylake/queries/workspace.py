"""The scratch warehouse and model stores shared by the predefined queries."""

import threading
from dataclasses import astuple
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from staylake.models.regressor import Boosting
from staylake.models.store import ModelStore
from staylake.plans.building import WarehouseBuilder
from staylake.plans.warehouse import EARNINGS_MART
from staylake.scratch import get_checkpoint_dir
from staylake.sources.inputs import Inputs

# Threads must share one instance per directory, because its locks prevent duplicate table builds.
_OPEN_LOCK = threading.Lock()


def get_builder(spark: SparkSession, data_dir: str) -> WarehouseBuilder:
    """Return this application's warehouse builder for the current fingerprint of the raw tables."""
    root = (
        f"{get_checkpoint_dir(spark)}/warehouse-{Inputs(spark, data_dir).fingerprint()}"
    )
    with _OPEN_LOCK:
        return _open_builder(spark, str(data_dir), root)


def get_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_builder(spark, data_dir).table(name)


def get_model_store(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> ModelStore:
    """Return the model store for ``settings``. Models are trained and saved on first use."""
    builder = get_builder(spark, data_dir)
    builder.table(EARNINGS_MART)
    with _OPEN_LOCK:
        return _open_model_store(builder, settings)


@lru_cache(maxsize=8)
def _open_builder(spark: SparkSession, data_dir: str, root: str) -> WarehouseBuilder:
    return WarehouseBuilder(Inputs(spark, data_dir), root)


@lru_cache(maxsize=8)
def _open_model_store(builder: WarehouseBuilder, settings: Boosting) -> ModelStore:
    settings_suffix = "-".join(map(str, astuple(settings)))
    return ModelStore(
        builder.warehouse, f"{builder.root}/models-{settings_suffix}", settings
    )
