"""Save and load fitted models for reuse across corpora.

A model is a dataclass of numbers, arrays and nested dataclasses of the same form. It is serialised
as plain NumPy arrays, so loading it never executes code from the file.
"""

import io
from collections.abc import Callable, Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from staylake.llm.shards import create_file, open_file
from staylake.sources.commits import CommitFolder
from staylake.sources.files import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Save ``model`` to ``folder``. Any previous model stays current until the write commits."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **dict(_flatten_to_arrays(model, "model")))

    def write(location: str) -> None:
        with create_file(
            Folder(spark, location).qualified_path(), _model_filename(type(model))
        ) as file:
            file.write(buffer.getvalue())

    CommitFolder(spark, folder).publish(write, replaces=True)


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    commits = CommitFolder(spark, folder)
    if not (latest := commits.latest()):
        raise FileNotFoundError(f"No model has been saved to {folder}")
    location = Folder(spark, commits.location(latest)).qualified_path()
    with open_file(f"{location}/{_model_filename(model_class)}") as file:
        return _restore_from_arrays(
            model_class, np.load(io.BytesIO(file.read())), "model"
        )


def load_or_fit(
    spark: SparkSession,
    model_class: type[Model],
    folder: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load a model, fitting and saving it first if missing. If ``folder`` is None, only fit it."""
    if folder is None:
        return fit()
    if not CommitFolder(spark, folder).latest():
        save_model(spark, fit(), folder)
    return load_model(spark, model_class, folder)


def _model_filename(model_class: type) -> str:
    return f"{model_class.__name__}.npz"


def _flatten_to_arrays(value: object, name: str) -> Iterator[tuple[str, np.ndarray]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten_to_arrays(
                getattr(value, field.name), f"{name}.{field.name}"
            )
    else:
        yield name, np.asarray(value)


def _restore_from_arrays(
    cls: type[Model], arrays: Mapping[str, np.ndarray], name: str
) -> Model:
    if is_dataclass(cls):
        return cls(
            *(
                _restore_from_arrays(field.type, arrays, f"{name}.{field.name}")
                for field in fields(cls)
            )
        )
    return arrays[name] if cls is np.ndarray else arrays[name].item()
