"""Save and load fitted models as readable JSON. Only riskloom model classes are deserialized."""

import dataclasses
import importlib
import json
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.storage import read_text, write_text


def save_model(spark: SparkSession, model, folder: str) -> None:
    """Serialize a dataclass of numbers, strings, lists, arrays and nested dataclasses.

    Fields that scale with the data, such as per-level weights, are DataFrames and are written as
    Parquet alongside ``model.json``.
    """
    table_ids = count()

    def encode(value):
        if isinstance(value, DataFrame):
            table_name = f"table-{next(table_ids)}"
            value.write.parquet(f"{folder}/{table_name}")
            return {"@table": table_name, "schema": value.schema.toDDL()}
        if isinstance(value, np.ndarray):
            return {
                "@array": value.tolist(),
                "dtype": value.dtype.name,
                "shape": value.shape,
            }
        if isinstance(value, np.generic):
            return value.item()
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"@model": f"{type(value).__module__}:{type(value).__name__}", **fields}

    write_text(spark, f"{folder}/model.json", json.dumps(model, default=encode))


def load_model(spark: SparkSession, folder: str):
    def decode(entry: dict):
        if "@table" in entry:
            return spark.read.schema(entry["schema"]).parquet(
                f"{folder}/{entry['@table']}"
            )
        if "@array" in entry:
            return np.array(entry["@array"], entry["dtype"]).reshape(entry["shape"])
        if "@model" not in entry:
            return entry
        module, name = entry.pop("@model").split(":")
        model_cls = module.startswith("riskloom.") and getattr(
            importlib.import_module(module), name
        )
        if not dataclasses.is_dataclass(model_cls):
            raise ValueError(f"{module}:{name} is not a model class")
        return model_cls(**entry)

    return json.loads(read_text(spark, f"{folder}/model.json"), object_hook=decode)
