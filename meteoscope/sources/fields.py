"""Inventory of the fields that landed JSON responses hold, known or not."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number",
         float: "number", type(None): "null"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def field_types(body: str | None) -> list[tuple[str | None, str]]:
    """Each (path, type) in a JSON object, its own under a NULL path; none for other texts.

    Paths join field names by '.' and mark the elements of an array by '[]'.
    """
    try:
        whole = json.loads(body or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    if not isinstance(whole, dict):
        return []
    found, todo = {(None, "object"): True}, [("", whole)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{k}" if path or value is not whole else k, v) for k, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            found[at, TYPES[type(v)]] = True
            if isinstance(v, (dict, list)):
                todo.append((at, v))
    return list(found)


def _field_types(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: [{"chemin": c, "type": t} for c, t in field_types(b)])


def field_inventory(payloads: DataFrame) -> DataFrame:
    """Per source, status, path and type: the responses that hold it, their share of the
    readable ones, and when they were first and last fetched.

    ``payloads`` has source, payload_id, http_status, fetched_at and body; a response landed
    twice counts once.
    """
    found = F.pandas_udf(_field_types, "array<struct<chemin:string,type:string>>")("body")
    once = payloads.dropDuplicates(["source", "payload_id"])
    counts = (once.select("source", "http_status", "fetched_at", F.inline(found))
              .groupBy("source", "http_status", "chemin", "type").agg(
        F.count(F.lit(1)).alias("reponses"), F.min("fetched_at").alias("premiere"),
        F.max("fetched_at").alias("derniere")))
    used = F.max(F.when(F.col("chemin").isNull(), F.col("reponses"))).over(
        Window.partitionBy("source", "http_status"))
    return (counts.withColumn("part", F.col("reponses") / used).where("chemin is not null")
            .select("source", "http_status", "chemin", "type", "reponses", "part", "premiere",
                    "derniere"))
