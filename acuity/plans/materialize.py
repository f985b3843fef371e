"""Materialised intermediates: written once to the shared work folder, then read back.

Writing an intermediate cuts its lineage (a lost executor recomputes from the
written files, not from the raw tables) and lets several statistics passes
read a compact columnar copy instead of re-running the joins.  Paths of
intermediates carry the application id, so one application never reads
another's leftovers.  Published tables, models and stream checkpoints have
paths that stay the same, so later applications find them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from acuity.session import location_tag, work_dir
from acuity.sources.sinks import input_files, path_exists, read_manifest, write_manifest, write_table


def run_dir(spark: SparkSession, *parts: str) -> str:
    return work_dir(spark, "runs", spark.sparkContext.applicationId, *parts)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under this application's scratch area and return the read-back frame."""
    path = run_dir(df.sparkSession, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")
    write_table(df, path, mode="errorifexists")
    return df.sparkSession.read.parquet(path)


def cached_output(spark: SparkSession, location: str, name: str) -> str:
    """Where this application keeps the output ``name`` computed from the tables now at ``location``."""
    state = hashlib.sha256(made_from(spark, location).encode()).hexdigest()[:16]
    return run_dir(spark, "outputs", location_tag(location), state, name)


def has_output(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def lasting_output(spark: SparkSession, location: str, name: str) -> str:
    """Where every application keeps the output ``name`` computed from ``location``."""
    return work_dir(spark, "lasting", location_tag(location), name)


def input_state(spark: SparkSession, location: str) -> str:
    """A digest that changes when a table under ``location`` does."""
    return hashlib.sha256(json.dumps(input_files(spark, location)).encode()).hexdigest()


@cache
def library_state() -> str:
    """A digest that changes when the library's code does."""
    digest, folders = hashlib.sha256(), [("", files("acuity"))]
    while folders:
        path, folder = folders.pop()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append((f"{path}{entry.name}/", entry))
            elif entry.name.endswith(".py"):
                digest.update(f"{path}{entry.name}\n{hashlib.sha256(entry.read_bytes()).hexdigest()}\n".encode())
    return digest.hexdigest()


def made_from(spark: SparkSession, location: str) -> str:
    """What an output computed from ``location`` depends on: the tables there and the library's code."""
    return f"{input_state(spark, location)}-{library_state()}"


def made_once(spark: SparkSession, location: str, name: str, write: Callable[[str], None],
              settings: object = None) -> str:
    """Path of the lasting output ``name``, written by ``write(path)`` when missing or out of date.

    It is out of date when the input tables, the library's code or ``settings``
    have changed.  A new output gets a new folder and counts once it is complete.
    """
    root = lasting_output(spark, location, name)
    sources = [made_from(spark, location), json.dumps(settings, sort_keys=True)]
    found = read_manifest(spark, root)
    if not found or found["made_from"] != sources:
        found = {"made_from": sources, "folder": uuid.uuid4().hex}
        write(f"{root}/{found['folder']}")
        write_manifest(spark, root, found)
    return f"{root}/{found['folder']}"
